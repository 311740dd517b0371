"""Reading the published feed: gzip-compressed, tab-separated text with a header line.

Spark picks the codec from the file suffix. A gzip file cannot be split, so one task
reads each file; feeds published as many files, or landed once as Parquet (see
``land_raw``), are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_feed_tsv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read the feed; with ``infer`` column types come from a full pass over every cell.

    Without inference every column is text, empty cells are null, and header names
    resolve regardless of case. Inference reads the data twice (once to type it), and
    turns codes such as '00123' into numbers.
    """
    reader = _reader(spark)
    if infer:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    return reader.csv(path)


def read_feed_tsv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the feed with a known schema, checking header names against it instead of binding by position."""
    return _reader(spark).option("enforceSchema", False).schema(schema).csv(path)


def inferred_types(df: DataFrame) -> DataFrame:
    """The schema of an inferred read as rows: position (1-based), column name and Spark type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, inferred_type string"
    return spark.createDataFrame(rows, schema).withColumn("position", F.col("position").cast("int"))
