"""The stage: files waiting to be loaded into the destination table.

A stage is described by two DataFrames:

* ``files``: one row per object under the stage prefix (``file_id``, ``path``,
  ``file_name``, ``size_bytes``, ``modified_at``, ``file_schema``). ``file_schema`` is
  the file's column names and types in file order, null when the object is not
  Parquet or its footer cannot be read.
* ``records``: one row per record inside a staged Parquet file (``file_id``,
  ``row_index``, ``record``), the record being a JSON object keyed by the file's
  column names.

Only Parquet objects (by default, paths ending in ``.parquet``) take part in loads;
markers such as ``_SUCCESS`` and text files are listed but never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir, read_table

PARQUET_PATTERN = r"\.parquet$"


@dataclass(frozen=True)
class SameSchemaFiles:
    """Parquet files that share a schema: ``file_id``, ``path``, ``row_index``, and the typed columns as a struct ``record``."""

    rows: DataFrame


@dataclass(frozen=True)
class Stage:
    """``typed`` holds the records of real files as typed columns; it is null for a stage kept as tables."""

    files: DataFrame
    records: DataFrame
    typed: tuple[SameSchemaFiles, ...] | None = None

    def restrict(self, files: DataFrame) -> "Stage":
        """The same stage limited to the given listing rows and their records."""
        ids = files.select("file_id")
        typed = self.typed and tuple(SameSchemaFiles(t.rows.join(ids, "file_id", "left_semi")) for t in self.typed)
        return Stage(files, self.records.join(ids, "file_id", "left_semi"), typed)


def stage_from_tables(spark: SparkSession, tables_dir: str,
                      files_table: str = "staged_files", records_table: str = "staged_rows") -> Stage:
    """A stage whose listing and records are stored as two Parquet tables in one folder."""
    return Stage(read_table(spark, tables_dir, files_table), read_table(spark, tables_dir, records_table))


def list_stage(files: DataFrame) -> DataFrame:
    """Every object under the prefix, markers and unreadable files included."""
    return files.select("path", "size_bytes", "modified_at")


def is_selected(pattern: str = PARQUET_PATTERN):
    """Predicate for objects a load reads: paths matching ``pattern`` (case-sensitive)."""
    return F.col("path").rlike(pattern)


def unreadable_files(files: DataFrame, pattern: str = PARQUET_PATTERN) -> DataFrame:
    """Selected objects whose footer could not be read."""
    return files.filter(is_selected(pattern) & F.col("file_schema").isNull()).select(
        "file_id", "path", "size_bytes", "modified_at", F.lit("unreadable Parquet footer").alias("reason")
    )


def scan_stage(stage: Stage, pattern: str = PARQUET_PATTERN) -> tuple[DataFrame, DataFrame]:
    """Records of the readable Parquet files, and a report of the unreadable ones.

    Returns ``(records, unreadable)``: records as (path, row_index, record text).
    """
    readable = stage.files.filter(is_selected(pattern) & F.col("file_schema").isNotNull()).select("file_id", "path")
    records = stage.records.join(readable, "file_id").select("path", "row_index", "record")
    return records, unreadable_files(stage.files, pattern)


_FILE_SCHEMA_TYPE = "array<struct<name:string,type:string>>"


def _footer():
    """A self-contained function that reads a Parquet footer: column names and types, and the number of records.

    Everything it needs is defined inside it, so it ships to executors by value.
    """

    def footer(source):
        import pyarrow as pa
        import pyarrow.parquet as pq

        def type_name(t) -> str:
            if pa.types.is_int32(t) or pa.types.is_int16(t) or pa.types.is_int8(t):
                return "int"
            if pa.types.is_int64(t):
                return "bigint"
            if pa.types.is_float64(t):
                return "double"
            if pa.types.is_float32(t):
                return "float"
            if pa.types.is_string(t) or pa.types.is_large_string(t):
                return "string"
            if pa.types.is_date(t):
                return "date"
            if pa.types.is_timestamp(t):
                return "timestamp" if t.tz is not None else "timestamp_ntz"
            if pa.types.is_boolean(t):
                return "boolean"
            if pa.types.is_decimal(t):
                return "decimal"
            return str(t)

        file = pq.ParquetFile(source)
        return [{"name": f.name, "type": type_name(f.type)} for f in file.schema_arrow], file.metadata.num_rows

    return footer


def _footer_reader():
    """A self-contained function that reads the footers of a batch of paths on an executor."""
    footer = _footer()

    def reader(batches):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs

        def open_file(path: str):
            if path.startswith("file:"):
                return pafs.LocalFileSystem().open_input_file("/" + path[len("file:"):].lstrip("/"))
            if path.startswith(("s3a://", "s3n://")):
                path = "s3://" + path.split("://", 1)[1]
            fs, inner = pafs.FileSystem.from_uri(path)
            return fs.open_input_file(inner)

        for pdf in batches:
            schemas = []
            for path in pdf["path"]:
                try:
                    with open_file(path) as handle:
                        schemas.append(footer(handle)[0])
                except pa.ArrowInvalid:  # not Parquet, or cut short; other failures are retried
                    schemas.append(None)
            yield pd.DataFrame({"path": pdf["path"], "file_schema": schemas})

    return reader


def directory_listing(spark: SparkSession, prefix: str) -> DataFrame:
    """Every object below ``prefix`` as (path, size_bytes, modified_at), without reading contents."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )


def stage_from_listing(spark: SparkSession, listing: DataFrame, pattern: str = PARQUET_PATTERN) -> Stage:
    """A stage from a listing of objects (path, size_bytes, modified_at).

    Footers are read once, on the executors, and kept with the listing in the work folder. The readable selected files
    are read natively, one Spark read per distinct file schema; only paths and schemas reach the driver, which
    hands them to these reads. ``records`` renders the same rows as JSON objects for those who ask for text.
    """
    footers = listing.select("path").mapInPandas(_footer_reader(), f"path string, file_schema {_FILE_SCHEMA_TYPE}")
    listed = f"{new_run_dir(spark, 'listing')}/files"
    listing.join(footers, "path", "left").select(
        F.xxhash64("path").alias("file_id"), "path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "size_bytes", "modified_at", F.when(F.col("path").rlike(pattern), F.col("file_schema")).alias("file_schema"),
    ).write.parquet(listed)
    files = spark.read.parquet(listed)
    readable = files.filter(F.col("file_schema").isNotNull())
    groups = readable.groupBy("file_schema").agg(F.collect_list("path").alias("paths")).collect()
    typed = []
    for group in groups:
        names = [f["name"] for f in group["file_schema"]]
        if len({n.lower() for n in names}) < len(names):
            continue
        path = F.regexp_replace(F.col("_metadata.file_path"), "^file:/+", "file:/")
        rows = spark.read.parquet(*group["paths"]).select(
            F.xxhash64(path).alias("file_id"), path.alias("path"), F.col("_metadata.row_index").alias("row_index"),
            F.struct(*[F.col(f"`{n}`") for n in names]).alias("record"),
        )
        typed.append(SameSchemaFiles(rows))
    formats = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "ignoreNullFields": "false"}
    records = spark.createDataFrame([], "file_id bigint, row_index bigint, record string")
    for same in typed:
        records = records.unionByName(same.rows.select("file_id", "row_index", F.to_json("record", formats).alias("record")))
    return Stage(files, records, tuple(typed))


def stage_from_directory(spark: SparkSession, prefix: str, pattern: str = PARQUET_PATTERN) -> Stage:
    """A stage read from a folder of objects (any Hadoop-compatible URI)."""
    return stage_from_listing(spark, directory_listing(spark, prefix), pattern)


def _content_reader():
    """A self-contained function that reads the footers of a batch of objects; null for what is no complete Parquet file."""
    footer = _footer()

    def reader(batches):
        import io

        import pandas as pd
        import pyarrow as pa

        for batch in batches:
            found = []
            for content in batch["content"]:
                try:
                    found.append(footer(io.BytesIO(content or b"")))
                except (pa.ArrowInvalid, OSError):  # the bytes are in memory, so no error here passes by itself
                    found.append((None, None))
            yield pd.DataFrame({
                "file_id": batch["file_id"], "found_schema": [schema for schema, _ in found],
                "row_count": pd.array([count for _, count in found], dtype="Int64"),
            })

    return reader


def audit_objects(files: DataFrame, objects: DataFrame, pattern: str = PARQUET_PATTERN) -> DataFrame:
    """Each listed Parquet file against its bytes: ``path, readable, row_count, column_count, schema_matches``.

    ``objects`` holds ``file_id`` and ``content``. A file that is cut short, empty or absent isn't readable and has nulls in the
    other columns. ``schema_matches`` compares names and types, in order, with the listing's.
    """
    listed = files.filter(is_selected(pattern)).select("file_id", "path", "file_schema")
    contents = objects.join(listed, "file_id", "left_semi").select("file_id", "content")
    found = contents.mapInPandas(_content_reader(), f"file_id bigint, found_schema {_FILE_SCHEMA_TYPE}, row_count bigint")
    readable = F.col("found_schema").isNotNull()
    matches = F.when(readable, F.coalesce(F.col("found_schema") == F.col("file_schema"), F.lit(False)))
    columns = F.when(readable, F.size("found_schema")).alias("column_count")
    return listed.join(found, "file_id", "left").select(
        "path", readable.alias("readable"), "row_count", columns, matches.alias("schema_matches")
    )


def missed_notifications(files: DataFrame, events: DataFrame, pattern: str = PARQUET_PATTERN) -> DataFrame:
    """Objects on which the listing and the notifications disagree: ``path, problem, last_event_time``.

    ``missed``: listed, but never announced; ``removed``: listed, though its last event is a removal;
    ``unlisted``: exists by its events, but is not listed. Repeated and late notifications change nothing.
    """
    created = F.max(F.when(F.col("event_name").startswith("ObjectCreated"), F.col("event_time")))
    removed = F.max(F.when(F.col("event_name").startswith("ObjectRemoved"), F.col("event_time")))
    heard = events.withColumnRenamed("object_key", "path").filter(is_selected(pattern)).groupBy("path").agg(
        created.alias("created"), removed.alias("removed")
    )
    listed = files.filter(is_selected(pattern)).select("path", F.lit(True).alias("listed"))
    exists = F.col("created").isNotNull() & (F.col("removed").isNull() | (F.col("removed") < F.col("created")))
    problem = (
        F.when(F.col("listed") & F.col("created").isNull(), "missed")
        .when(F.col("listed") & ~exists, "removed")
        .when(F.col("listed").isNull() & exists, "unlisted")
    )
    compared = listed.join(heard, "path", "full").select(
        "path", problem.alias("problem"), F.greatest("created", "removed").alias("last_event_time")
    )
    return compared.filter(F.col("problem").isNotNull())
