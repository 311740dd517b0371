"""The destination table in the Spark catalog: create, describe, count, preview, append, replace.

A table's data lives in versioned folders below its root. Replacing its contents
writes a new version and then points the table at it, so readers never see a half
written overwrite and the previous version stays intact until it is removed on purpose.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import TABLE_COLUMNS, TABLE_SCHEMA

EPOCH_PROPERTY = "tidemark.ingest.epoch"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _new_version(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def recreate_table(spark: SparkSession, name: str, root: str, schema: T.StructType = TABLE_SCHEMA,
                   database: str | None = None, properties: dict[str, str] | None = None) -> str:
    """Drop ``name`` if it exists and create it empty, typed by ``schema``, with data below ``root``.

    Every new table gets an epoch of its own (a table property), which tells it from its predecessors.

    Creates ``database`` first when given. Returns the qualified table name.
    """
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    props = {EPOCH_PROPERTY: uuid.uuid4().hex} | (properties or {})
    tblprops = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in props.items()) + ")"
    spark.sql(
        f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet LOCATION '{_new_version(root)}'{tblprops}"
    )
    return qualified


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and Spark type names of a table or view, in table order."""
    return (
        spark.sql(f"DESCRIBE TABLE {name}")
        .filter((F.col("col_name") != "") & ~F.col("col_name").startswith("#"))
        .select("col_name", "data_type")
    )


def append(df: DataFrame, name: str) -> None:
    """Append rows into the table, binding the 28 columns by position in table order."""
    df.select(*TABLE_COLUMNS).write.insertInto(name)


def replace_contents(spark: SparkSession, name: str, df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table and point the table at it.

    The table changes only after the write has committed. Returns the new version's folder.
    """
    version = _new_version(root)
    df.select(*spark.table(name).columns).write.mode("errorifexists").parquet(version)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.sql(f"REFRESH TABLE {name}")
    return version


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows; with ``order_by`` the first ``n`` in that order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
