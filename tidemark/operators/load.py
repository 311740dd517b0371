"""Loading staged files into the typed destination table.

Two ways to bind a file's columns to the table's:

* ``by_name``: a file column fills the table column of the same name, ignoring
  case; missing columns are null and extra ones are ignored.
* ``by_mapping``: the i-th of 28 expressions fills the i-th table column, each
  reading the record field named exactly like that column.

A caller can give 28 SQL expressions instead. They read the whole record as a variant named ``record``, with
nested fields as in ``record:price.median``. Their results convert by the rules below; one that doesn't skips the file.

Coercion rules (file type -> table type), decided per file from its schema:

* accepted as is: the same type, integer to double, any value to text, timestamp to
  timestamp without zone, date to timestamp;
* parsed: text to number, date or timestamp; a value that does not parse (such as
  'NA') is a *row error*;
* timestamp to date: a *file error* under ``by_name``; truncated to the date under
  ``by_mapping``;
* a file without a readable schema, two file columns whose names differ only by
  case, or any other pair of types: a *file error*.

Any error leaves the whole file out of the load; every error is reported.

The records are converted once: the conformed rows are written to the run folder, and
the per-file verdicts and the load itself read that copy. Real Parquet files are read as typed columns, one read for
each file schema; a stage kept as tables holds its records as JSON text, which is parsed.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import sqltext as S
from tidemark.schemas import PERIOD_COLUMNS, TABLE_COLUMNS, TABLE_SCHEMA
from tidemark.sources.stage import PARQUET_PATTERN, SameSchemaFiles, Stage, is_selected

BY_NAME = "by_name"
BY_MAPPING = "by_mapping"

_RECORD_MAP = T.MapType(T.StringType(), T.StringType())
_INT_TYPES = ("int", "integer", "smallint", "tinyint", "short", "byte")
_WIDE_INT_TYPES = ("bigint", "long")
_FLOAT_TYPES = ("double", "float", "real")
_NUMERIC_TYPES = _INT_TYPES + _WIDE_INT_TYPES + _FLOAT_TYPES + ("decimal",)
_TS_TYPES = ("timestamp", "timestamp_ntz", "timestamp_ltz", "datetime")

ERROR_FIELDS = ["column_name", "value", "expected_type", "reason"]


def _error_sql(column: str, value: str, expected: str, reason: str) -> str:
    return (f"named_struct('column_name', CAST({column} AS STRING), 'value', CAST({value} AS STRING), "
            f"'expected_type', CAST({expected} AS STRING), 'reason', CAST({reason} AS STRING))")


def _in(t: str, names: tuple[str, ...]) -> str:
    return f"{t} IN ({', '.join(repr(n) for n in names)})"


def _verdict_sql(src_type: str, target: T.DataType) -> str:
    """How a file column of ``src_type`` reaches ``target``: ok, parse, truncate or bad."""
    t = f"lower({src_type})"
    if isinstance(target, T.StringType):
        return "'ok'"
    if isinstance(target, T.IntegerType):
        return (f"CASE WHEN {_in(t, _INT_TYPES)} THEN 'ok' "
                f"WHEN {_in(t, _WIDE_INT_TYPES + _FLOAT_TYPES + ('decimal', 'string'))} THEN 'parse' ELSE 'bad' END")
    if isinstance(target, T.DoubleType):
        return f"CASE WHEN {_in(t, _NUMERIC_TYPES)} THEN 'ok' WHEN {t} = 'string' THEN 'parse' ELSE 'bad' END"
    if isinstance(target, T.DateType):
        return (f"CASE WHEN {t} = 'date' THEN 'ok' WHEN {t} = 'string' THEN 'parse' "
                f"WHEN {_in(t, _TS_TYPES)} THEN 'truncate' ELSE 'bad' END")
    if isinstance(target, T.TimestampNTZType):
        return f"CASE WHEN {_in(t, _TS_TYPES + ('date',))} THEN 'ok' WHEN {t} = 'string' THEN 'parse' ELSE 'bad' END"
    return f"CASE WHEN {t} = '{target.simpleString()}' THEN 'ok' ELSE 'bad' END"


def _match_sql(c: str, mode: str) -> str:
    """The first file column bound to table column ``c``, as a (name, type) struct or null."""
    test = f"lower(f.name) = '{c}'" if mode == BY_NAME else f"f.name = '{c}'"
    return f"get(filter(file_schema, f -> {test}), 0)"


def file_plan(files: DataFrame, mode: str = BY_NAME, pattern: str = PARQUET_PATTERN) -> DataFrame:
    """One row per staged object: whether it is read, how each table column binds, and its file errors.

    Small (one row per file) and computed from the listing alone.
    """
    selected = f"path RLIKE {S.literal(pattern)}"
    matched = files.selectExpr(
        "file_id", "path", "modified_at", "file_schema",
        f"{selected} AS selected", "file_schema IS NOT NULL AS has_schema",
        *[f"{_match_sql(c, mode)} AS `_m_{c}`" for c in TABLE_COLUMNS],
    )
    cols = ["file_id", "path", "modified_at", "selected", "has_schema"]
    errors = [f"CASE WHEN file_schema IS NULL THEN {_error_sql('NULL', 'NULL', 'NULL', repr('unreadable'))} END"]
    if mode == BY_NAME:
        lowered = "transform(file_schema, f -> lower(f.name))"
        dupes = f"array_distinct(filter({lowered}, n -> size(filter({lowered}, m -> m = n)) > 1))"
        errors.append(
            f"CASE WHEN size({dupes}) > 0 THEN "
            f"{_error_sql(f'array_join({dupes}, {chr(39)},{chr(39)})', 'NULL', 'NULL', repr('type'))} END"
        )
    for field in TABLE_SCHEMA.fields:
        c, target = field.name, field.dataType
        m = f"`_m_{c}`"
        verdict = f"CASE WHEN {m} IS NULL THEN 'absent' ELSE {_verdict_sql(f'{m}.type', target)} END"
        if c in PERIOD_COLUMNS:
            cols.append(f"{verdict} AS `_how_{c}`")
        if mode == BY_NAME:
            kind = repr(target.simpleString())
            errors.append(
                f"CASE WHEN ({verdict}) = 'truncate' THEN "
                f"{_error_sql(repr(c), 'NULL', kind, repr('type'))} "
                f"WHEN ({verdict}) = 'bad' THEN "
                f"{_error_sql(repr(c), 'NULL', kind, repr('type'))} END"
            )
    # Bindings travel as two arrays (file column name and type per table column) so a
    # record joined with its file's plan stays narrow enough for generated code.
    cols.append(f"array({', '.join(f'`_m_{c}`.name' for c in TABLE_COLUMNS)}) AS _src")
    cols.append(f"array({', '.join(f'`_m_{c}`.type' for c in TABLE_COLUMNS)}) AS _typ")
    file_errors = f"CASE WHEN selected THEN array_compact(array({', '.join(errors)})) ELSE array() END"
    return matched.selectExpr(*cols, f"{file_errors} AS file_errors")


def _value_sql(text: str, target: T.DataType) -> str:
    """Convert a record value's text to a table type; null when it does not convert."""
    if isinstance(target, T.IntegerType):
        d = S.double_from_text(text)
        whole = f"CASE WHEN {d} = floor({d}) AND abs({d}) <= 2147483647 THEN CAST({d} AS INT) END"
        return f"coalesce({S.int_from_text(text)}, {whole})"
    if isinstance(target, T.DoubleType):
        return S.double_from_text(text)
    if isinstance(target, T.DateType):
        return S.lenient_date(text)
    if isinstance(target, T.TimestampNTZType):
        return f"try_cast({text} AS TIMESTAMP_NTZ)"
    return f"CAST({text} AS {target.simpleString().upper()})"


def conform_records(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Records of files with a schema, converted to the 28 table types.

    Adds ``cell_errors`` (present values that did not convert), ``truncated``
    (timestamps cut to dates) and ``errors``, one slot per column that is null where
    the cell converted. Each record is parsed once and each bound value looked up
    once; the conversions then read plain columns. No higher-order functions are
    used, so the projections stay inside generated code.
    """
    joined = records.join(plan.filter(F.col("has_schema")), "file_id")
    parsed = joined.selectExpr(
        "file_id", "path", "row_index", "record", "_typ", "_how_period_begin", "_how_period_end",
        f"from_json(record, '{_RECORD_MAP.simpleString()}') AS _m", "_src",
    )
    raws = parsed.selectExpr(
        "file_id", "path", "row_index", "record", "_typ", "_how_period_begin", "_how_period_end",
        "_m IS NULL AS _unparsed",
        *[f"CASE WHEN _src[{i}] IS NOT NULL THEN _m[_src[{i}]] END AS `_r{i}`" for i in range(len(TABLE_COLUMNS))],
    )
    values, failures, truncations = [], [], []
    for i, field in enumerate(TABLE_SCHEMA.fields):
        c, target = field.name, field.dataType
        raw = f"`_r{i}`"
        value = _value_sql(raw, target)
        values.append(f"{value} AS `{c}`")
        kind = target.simpleString()
        failures.append(
            f"CASE WHEN {raw} IS NOT NULL AND ({value}) IS NULL THEN "
            f"{_error_sql(repr(c), raw, repr(kind), repr('conversion'))} END"
        )
        if c in PERIOD_COLUMNS:
            truncations.append(f"CASE WHEN `_how_{c}` = 'truncate' AND {raw} IS NOT NULL THEN 1 ELSE 0 END")
    failures.append(
        f"CASE WHEN _unparsed AND record IS NOT NULL THEN "
        f"{_error_sql('NULL', 'record', 'NULL', repr('conversion'))} END"
    )
    typed = raws.selectExpr(
        "file_id", "path", "row_index", *values,
        f"array({', '.join(failures)}) AS errors",
        f"CAST({' + '.join(truncations)} AS INT) AS truncated",
    )
    return typed.selectExpr(
        "file_id", "path", "row_index", *[S.quote(c) for c in TABLE_COLUMNS],
        "CAST(" + " + ".join(f"CASE WHEN errors[{k}] IS NULL THEN 0 ELSE 1 END" for k in range(len(failures))) + " AS INT) AS cell_errors",
        "truncated", "errors",
    )


def _cast_sql(source: T.DataType, target: T.DataType) -> str | None:
    """The plain cast that takes every value of ``source`` to ``target``, or null if values have to be checked."""
    times = (T.TimestampType, T.TimestampNTZType)
    safe = (
        source == target
        or isinstance(target, T.StringType)
        or isinstance(target, T.DoubleType) and isinstance(source, T.NumericType)
        or isinstance(target, T.IntegerType) and isinstance(source, (T.ByteType, T.ShortType))
        or isinstance(target, (T.DateType, T.TimestampNTZType)) and isinstance(source, (T.DateType, *times))
        or isinstance(source, T.NullType)
    )
    return target.simpleString() if safe else None


def convert_columns(rows: DataFrame, expressions: list[str]) -> DataFrame:
    """Rows whose i-th SQL expression fills the i-th table column, in table types.

    Keeps ``file_id``, ``path`` and ``row_index``, and adds ``errors`` (values that did not convert) and ``cell_errors``
    (their number). Each expression and each conversion is computed once. Variants convert as their text does. A column
    ``unparsed``, if there is one, holds texts that are no records; each counts as an error.
    """
    if len(expressions) != len(TABLE_COLUMNS):
        raise ValueError(f"{len(expressions)} expressions for {len(TABLE_COLUMNS)} table columns")
    keys = ["file_id", "path", "row_index"]
    types = [f.dataType for f in rows.selectExpr(*[f"{e} AS `_{i}`" for i, e in enumerate(expressions)]).schema]
    read, values, failures = [], [], []
    for i, (expression, source, field) in enumerate(zip(expressions, types, TABLE_SCHEMA.fields, strict=True)):
        cast, kind = _cast_sql(source, field.dataType), field.dataType.simpleString()
        if isinstance(source, T.VariantType):
            cast, expression = None, f"try_variant_get({expression}, '$', 'string')"
        elif cast is None:
            expression = f"CAST({expression} AS STRING)"
        read.append(f"{expression} AS `_{i}`")
        values.append(f"{f'CAST(`_{i}` AS {cast})' if cast else _value_sql(f'`_{i}`', field.dataType)} AS `{field.name}`")
        if cast is None and not isinstance(field.dataType, T.StringType):
            error = _error_sql(repr(field.name), f"`_{i}`", repr(kind), repr("conversion"))
            failures.append((f"`_{i}`", f"CASE WHEN `_{i}` IS NOT NULL AND `{field.name}` IS NULL THEN {error} END"))
    if "unparsed" in rows.columns:
        read.append("unparsed")
        failures.append(("unparsed", f"CASE WHEN unparsed IS NOT NULL THEN {_error_sql('NULL', 'unparsed', 'NULL', repr('conversion'))} END"))
    converted = rows.selectExpr(*keys, *read).selectExpr(*keys, *values, *[checked for checked, _ in failures])
    fields = ", ".join(f"{name}: string" for name in ERROR_FIELDS)
    errors = f"CAST(array_compact(array({', '.join(error for _, error in failures)})) AS array<struct<{fields}>>) AS errors"
    return converted.selectExpr(*keys, *TABLE_COLUMNS, errors).withColumn("cell_errors", F.size("errors"))


def columns_by_name(files: SameSchemaFiles, mode: str = BY_NAME) -> list[str]:
    """For each table column the file column that fills it, as an expression over ``record``; null where there is none."""
    names = files.rows.schema["record"].dataType.names
    found = {name.lower() if mode == BY_NAME else name: f"record.`{name}`" for name in reversed(names)}
    return [found.get(c, "NULL") for c in TABLE_COLUMNS]


def conform_stage(stage: Stage, plan: DataFrame, mode: str, expressions: list[str] | None = None) -> DataFrame:
    """The records of the planned files in table types, with their errors, read in the way that suits the stage."""
    if stage.typed is not None:
        parts = []
        for files in stage.typed:
            rows = files.rows.withColumn("record", F.to_variant_object("record")) if expressions else files.rows
            parts.append(convert_columns(rows, expressions or columns_by_name(files, mode)))
        if parts:
            return functools.reduce(DataFrame.unionByName, parts)
    if expressions is None:
        return conform_records(stage.records, plan)
    readable = plan.filter("has_schema").select("file_id", "path")
    parsed = F.try_parse_json("record")
    rows = stage.records.join(readable, "file_id").withColumns({"record": parsed, "unparsed": F.when(parsed.isNull(), F.col("record"))})
    return convert_columns(rows, expressions)


def conform_types(stage: Stage) -> DataFrame:
    """Every record of every file with a schema in table types, with its count of row errors.

    Columns bind by name ignoring case; a timestamp cut to a date counts as an error too.
    """
    plan = file_plan(stage.files, BY_NAME)
    conformed = conform_records(stage.records, plan)
    return conformed.select(
        "file_id", "row_index", *TABLE_COLUMNS, (F.col("cell_errors") + F.col("truncated")).alias("row_errors")
    )


def extract_fields(records: DataFrame) -> DataFrame:
    """The 28 table fields of every JSON record, looked up by exact name and typed; no file checks."""
    parsed = records.selectExpr("file_id", "row_index", f"from_json(record, '{_RECORD_MAP.simpleString()}') AS _m")
    return parsed.selectExpr(
        "file_id", "row_index",
        *[f"{_value_sql(f'_m[{chr(39)}{f.name}{chr(39)}]', f.dataType)} AS `{f.name}`" for f in TABLE_SCHEMA.fields],
    )


def file_status(plan: DataFrame, conformed: DataFrame) -> DataFrame:
    """One verdict per staged object from its file errors and its records' row errors.

    Status is 'ignored' for objects a load does not read, 'skipped' for a file with any
    error, else 'loaded'. ``errors`` is the number of errors a dry run reports for it.
    """
    per_file = conformed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count_if(F.col("cell_errors") > 0).alias("rows_rejected"),
        F.sum("cell_errors").alias("cell_errors"),
    )
    joined = plan.select("file_id", "path", "modified_at", "selected", "file_errors").join(per_file, "file_id", "left")
    rows_staged = F.coalesce(F.col("rows_staged"), F.lit(0)).cast("bigint")
    n_errors = (F.size("file_errors") + F.coalesce(F.col("cell_errors"), F.lit(0))).cast("bigint")
    status = F.when(~F.col("selected"), F.lit("ignored")).when(n_errors > 0, F.lit("skipped")).otherwise(F.lit("loaded"))
    return joined.select(
        "file_id", "path", "modified_at", "selected",
        status.alias("status"),
        rows_staged.alias("rows_staged"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        (F.size("file_errors") > 0).alias("file_error"),
        F.when(status == "loaded", rows_staged).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(F.col("selected"), n_errors).otherwise(F.lit(0)).cast("bigint").alias("errors"),
    )


def load_errors(plan: DataFrame, conformed: DataFrame) -> DataFrame:
    """Every error a dry run reports: file errors (null row_index) and failing cells.

    ``reason`` is ``unreadable`` (no footer), ``type`` (a column that can't load, or names equal but for case)
    or ``conversion`` (a cell's text).
    """
    file_level = plan.filter(F.col("selected")).select(
        "path", F.lit(None).cast("bigint").alias("row_index"), F.explode("file_errors").alias("e")
    )
    cell_level = (
        conformed.filter(F.col("cell_errors") > 0)
        .select("path", "row_index", F.explode("errors").alias("e"))
        .filter(F.col("e").isNotNull())
    )
    return file_level.unionByName(cell_level).select("path", "row_index", *[F.col(f"e.{f}").alias(f) for f in ERROR_FIELDS])


@dataclass(frozen=True)
class LoadResult:
    """What a load did: per-file verdicts, all errors, the rows it appended, and all converted records with their ``file_id``."""

    status: DataFrame
    errors: DataFrame
    loaded: DataFrame
    conformed: DataFrame


def prepare_load(spark: SparkSession, stage: Stage, run_dir: str, mode: str = BY_NAME,
                 pattern: str = PARQUET_PATTERN, expressions: list[str] | None = None) -> LoadResult:
    """Conform the selected files once into ``run_dir`` and give every file its verdict; nothing is appended yet.

    ``run_dir`` must be a new folder for this load; existing data there is never replaced. The caller's ``expressions``
    take the place of ``mode``.
    """
    plan = file_plan(stage.files, BY_MAPPING if expressions else mode, pattern)
    selected_plan = plan.filter(F.col("selected"))
    conformed_path = f"{run_dir}/conformed"
    conform_stage(stage, selected_plan, mode, expressions).write.mode("errorifexists").parquet(conformed_path)
    conformed = spark.read.parquet(conformed_path)
    status_path = f"{run_dir}/file_status"
    file_status(plan, conformed).write.mode("errorifexists").parquet(status_path)
    status = spark.read.parquet(status_path)
    good = status.filter(F.col("status") == "loaded").select("file_id")
    loaded = conformed.join(good, "file_id", "left_semi").select(*TABLE_COLUMNS)
    return LoadResult(status=status, errors=load_errors(plan, conformed), loaded=loaded, conformed=conformed)


def validate_stage(spark: SparkSession, stage: Stage, run_dir: str, mode: str = BY_NAME) -> DataFrame:
    """Dry run: every schema and data error a load would meet; the table is not touched."""
    return prepare_load(spark, stage, run_dir, mode).errors


class LoadFailed(RuntimeError):
    """A staged file has errors and the load was to stop on any; the table was left unchanged."""


def load_stage(spark: SparkSession, stage: Stage, table: str, run_dir: str, mode: str = BY_NAME,
               on_error: str = "skip_file", expressions: list[str] | None = None) -> LoadResult:
    """Append every loadable staged file into ``table``; files with errors are skipped and reported.

    With ``on_error="abort"`` any such file raises ``LoadFailed`` before anything is appended. With ``expressions``,
    the i-th SQL expression over ``record`` fills the i-th table column.
    """
    if on_error not in ("skip_file", "abort"):
        raise ValueError(f"unknown on_error {on_error!r}")
    result = prepare_load(spark, stage, run_dir, mode, expressions=expressions)
    failing = result.status.filter("status = 'skipped'").count() if on_error == "abort" else 0
    if failing:
        raise LoadFailed(f"{failing} staged files have errors; see {run_dir}/file_status")
    result.loaded.write.insertInto(table)
    return result


def validate_file(spark: SparkSession, stage: Stage, path: str, run_dir: str) -> DataFrame:
    """Dry run of one staged file: every error that keeps it out of a by-name load; the table is not touched.

    Errors are those of ``validate_stage``, but two file columns for one table column give an error named
    ``name`` for that column, whose cells are not checked. Raises ``ValueError`` if the stage has no such file.
    """
    listed = stage.files.filter(F.col("path") == path)
    found = listed.select("file_schema").first()
    if found is None:
        raise ValueError(f"no staged file {path!r}")
    names = [f["name"].lower() for f in found["file_schema"] or ()]
    doubled = [(f.name, f.dataType.simpleString()) for f in TABLE_SCHEMA.fields if names.count(f.name) > 1]
    errors = validate_stage(spark, stage.restrict(listed), run_dir)
    if len(set(names)) == len(names):
        return errors
    by_name = spark.createDataFrame([(path, None, c, None, kind, "name") for c, kind in doubled], errors.schema)
    # An error without a type is the one that names all doubled columns at once.
    others = errors.filter(F.col("expected_type").isNotNull() & ~F.col("column_name").isin([c for c, _ in doubled]))
    return others.unionByName(by_name)


def load_whole_snapshots(spark: SparkSession, stage: Stage, table: str, run_dir: str) -> DataFrame:
    """Append each snapshot (the staged files of one folder) completely, or not at all if any of its files fails.

    Returns one row per snapshot: ``snapshot``, ``files``, ``failing_files`` and ``rows_loaded``.
    """
    result = prepare_load(spark, stage, run_dir)
    files = result.status.filter("selected").withColumn("snapshot", F.regexp_replace("path", "/[^/]*$", ""))
    failing = F.sort_array(F.collect_list(F.when(F.col("status") != "loaded", F.col("path"))))
    snapshots = files.groupBy("snapshot").agg(
        F.count("*").alias("files"), failing.alias("failing_files"), F.sum("rows_staged").alias("rows_staged")
    )
    whole = files.join(snapshots.filter(F.size("failing_files") == 0), "snapshot", "left_semi")
    result.conformed.join(whole, "file_id", "left_semi").select(*TABLE_COLUMNS).write.insertInto(table)
    rows_loaded = F.when(F.size("failing_files") == 0, F.col("rows_staged")).otherwise(0)
    return snapshots.select("snapshot", "files", "failing_files", rows_loaded.alias("rows_loaded"))


def repairing_expressions() -> list[str]:
    """An expression per table column that takes the field of its name and gives null where its text does not convert."""
    return [_value_sql(f"record['{f.name}']", f.dataType) for f in TABLE_SCHEMA.fields]


def recover_skipped_files(spark: SparkSession, stage: Stage, expressions: list[str], table: str, run_dir: str) -> DataFrame:
    """Append the readable files that a by-name load skips, through the caller's expressions.

    The i-th SQL expression fills the i-th table column and reads fields as ``record['name']``: texts, under
    lower-case names. Returns ``path`` and ``recovered`` for each skipped file; files without a
    readable schema, or with names equal but for case, can't be recovered.
    """
    if len(expressions) != len(TABLE_COLUMNS):
        raise ValueError(f"{len(expressions)} expressions for {len(TABLE_COLUMNS)} table columns")
    skipped = prepare_load(spark, stage, run_dir).status.filter("status = 'skipped'")
    names = F.transform("file_schema", lambda f: F.lower(f["name"]))
    readable = F.coalesce(F.size(F.array_distinct(names)) == F.size(names), F.lit(False)) & F.col("file_schema").isNotNull()
    files = stage.files.join(skipped, "file_id", "left_semi").select("file_id", "path", readable.alias("recovered"))
    fields = F.transform_keys(F.from_json("record", _RECORD_MAP), lambda name, _: F.lower(name))
    records = stage.records.join(files.filter("recovered"), "file_id", "left_semi").select(fields.alias("record"))
    typed = [f"CAST({e} AS {f.dataType.simpleString()}) AS `{f.name}`" for e, f in zip(expressions, TABLE_SCHEMA.fields, strict=True)]
    records.selectExpr(*typed).write.insertInto(table)
    return files.select("path", "recovered")


def schema_drift_report(files: DataFrame) -> DataFrame:
    """For each file with a readable schema, how its columns differ from the table's.

    ``missing_columns``: table columns absent from the file (table order);
    ``extra_columns``: file columns matching no table column, as spelled (file order);
    ``type_changes``: table columns whose file type differs from the table type (table order).
    """
    table_cols = f"array({', '.join(repr(c) for c in TABLE_COLUMNS)})"
    lowered = "transform(file_schema, f -> lower(f.name))"
    changes = ", ".join(
        f"CASE WHEN lower({_match_sql(f.name, BY_NAME)}.type) <> '{f.dataType.simpleString()}' THEN '{f.name}' END"
        for f in TABLE_SCHEMA.fields
    )
    return files.filter(F.col("file_schema").isNotNull()).selectExpr(
        "path",
        f"filter({table_cols}, c -> NOT array_contains({lowered}, c)) AS missing_columns",
        f"transform(filter(file_schema, f -> NOT array_contains({table_cols}, lower(f.name))), f -> f.name) AS extra_columns",
        f"array_compact(array({changes})) AS type_changes",
    )


def duplicate_staged_files(stage: Stage, pattern: str = PARQUET_PATTERN) -> DataFrame:
    """Parquet files whose multiset of record texts equals an earlier file's.

    Each file gets an order-independent fingerprint (record count, distinct records and
    two independent 64-bit hash sums over its records). Files sharing a fingerprint
    are checked exactly against the group's earliest file (by ``modified_at``, then
    path) by joining their (record, count) multisets, so no pair beyond one per file
    is ever compared.
    """
    files = stage.files.filter(is_selected(pattern) & F.col("file_schema").isNotNull()).select(
        "file_id", "path", "modified_at"
    )
    counted = stage.records.join(files.select("file_id"), "file_id", "left_semi").groupBy("file_id", "record").agg(
        F.count(F.lit(1)).alias("n")
    )
    h1 = F.xxhash64("record", "n")
    h2 = F.hash(F.concat(F.col("record"), F.lit("\u0000"), F.col("n").cast("string"))).cast("bigint")
    prints = counted.groupBy("file_id").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    ).join(files, "file_id")
    group = ["records", "distinct_records", "h1", "h2"]
    first = F.min_by(F.struct("file_id", "path"), F.struct("modified_at", "path")).over(Window.partitionBy(*group))
    candidates = prints.withColumn("_first", first).filter(F.col("_first.file_id") != F.col("file_id")).select(
        "file_id", "path", "records", "distinct_records",
        F.col("_first.file_id").alias("first_id"), F.col("_first.path").alias("same_as"),
    )
    mine = counted.join(candidates.select("file_id", "first_id"), "file_id")
    theirs = counted.select(F.col("file_id").alias("first_id"), "record", "n")
    matched = mine.join(theirs, ["first_id", "record", "n"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("matched")
    )
    return (
        candidates.join(matched, "file_id")
        .filter(F.col("matched") == F.col("distinct_records"))
        .select("path", "same_as", F.col("records").cast("bigint"))
    )
