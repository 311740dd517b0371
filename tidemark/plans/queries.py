"""Ready-to-run jobs over a folder of input tables, one function per job.

Each function takes a SparkSession and the folder holding the tables (each stored
as ``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that load or
rewrite a table create their own table and work folder under the session's shared
work root, so runs never interfere with each other.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import tables, versions
from tidemark.operators import clean, impact, load, profile, quality
from tidemark.plans import guard, transform
from tidemark.schemas import FEED_COLUMNS, PERIOD_COLUMNS, TABLE_COLUMNS, TYPED_FEED_SCHEMA
from tidemark.session import new_run_dir, read_table, unique_name
from tidemark.sources.files import land_raw
from tidemark.sources.stage import audit_objects
from tidemark.sources.stage import list_stage as _list_stage
from tidemark.sources.stage import missed_notifications as _missed_notifications
from tidemark.sources.stage import scan_stage as _scan_stage
from tidemark.sources.stage import stage_from_tables

log = logging.getLogger(__name__)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_feed")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_stats")


def _new_table(spark: SparkSession, prefix: str) -> str:
    return tables.recreate_table(spark, unique_name(prefix), new_run_dir(spark, f"{prefix}-table"))


def _table_from_stats(spark: SparkSession, tables_dir: str, prefix: str) -> str:
    """A fresh destination table holding the rows of ``market_stats``."""
    name = _new_table(spark, prefix)
    tables.append(_stats(spark, tables_dir), name)
    return name


# Cleaning steps, each over the raw feed.

def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 table columns of every feed row, text unchanged."""
    return clean.select_columns(_feed(spark, tables_dir))


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose 24 selected cells are all present."""
    return clean.drop_null_rows(clean.select_columns(_feed(spark, tables_dir)), FEED_COLUMNS)


def strip_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's city as published and with its commas removed."""
    return _feed(spark, tables_dir).select("table_id", "city", clean.strip_commas(F.col("city")).alias("city_clean"))


def cast_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period texts and their lenient dates, for every feed row."""
    feed = _feed(spark, tables_dir).select(
        *[F.col(c).alias(f"{c}_text") for c in PERIOD_COLUMNS], *PERIOD_COLUMNS
    )
    return clean.cast_dates(feed)


def extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period dates and their calendar years, for every feed row."""
    feed = clean.cast_dates(_feed(spark, tables_dir).select(*PERIOD_COLUMNS))
    return clean.extract_year(feed)


def month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period dates and their full English month names, for every feed row."""
    feed = clean.cast_dates(_feed(spark, tables_dir).select(*PERIOD_COLUMNS))
    return clean.month_name(feed)


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: all rows, missing cells, 'NA' cells, 'NaN' cells and blank cells."""
    return profile.feed_null_profile(_feed(spark, tables_dir))


def drop_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected column: rows where it is missing and rows where it is the first missing cell."""
    return profile.drop_reason_counts(_feed(spark, tables_dir))


def invalid_period_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period texts that do not name a valid date, with how many rows carry each."""
    return profile.invalid_period_values(_feed(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions whose city name is spelled in more than one way, with all spellings."""
    return profile.city_name_variants(_feed(spark, tables_dir))


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the feed before and after cleaning."""
    return profile.dataset_shape(_feed(spark, tables_dir))


def preview_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any five raw feed rows, all columns."""
    return tables.preview(_feed(spark, tables_dir), 5)


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning itself over the feed as text: 58 columns in, 28 out, nothing written."""
    return clean.clean_feed(_feed(spark, tables_dir))


def clean_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dropped rows, written to their own folder next to the kept rows, read back."""
    run = new_run_dir(spark, "quarantine")
    result = transform.clean_with_quarantine(spark, _feed(spark, tables_dir), f"{run}/cleaned", f"{run}/quarantine")
    return result.quarantine


def clean_feed_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook transform over the feed as text: shapes reported, Parquet written, rows read back."""
    run = new_run_dir(spark, "clean-strings")
    return transform.clean_feed_strings(spark, _feed(spark, tables_dir), f"{run}/cleaned").cleaned


def write_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned feed written twice to one folder (the second write replaces the first), read back."""
    out = f"{new_run_dir(spark, 'write-parquet')}/cleaned"
    cleaned = clean.clean_feed(_feed(spark, tables_dir))
    transform.write_snapshot(spark, cleaned, out)
    transform.write_snapshot(spark, cleaned, out)
    return spark.read.parquet(out)


def land_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone after landing the feed into an empty zone; a second run in skip mode leaves it."""
    raw = f"{new_run_dir(spark, 'raw-zone')}/raw"
    feed = _feed(spark, tables_dir)
    first = land_raw(spark, feed, raw, "overwrite")
    second = land_raw(spark, feed, raw, "skip")
    log.info("%s; %s", first.message, second.message)
    return spark.read.parquet(raw)


# The destination table.

def recreate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table loaded with ``market_stats`` and then reset: recreated empty, typed, with a new epoch."""
    name = _table_from_stats(spark, tables_dir, "market_stats_reset")
    tables.recreate_table(spark, name, new_run_dir(spark, "reset-table"))
    return spark.table(name)


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and Spark type names of the destination table, in table order."""
    view = unique_name("market_stats_view")
    _stats(spark, tables_dir).createOrReplaceTempView(view)
    return tables.describe_table(spark, view)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten rows of the destination table, all columns."""
    return tables.preview(_stats(spark, tables_dir).select(*TABLE_COLUMNS), 10)


def dedupe_replayed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table loaded with ``market_stats`` has its repeats removed in place; its rows afterwards."""
    table = _table_from_stats(spark, tables_dir, "market_stats_dedupe")
    root = new_run_dir(spark, "dedupe-table")
    tables.replace_contents(spark, table, quality.dedupe_replayed_rows(spark.table(table)), root)
    return spark.table(table)


def latest_per_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent version of each market observation."""
    return quality.latest_per_market(_stats(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market keys on several rows, split into exact repeats and conflicting versions."""
    return quality.duplicate_key_report(_stats(spark, tables_dir))


def guarded_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures' medians in ``market_stats`` and in the cleaned feed, which replaces the rows only if all are alike."""
    table = _table_from_stats(spark, tables_dir, "market_stats_guarded")
    return guard.guarded_refresh(spark, _feed(spark, tables_dir), new_run_dir(spark, "guarded"), table)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each market observation, and until when it was current."""
    return quality.version_history(_stats(spark, tables_dir))


def load_full_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed columns and rows in a typed table of their own."""
    root = new_run_dir(spark, "typed-feed")
    table = tables.recreate_table(spark, unique_name("market_feed_typed"), root, TYPED_FEED_SCHEMA)
    failed = transform.load_typed_feed(spark, _feed(spark, tables_dir), table, root)
    log.warning("cells that did not convert: %s", {c: n for c, n in failed.items() if n})
    return spark.table(table)


def city_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per city: latest name, state and metro code, first and last period, rows."""
    return quality.city_directory(_stats(spark, tables_dir))


def stale_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that stopped reporting before the table's latest period, with months behind."""
    return quality.stale_markets(_stats(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing inside each monthly market series."""
    return quality.series_gaps(_stats(spark, tables_dir))


# The stage.

def list_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object under the stage prefix: path, size and modification time."""
    return _list_stage(stage_from_tables(spark, tables_dir).files)


def scan_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the stage's readable Parquet files; unreadable ones are logged."""
    records, unreadable = _scan_stage(stage_from_tables(spark, tables_dir))
    for row in unreadable.select("path").collect():
        log.warning("unreadable staged file left out: %s", row["path"])
    return records


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 table fields of every staged record, by exact name, typed."""
    return load.extract_fields(read_table(spark, tables_dir, "staged_rows"))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record in table types, with its count of cells that did not convert."""
    return load.conform_types(stage_from_tables(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each readable staged file's columns differ from the table's."""
    return load.schema_drift_report(read_table(spark, tables_dir, "staged_files"))


def validate_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error a by-name load of the stage would meet; no table is changed."""
    return load.validate_stage(spark, stage_from_tables(spark, tables_dir), new_run_dir(spark, "validate"))


def _load(spark: SparkSession, tables_dir: str, mode: str) -> tuple[str, load.LoadResult]:
    table = _new_table(spark, "market_stats_stage")
    result = load.load_stage(spark, stage_from_tables(spark, tables_dir), table, new_run_dir(spark, "load"), mode)
    for row in result.status.filter(F.col("status") == "skipped").select("path", "errors").collect():
        log.warning("skipped %s with %d errors", row["path"], row["errors"])
    return table, result


def load_stage_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading every loadable staged file, columns matched by name."""
    table, _ = _load(spark, tables_dir, load.BY_NAME)
    return spark.table(table)


def load_stage_by_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading staged files through the 28-expression mapping."""
    table, _ = _load(spark, tables_dir, load.BY_MAPPING)
    return spark.table(table)


def skip_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A by-name load's verdict for every staged object: loaded, skipped or ignored."""
    _, result = _load(spark, tables_dir, load.BY_NAME)
    return result.status.select("path", "status", "rows_loaded", "errors")


def reconcile_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged Parquet file: records staged, rejected and loaded, and file errors."""
    _, result = _load(spark, tables_dir, load.BY_NAME)
    return result.status.filter(F.col("selected")).select(
        "path", "rows_staged", "rows_rejected", "file_error", "rows_loaded"
    )


def append_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loadable staged file: records that repeat rows of the table, revise known observations or are new to it."""
    return impact.append_impact(spark, stage_from_tables(spark, tables_dir), _stats(spark, tables_dir), new_run_dir(spark, "impact"))


def duplicate_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged Parquet files that repeat an earlier file's records under a new name."""
    return load.duplicate_staged_files(stage_from_tables(spark, tables_dir))


def missed_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged Parquet files on which the listing and the notifications disagree."""
    return _missed_notifications(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "file_events"))


def audit_stage_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged Parquet object opened and compared with the listing, to find uploads that were cut short."""
    return audit_objects(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "staged_objects"))


def validate_named_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the newest Parquet file whose periods are timestamps: every error that keeps it out of the table."""
    stage = stage_from_tables(spark, tables_dir)
    timestamps = F.exists("file_schema", lambda f: (F.lower(f["name"]) == "period_begin") & (f["type"] == "timestamp"))
    newest = stage.files.filter(F.col("path").endswith(".parquet") & timestamps).orderBy(F.desc("modified_at"), F.desc("path")).first()
    if newest is None:
        return load.validate_stage(spark, stage.restrict(stage.files.limit(0)), new_run_dir(spark, "validate")).limit(0)
    return load.validate_file(spark, stage, newest["path"], new_run_dir(spark, "validate"))


def load_whole_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load that takes each staged snapshot completely or not at all did with every snapshot."""
    table = _new_table(spark, "market_stats_snapshots")
    return load.load_whole_snapshots(spark, stage_from_tables(spark, tables_dir), table, new_run_dir(spark, "load"))


def recover_skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of readable files that a by-name load skips, with unconvertible cells as nulls."""
    table = _new_table(spark, "market_stats_recovered")
    stage = stage_from_tables(spark, tables_dir)
    files = load.recover_skipped_files(spark, stage, load.repairing_expressions(), table, new_run_dir(spark, "recover"))
    log.warning("%d skipped files still can't load", files.filter("NOT recovered").count())
    return spark.table(table)
