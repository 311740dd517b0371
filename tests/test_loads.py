"""Stage loads: per-file verdicts, binding by name and by mapping, dry runs and drift reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.stage_builder import build_stage
from tidemark import tables
from tidemark.operators import load
from tidemark.schemas import TABLE_COLUMNS
from tidemark.session import new_run_dir, unique_name
from tidemark.sources.stage import Stage, list_stage, scan_stage


@pytest.fixture(scope="module")
def stage(spark):
    files, records = build_stage(spark)
    return Stage(files, records)


def run_load(spark, stage, mode):
    name = tables.recreate_table(spark, unique_name("load_test"), new_run_dir(spark, "load-test-table"))
    result = load.load_stage(spark, stage, name, new_run_dir(spark, "load-test"), mode)
    status = {r["path"].rsplit("/", 1)[1]: r for r in result.status.collect()}
    return spark.table(name), status, result


def test_by_name_loads_good_shuffled_and_drifted_files(spark, stage):
    table, status, _ = run_load(spark, stage, load.BY_NAME)
    verdicts = {k: (v["status"], v["errors"]) for k, v in status.items()}
    assert verdicts == {
        "good.parquet": ("loaded", 0), "shuffled.parquet": ("loaded", 0), "drift.parquet": ("loaded", 0),
        "timestamp_periods.parquet": ("skipped", 2), "bad_cell.parquet": ("skipped", 1),
        "truncated.parquet": ("skipped", 1), "_SUCCESS": ("ignored", 0), "notes.txt": ("ignored", 0),
        "dupe_names.parquet": ("skipped", 1),
    }
    rows = table.collect()
    assert len(rows) == 5
    by_id = {}
    for r in rows:
        by_id.setdefault(r["table_id"], []).append(r)
    assert len(by_id[1]) == 2 and by_id[1][0] == by_id[1][1]
    assert by_id[3][0]["median_list_ppsf"] is None
    good = by_id[1][0]
    assert good["period_begin"] == dt.date(2024, 5, 1)
    assert good["parent_metro_region_metro_code"] == "123"
    assert good["period_begin_in_years"] == "2024"
    assert good["homes_sold"] == 12.0
    assert good["last_updated"] == dt.datetime(2025, 3, 10, 14, 0)
    assert table.schema.simpleString() == tables.TABLE_SCHEMA.simpleString()


def test_by_mapping_binds_exact_names_and_truncates_timestamps(spark, stage):
    table, status, _ = run_load(spark, stage, load.BY_MAPPING)
    assert status["timestamp_periods.parquet"]["status"] == "loaded"
    assert status["shuffled.parquet"]["status"] == "loaded"
    assert status["bad_cell.parquet"]["status"] == "skipped"
    rows = table.collect()
    from_ts = [r for r in rows if r["table_id"] == 4]
    assert from_ts[0]["period_begin"] == dt.date(2024, 5, 1)
    all_null = [r for r in rows if all(r[c] is None for c in TABLE_COLUMNS)]
    assert len(all_null) == 2


def test_dry_run_reports_every_error_and_leaves_no_table(spark, stage):
    errors = load.validate_stage(spark, stage, new_run_dir(spark, "validate-test")).collect()
    got = sorted((e["path"].rsplit("/", 1)[1], e["row_index"], e["column_name"], e["value"]) for e in errors)
    assert ("bad_cell.parquet", 1, "median_sale_price", "NA") in got
    assert ("timestamp_periods.parquet", None, "period_begin", None) in got
    assert ("timestamp_periods.parquet", None, "period_end", None) in got
    assert ("truncated.parquet", None, None, None) in got
    assert len(got) == 5


def test_rows_loaded_plus_rejected_account_for_staged(spark, stage):
    _, status, _ = run_load(spark, stage, load.BY_NAME)
    for row in status.values():
        assert row["rows_loaded"] in (0, row["rows_staged"])
    assert status["bad_cell.parquet"]["rows_rejected"] == 1
    assert status["timestamp_periods.parquet"]["file_error"] is True


def test_conform_counts_truncation_as_error(spark, stage):
    rows = {(r["file_id"], r["row_index"]): r for r in load.conform_types(stage).collect()}
    assert rows[(4, 0)]["row_errors"] == 2 and rows[(4, 0)]["period_begin"] == dt.date(2024, 5, 1)
    assert rows[(5, 1)]["row_errors"] == 1 and rows[(5, 1)]["median_sale_price"] is None
    assert rows[(5, 0)]["median_sale_price"] == 612500.0
    assert rows[(1, 0)]["row_errors"] == 0


def test_schema_drift_report(spark, stage):
    drift = {r["path"].rsplit("/", 1)[1]: r for r in load.schema_drift_report(stage.files).collect()}
    assert drift["drift.parquet"]["missing_columns"] == ["median_list_ppsf"]
    assert drift["drift.parquet"]["extra_columns"] == ["source_note"]
    assert "period_begin" in drift["timestamp_periods.parquet"]["type_changes"]
    assert "truncated.parquet" not in drift


def test_duplicate_files_found_against_earliest_copy(spark, stage):
    files = stage.files.unionByName(stage.files.filter(F.col("file_id") == 1).withColumns({
        "file_id": F.lit(10).cast("bigint"), "path": F.lit("stage/transformed-data/run/copy.parquet"),
        "modified_at": F.col("modified_at") + F.expr("interval 1 hour"),
    }))
    records = stage.records.unionByName(stage.records.filter(F.col("file_id") == 1).withColumn("file_id", F.lit(10).cast("bigint")))
    dupes = load.duplicate_staged_files(Stage(files, records)).collect()
    assert [(r["path"].rsplit("/", 1)[1], r["same_as"].rsplit("/", 1)[1], r["records"]) for r in dupes] == [
        ("copy.parquet", "good.parquet", 2)
    ]


def test_listing_and_scan(spark, stage):
    assert list_stage(stage.files).count() == 9
    records, unreadable = scan_stage(stage)
    assert [r["path"].rsplit("/", 1)[1] for r in unreadable.collect()] == ["truncated.parquet"]
    assert records.count() == 9


def test_stage_read_from_real_parquet_files(spark, sf001, tmp_path):
    from tidemark.sources.stage import stage_from_directory

    prefix = str(tmp_path / "stage")
    rows = spark.read.parquet(f"{sf001}/market_stats.parquet").select(*TABLE_COLUMNS).limit(20)
    rows.coalesce(1).write.parquet(f"{prefix}/good")
    reversed_upper = rows.select(*[F.col(c).alias(c.upper()) for c in reversed(TABLE_COLUMNS)])
    reversed_upper.coalesce(1).write.parquet(f"{prefix}/shuffled")
    with_ts = rows.withColumn("period_begin", F.col("period_begin").cast("timestamp"))
    with_ts.coalesce(1).write.parquet(f"{prefix}/timestamps")
    # Made-up bytes standing in for a truncated upload.
    (tmp_path / "stage" / "broken.parquet").write_bytes(b"PAR1 truncated")
    (tmp_path / "stage" / "notes.txt").write_text("made-up note")
    stage = stage_from_directory(spark, prefix)
    table, status, _ = run_load(spark, stage, load.BY_NAME)
    by_dir = {}
    for name, row in status.items():
        by_dir[name if name.endswith((".txt", "broken.parquet")) else row["path"].split("/")[-2]] = row["status"]
    assert by_dir == {"good": "loaded", "shuffled": "loaded", "timestamps": "skipped",
                      "broken.parquet": "skipped", "notes.txt": "ignored"}
    want = sorted(map(tuple, rows.collect()), key=repr)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(want * 2, key=repr)


def test_one_named_file_is_checked_on_its_own(spark, stage):
    paths = {r["path"].rsplit("/", 1)[1]: r["path"] for r in stage.files.select("path").collect()}
    errors = load.validate_file(spark, stage, paths["bad_cell.parquet"], new_run_dir(spark, "validate-test")).collect()
    assert [(e["row_index"], e["column_name"], e["value"], e["reason"]) for e in errors] == [(1, "median_sale_price", "NA", "conversion")]
    with pytest.raises(ValueError, match="no staged file"):
        load.validate_file(spark, stage, "elsewhere.parquet", new_run_dir(spark, "validate-test"))


def test_names_equal_but_for_case_are_reported_for_their_column(spark):
    schema = "file_id bigint, path string, modified_at timestamp, file_schema array<struct<name:string,type:string>>"
    columns = [("City", "string"), ("city", "string"), ("median_dom", "string"), ("Note", "string"), ("note", "string")]
    files = spark.createDataFrame([(1, "a/x.parquet", dt.datetime(2025, 1, 1), columns)], schema)
    record = '{"City": "A", "city": "B", "median_dom": "NA", "Note": "", "note": ""}'
    records = spark.createDataFrame([(1, 0, record)], "file_id bigint, row_index bigint, record string")
    errors = load.validate_file(spark, Stage(files, records), "a/x.parquet", new_run_dir(spark, "validate-test")).collect()
    assert {(e["row_index"], e["column_name"], e["expected_type"], e["reason"]) for e in errors} == {
        (None, "city", "string", "name"), (0, "median_dom", "double", "conversion")
    }


def test_skipped_files_load_through_the_callers_expressions(spark, stage):
    table = tables.recreate_table(spark, unique_name("recovered_test"), new_run_dir(spark, "recovered-test"))
    expressions = ["NULL"] * len(TABLE_COLUMNS)
    expressions[TABLE_COLUMNS.index("table_id")] = "try_cast(record['table_id'] AS INT) + 1000"
    files = load.recover_skipped_files(spark, stage, expressions, table, new_run_dir(spark, "recover-test"))
    got = {r["path"].rsplit("/", 1)[1]: r["recovered"] for r in files.collect()}
    assert got == {"bad_cell.parquet": True, "timestamp_periods.parquet": True, "truncated.parquet": False, "dupe_names.parquet": False}
    rows = spark.table(table).collect()
    assert rows and all(r["table_id"] > 1000 and r["city"] is None for r in rows)
    with pytest.raises(ValueError, match="27 expressions"):
        load.recover_skipped_files(spark, stage, expressions[1:], table, new_run_dir(spark, "recover-test"))


def test_a_load_can_stop_on_any_error(spark, stage):
    table = tables.recreate_table(spark, unique_name("abort_test"), new_run_dir(spark, "abort-test-table"))
    with pytest.raises(load.LoadFailed, match="4 staged files"):
        load.load_stage(spark, stage, table, new_run_dir(spark, "abort-test"), on_error="abort")
    assert spark.table(table).count() == 0


def nested_expressions() -> list[str]:
    expressions = [f"record:{c}" for c in TABLE_COLUMNS]
    expressions[TABLE_COLUMNS.index("median_sale_price")] = "record:price.median"
    expressions[TABLE_COLUMNS.index("city")] = "upper(try_variant_get(record, '$.place.names[0]', 'string'))"
    return expressions


def test_the_callers_expressions_reach_into_nested_records(spark):
    schema = "file_id bigint, path string, modified_at timestamp, file_schema array<struct<name:string,type:string>>"
    columns = [("table_id", "int"), ("price", "struct"), ("place", "struct"), ("period_begin", "timestamp")]
    files = spark.createDataFrame([(k, f"a/{k}.parquet", dt.datetime(2025, 1, 1), columns) for k in (1, 2, 3)], schema)
    good = '{"table_id": 7, "period_begin": "2024-05-01 00:00:00", "price": {"median": 612500.0}, "place": {"names": ["Ash", "Elm"]}}'
    records = spark.createDataFrame([
        (1, 0, good), (1, 1, '{"table_id": null, "Table_ID": 8}'), (2, 0, good), (2, 1, '{"price": {"median": "NA"}}'), (3, 0, '{"table_id": '),
    ], "file_id bigint, row_index bigint, record string")
    table = tables.recreate_table(spark, unique_name("nested_test"), new_run_dir(spark, "nested-test"))
    result = load.load_stage(spark, Stage(files, records), table, new_run_dir(spark, "nested-load"), expressions=nested_expressions())
    rows = {(r["table_id"], r["city"], r["median_sale_price"], r["period_begin"]) for r in spark.table(table).collect()}
    assert rows == {(7, "ASH", 612500.0, dt.date(2024, 5, 1)), (None, None, None, None)}
    errors = {(e["path"], e["row_index"], e["column_name"], e["value"]) for e in result.errors.collect()}
    assert errors == {("a/2.parquet", 1, "median_sale_price", "NA"), ("a/3.parquet", 0, None, '{"table_id": ')}
    with pytest.raises(ValueError, match="1 expressions"):
        load.load_stage(spark, Stage(files, records), table, new_run_dir(spark, "nested-load"), expressions=["NULL"])


def test_real_files_load_as_typed_columns(spark, tmp_path):
    """Only the columns that the table needs are read, no text is parsed, and nothing is joined by file."""
    from tidemark.sources.stage import stage_from_directory

    source = "7 AS Table_ID, 'Ash' AS City, {price} AS median_sale_price, 12.0D AS period_duration, 'x' AS note, struct(1.5D AS median) AS price"
    for name, price in (("good", "'612500.0'"), ("bad", "'NA'")):
        spark.sql(f"SELECT {source.format(price=price)}").write.parquet(str(tmp_path / name))
    stage = stage_from_directory(spark, str(tmp_path))
    result = load.prepare_load(spark, stage, new_run_dir(spark, "typed-test"))
    assert [(r["table_id"], r["city"], r["median_sale_price"], r["period_duration"]) for r in result.loaded.collect()] == [(7, "Ash", 612500.0, 12)]
    assert [(e["column_name"], e["value"]) for e in result.errors.collect()] == [("median_sale_price", "NA")]
    plan = load.conform_stage(stage, load.file_plan(stage.files), load.BY_NAME)._jdf.queryExecution().executedPlan().toString()
    assert "json" not in plan.lower() and "Join" not in plan and "Exchange" not in plan and "note" not in plan.split("ReadSchema")[1]

    mapped = load.prepare_load(spark, stage, new_run_dir(spark, "typed-test"), expressions=["record:price.median"] * 22 + ["NULL"] * 6)
    assert mapped.status.filter("status = 'skipped'").count() == 2  # 1.5 is no date and no whole number
    prices = ["record:price.median" if c == "median_sale_price" else "NULL" for c in TABLE_COLUMNS]
    mapped = load.prepare_load(spark, stage, new_run_dir(spark, "typed-test"), expressions=prices)
    assert [r["median_sale_price"] for r in mapped.loaded.collect()] == [1.5, 1.5]
