"""Edge cases of the feed cleaning, each a valid row with one thing changed.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import clean, profile
from tidemark.schemas import FEED_COLUMNS, RAW_FEED_COLUMNS, TABLE_COLUMNS
from tidemark.sources.feed import read_feed_tsv

VALID = {
    "period_begin": "2024-01-01", "period_end": "2024-01-31", "period_duration": "30",
    "region_type": "place", "region_type_id": "6", "table_id": "100001", "is_seasonally_adjusted": "f",
    "region": "Town A, ST", "city": "Town A", "state": "State", "state_code": "ST",
    "property_type": "All Residential", "property_type_id": "1", "median_sale_price": "300000",
    "median_list_price": "310000.0", "median_ppsf": "150.5", "median_list_ppsf": "155.25",
    "homes_sold": "12", "inventory": "40", "months_of_supply": "2.5", "median_dom": "30",
    "avg_sale_to_list": "0.98", "sold_above_list": "0.25", "parent_metro_region": "Metro, ST metro area",
    "parent_metro_region_metro_code": "00123", "last_updated": "2025-03-10 14:00:00",
}


def feed(spark, *changes):
    rows = []
    for change in changes:
        row = {c: VALID.get(c) for c in RAW_FEED_COLUMNS}
        row.update(change)
        rows.append(tuple(row[c] for c in RAW_FEED_COLUMNS))
    schema = ", ".join(f"{c} string" for c in RAW_FEED_COLUMNS)
    return spark.createDataFrame(rows, schema)


def cleaned(spark, change):
    return clean.clean_feed(feed(spark, change)).collect()


def test_commas_removed_without_trimming(spark):
    rows = cleaned(spark, {"city": "Town, 4, East "})
    assert rows[0]["city"] == "Town 4 East "


def test_city_of_only_a_comma_is_kept_as_empty(spark):
    rows = cleaned(spark, {"city": ","})
    assert len(rows) == 1 and rows[0]["city"] == ""


@pytest.mark.parametrize("city", [None, ""])
def test_missing_city_drops_the_row(spark, city):
    assert cleaned(spark, {"city": city}) == []


def test_single_space_city_is_present(spark):
    assert len(cleaned(spark, {"city": " "})) == 1


def test_null_outside_selected_columns_keeps_the_row(spark):
    assert len(cleaned(spark, {"region": None, "price_drops": None})) == 1


@pytest.mark.parametrize("text", ["junk", "2024-02-30", "01/05/2024", "2024-03", "2024-1-5", "unknown"])
def test_malformed_period_keeps_row_with_null_date(spark, text):
    rows = cleaned(spark, {"period_begin": text})
    assert len(rows) == 1
    assert rows[0]["period_begin"] is None
    assert rows[0]["period_begin_in_years"] is None and rows[0]["period_begin_in_months"] is None


def test_period_with_time_gives_its_date(spark):
    row = cleaned(spark, {"period_begin": "2024-01-05 10:00:00"})[0]
    assert row["period_begin"] == dt.date(2024, 1, 5)
    assert (row["period_begin_in_years"], row["period_begin_in_months"]) == (2024, "January")


def test_period_spanning_two_years(spark):
    row = cleaned(spark, {"period_begin": "2023-12-01", "period_end": "2024-02-29"})[0]
    assert (row["period_begin_in_years"], row["period_end_in_years"]) == (2023, 2024)
    assert (row["period_begin_in_months"], row["period_end_in_months"]) == ("December", "February")


def test_text_read_keeps_nan_and_na(spark):
    assert len(cleaned(spark, {"median_ppsf": "NaN"})) == 1
    assert len(cleaned(spark, {"median_ppsf": "NA"})) == 1


def test_repeated_rows_both_kept(spark):
    assert len(clean.clean_feed(feed(spark, {}, {})).collect()) == 2


def test_absent_column_is_an_analysis_error(spark):
    with pytest.raises(Exception):
        clean.select_columns(feed(spark, {}).drop("inventory")).schema


def test_upper_case_header_resolves_to_requested_spelling(spark):
    df = feed(spark, {}).withColumnRenamed("city", "CITY")
    assert clean.select_columns(df).columns == FEED_COLUMNS


def test_output_has_28_columns_in_table_order(spark):
    assert clean.clean_feed(feed(spark, {})).columns == TABLE_COLUMNS


def test_inferred_read_drops_nan_and_reads_codes_as_numbers(spark, tmp_path):
    df = feed(spark, {}, {"median_ppsf": "NaN", "table_id": "100002"}, {"median_ppsf": "140.0", "table_id": "100003"})
    path = str(tmp_path / "feed")
    (df.coalesce(1).write.option("sep", "\t").option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("compression", "gzip")
     .option("emptyValue", "").option("nullValue", "").csv(path))
    typed = read_feed_tsv(spark, path, infer=True)
    assert dict(typed.dtypes)["parent_metro_region_metro_code"] == "int"
    assert dict(typed.dtypes)["median_ppsf"] == "double"
    rows = clean.clean_feed(typed).collect()
    assert sorted(r["table_id"] for r in rows) == [100001, 100003]
    assert rows[0]["parent_metro_region_metro_code"] == 123


def test_string_read_keeps_leading_zeros_and_spaces(spark, tmp_path):
    path = str(tmp_path / "feed")
    (feed(spark, {"city": " Town A "}).coalesce(1).write.option("sep", "\t").option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("compression", "gzip").csv(path))
    rows = clean.clean_feed(read_feed_tsv(spark, path)).collect()
    assert rows[0]["parent_metro_region_metro_code"] == "00123"
    assert rows[0]["city"] == " Town A "


def test_quarantine_and_kept_rows_account_for_the_feed(spark):
    df = feed(spark, {}, {"city": None}, {"inventory": "", "median_dom": None}, {"city": ","})
    q = profile.quarantine(df).collect()
    assert len(q) + clean.clean_feed(df).count() == 4
    assert sorted(tuple(r["missing_columns"]) for r in q) == [("city",), ("inventory", "median_dom")]


def test_drop_reasons_sum_to_dropped_rows(spark):
    df = feed(spark, {}, {"city": None, "inventory": ""}, {"inventory": ""}, {"period_begin": None})
    reasons = profile.drop_reason_counts(df).collect()
    dropped = df.count() - clean.clean_feed(df).count()
    assert sum(r["first_missing"] for r in reasons) == dropped == 3
    by_name = {r["column_name"]: r for r in reasons}
    assert by_name["inventory"]["rows_missing"] == 2 and by_name["inventory"]["first_missing"] == 1


def test_cleaning_plan_has_no_shuffle_and_reads_only_selected_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = clean.clean_feed(spark.read.parquet(f"{sf001}/market_feed.parquet"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert scan.count(":string") == len(FEED_COLUMNS)
    assert "PushedFilters" in plan


def test_lenient_dates_agree_between_expression_forms(spark):
    from tidemark.functions import lenient_date_from_text
    from tidemark.functions import sqltext

    texts = ["2024-01-05", "2024-01-05 10:00:00", "2024-02-30", "2024-03", "x", None, "2024-01-05T10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    a = df.select(lenient_date_from_text(F.col("t")).alias("d")).collect()
    b = df.selectExpr(f"{sqltext.lenient_date('t')} AS d").collect()
    assert a == b
    assert [r["d"] for r in a] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_strip_step_matches_expression(spark):
    df = feed(spark, {"city": "A, B,, C "})
    assert clean.strip_city_commas(df).collect()[0]["city"] == "A B C "


def test_column_and_sql_conversions_agree(spark):
    from pyspark.sql import types as T

    from tidemark.functions import from_text
    from tidemark.functions import sqltext

    texts = ["30", "30.0", "-7", "2.7", "NA", "NaN", "1e3", "", None, "2025-03-10 14:00:00", "2025-03-10", "2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    def values(rows):
        return [("NaN" if isinstance(r["v"], float) and r["v"] != r["v"] else r["v"]) for r in rows]

    for target in [T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()]:
        a = df.select(from_text(F.col("t"), target).alias("v")).collect()
        b = df.selectExpr(f"{sqltext.from_text('t', target)} AS v").collect()
        assert values(a) == values(b), target
    ints = [r["v"] for r in df.select(from_text(F.col("t"), T.IntegerType()).alias("v")).collect()]
    assert ints == [30, None, -7, None, None, None, None, None, None, None, None, None]


def test_typed_read_rejects_reordered_headers(spark, tmp_path):
    from tidemark.schemas import RAW_FEED_SCHEMA
    from tidemark.sources.feed import read_feed_tsv_typed

    path = str(tmp_path / "feed")
    df = feed(spark, {})
    df.select(*reversed(df.columns)).coalesce(1).write.option("sep", "\t").option("header", True).csv(path)
    with pytest.raises(Exception):
        read_feed_tsv_typed(spark, path, RAW_FEED_SCHEMA).collect()
    ok = str(tmp_path / "ok")
    df.coalesce(1).write.option("sep", "\t").option("header", True).csv(ok)
    assert read_feed_tsv_typed(spark, ok, RAW_FEED_SCHEMA).count() == 1
