"""The monthly refresh: replace and append modes, validation before the table changes, raw zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import tables, versions
from tidemark.plans import guard, months, queries
from tidemark.schemas import TABLE_COLUMNS
from tidemark.session import new_run_dir, read_table, unique_name
from tidemark.sources import files


def new_table(spark):
    return tables.recreate_table(spark, unique_name("refresh_test"), new_run_dir(spark, "refresh-test-table"))


def test_land_raw_overwrites_or_skips(spark, sf001):
    feed = read_table(spark, sf001, "market_feed")
    raw = f"{new_run_dir(spark, 'raw-test')}/raw"
    assert files.land_raw(spark, feed.limit(5), raw, "overwrite").written
    skipped = files.land_raw(spark, feed, raw, "skip")
    assert not skipped.written and "left untouched" in skipped.message
    assert spark.read.parquet(raw).count() == 5
    files.land_raw(spark, feed, raw, "overwrite")
    assert spark.read.parquet(raw).count() == feed.count()


def with_prices_times(feed, factor):
    return feed.withColumn("median_sale_price", (F.expr("try_cast(median_sale_price AS DOUBLE)") * factor).cast("string"))


def test_medians_are_near_the_middle(spark, sf001):
    stats = read_table(spark, sf001, "market_stats")
    for r in guard.measure_medians(stats, "median").collect():
        values = stats.filter(f"NOT isnan({r['measure']})")
        below, above, all_ = values.selectExpr(
            f"count_if({r['measure']} < {r['median']!r}D)", f"count_if({r['measure']} > {r['median']!r}D)", f"count({r['measure']})").first()
        assert max(below, above) <= 0.51 * all_
    empty = guard.compare_measures(stats.limit(0), stats)
    assert empty.filter("accepted OR table_median IS NOT NULL OR ratio IS NOT NULL").isEmpty()


def test_versions_come_back_and_the_current_one_stays(spark):
    table = versions.VersionedTable(spark, unique_name("versions_test"))
    numbers = lambda rows: sorted(r["id"] for r in rows.collect())
    assert table.replace(spark.range(3), "load") == 1
    assert table.replace(spark.table(table.name).filter("id > 0"), "filter") == 2
    assert table.restore(1) == 3 and numbers(spark.table(table.name)) == [0, 1, 2]
    # Version 1 is retired, but version 3 shares its data.
    assert table.clean_up(keep=1) == []
    assert numbers(spark.table(table.name)) == numbers(table.read(3)) == [0, 1, 2]
    for gone in (1, 2, 9):
        with pytest.raises(versions.VersionGone):
            table.restore(gone)
    with pytest.raises(ValueError):
        table.clean_up(keep=0)

    later = versions.VersionedTable(spark, table.name)  # as a later run opens it
    assert later.replace(spark.range(1)) == 4
    left = later.clean_up(keep=1)
    assert len(left) == 1 and numbers(spark.table(left[0])) == [0, 1, 2]  # data of another run is never removed
    assert numbers(spark.table(table.name)) == [0]


def test_only_changed_months_are_written(spark, sf001):
    path = new_run_dir(spark, "months-test")
    read_table(spark, sf001, "market_stats").select(*TABLE_COLUMNS).write.parquet(f"{path}/stats")
    rows = spark.read.parquet(f"{path}/stats")
    name = unique_name("months_test")
    first = months.refresh_changed_months(spark, rows, name, f"{path}/1")
    assert first.filter("NOT rewritten OR rows_before > 0").isEmpty()
    files = lambda: set(spark.table(name).inputFiles())
    state, month = first.filter("month IS NOT NULL AND state_code IS NOT NULL").orderBy("state_code", "month").select("state_code", "month").first()
    here = (F.col("state_code") == state) & (F.trunc("period_begin", "MM") == month)

    # A value moves to the column beside it, which hashes of the values alone would miss; another month goes.
    swapped = rows.withColumns({"city": F.when(~here, F.col("city")), "state": F.when(here, F.col("city")).otherwise(F.col("state"))})
    swapped = rows.filter(~here).unionByName(swapped.filter(here)).filter("state_code IS NOT NULL AND period_begin IS NOT NULL")
    swapped.write.parquet(f"{path}/changed")
    changed = spark.read.parquet(f"{path}/changed")
    before = files()
    second = months.refresh_changed_months(spark, changed, name, f"{path}/2")
    rewritten = {(r["state_code"], r["month"]) for r in second.filter("rewritten AND rows_after > 0").collect()}
    assert rewritten == {(state, month)}
    assert len(files() - before) == 1
    assert spark.table(name).exceptAll(changed).isEmpty() and changed.exceptAll(spark.table(name)).isEmpty()
    kept = files()
    assert months.refresh_changed_months(spark, changed, name, f"{path}/3").filter("rewritten").isEmpty()
    assert files() == kept
