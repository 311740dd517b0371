"""Streams load each arrival once across restarts and match their batch counterparts.

Listings, notifications and feed rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from tests.stage_builder import build_stage
from tests.test_cleaning import feed as feed_rows
from tidemark import tables
from tidemark.operators import clean, load, quality
from tidemark.session import new_run_dir, unique_name
from tidemark.schemas import TABLE_COLUMNS
from tidemark.sources.stage import Stage
from tidemark.streaming import feed as feed_stream
from tidemark.streaming import current, ingest, notifications
from tidemark.streaming.notifications import EVENT_SCHEMA


def land(spark, rows, schema, landing, start):
    """Write each row as its own Parquet file, as if it arrived on its own."""
    rows = list(rows)
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{landing}/arrival-{start + i:06d}")
    return start + len(rows)


def batch_rows(spark, stage):
    name = tables.recreate_table(spark, unique_name("batch_ref"), new_run_dir(spark, "batch-ref"))
    load.load_stage(spark, stage, name, new_run_dir(spark, "batch-ref-load"))
    return sorted(map(tuple, spark.table(name).collect()), key=repr)


def test_auto_ingest_loads_each_file_once_across_restarts_and_resets(spark):
    files, records = build_stage(spark)
    listing = sorted(files.collect(), key=lambda r: r["modified_at"])
    run = new_run_dir(spark, "ingest-test")
    name = ingest.create_ingest_table(spark, unique_name("pipe_test"), f"{run}/table")
    landing = f"{run}/landing/arrival-*"
    start = lambda: ingest.auto_ingest(spark, ingest.listing_stream(spark, landing), lambda: records, name,
                                       f"{run}/checkpoints", f"{run}/work").awaitTermination()
    n = land(spark, listing[:4], files.schema, f"{run}/landing", 0)
    start()
    first = spark.table(name).count()
    land(spark, listing[4:], files.schema, f"{run}/landing", n)
    start()
    start()
    want = batch_rows(spark, Stage(files, records))
    assert 0 < first < len(want) + 1
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == want
    skipped = ingest.ingest_status(spark, f"{run}/work").filter(F.col("status") == "skipped").count()
    assert skipped == 4
    ingest.create_ingest_table(spark, name, f"{run}/table")
    start()
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == want


def events(rows):
    t0 = dt.datetime(2025, 5, 22, 22, 0, 0)
    out = []
    for i, (received_min, event_min, name, key, size, seq) in enumerate(rows):
        out.append((1000 + i, t0 + dt.timedelta(minutes=received_min), t0 + dt.timedelta(minutes=event_min),
                    name, key, size, None if size is None else f"etag{i}", seq))
    return out


EVENTS = [
    (1, 0, "ObjectCreated:Put", "stage/transformed-data/run/good.parquet", 100, "A1"),
    (2, 1, "ObjectCreated:Put", "stage/transformed-data/run/shuffled.parquet", 200, "A2"),
    (3, 0, "ObjectCreated:Put", "stage/transformed-data/run/good.parquet", 100, "A1"),
    (4, 2, "ObjectCreated:CompleteMultipartUpload", "stage/transformed-data/run/bad_cell.parquet", 500, "A3"),
    (5, 3, "ObjectCreated:Put", "stage/transformed-data/run/_SUCCESS", 0, "A4"),
    (300, 65, "ObjectCreated:Put", "stage/transformed-data/run/drift.parquet", 300, "A5"),
    (301, 70, "ObjectRemoved:Delete", "stage/transformed-data/run/good.parquet", None, "A6"),
    (302, 71, "ObjectCreated:Put", "stage/transformed-data/run/good.parquet", 100, "A7"),
]


def test_notifications_load_each_object_once(spark):
    files, records = build_stage(spark)
    run = new_run_dir(spark, "events-test")
    name = ingest.create_ingest_table(spark, unique_name("events_test"), f"{run}/table")
    evs = events(EVENTS)
    start = lambda: notifications.ingest_from_notifications(
        spark, notifications.event_stream(spark, f"{run}/events/arrival-*"), lambda: files, lambda: records, name,
        f"{run}/checkpoints", f"{run}/work").awaitTermination()
    n = land(spark, evs[:4], EVENT_SCHEMA, f"{run}/events", 0)
    start()
    land(spark, evs[4:], EVENT_SCHEMA, f"{run}/events", n)
    start()
    start()
    loaded = files.filter(F.col("file_name").isin("good.parquet", "shuffled.parquet", "drift.parquet"))
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == batch_rows(spark, Stage(loaded, records))


def test_hourly_arrival_counts_match_brute_force(spark):
    run = new_run_dir(spark, "arrivals-test")
    evs = events(EVENTS)
    out, checkpoint = f"{run}/counts", f"{run}/checkpoint"
    start = lambda: notifications.count_arrivals(
        spark, notifications.event_stream(spark, f"{run}/events/arrival-*"), out, checkpoint).awaitTermination()
    n = land(spark, evs[:5], EVENT_SCHEMA, f"{run}/events", 0)
    start()
    land(spark, evs[5:], EVENT_SCHEMA, f"{run}/events", n)
    start()
    start()
    got = sorted((r["window_start"], r["files"], r["bytes"]) for r in notifications.arrival_counts(spark, out).collect())
    seen, want = set(), {}
    for e in evs:
        if e[3].startswith("ObjectCreated") and e[4].endswith(".parquet") and (e[4], e[7]) not in seen:
            seen.add((e[4], e[7]))
            hour = e[2].replace(minute=0, second=0, microsecond=0)
            files_n, bytes_n = want.get(hour, (0, 0))
            want[hour] = (files_n + 1, bytes_n + e[5])
    assert got == sorted((h, f, b) for h, (f, b) in want.items())


def test_dedupe_notifications_keeps_one_per_change(spark):
    run = new_run_dir(spark, "dedupe-test")
    evs = events(EVENTS)
    n = land(spark, evs[:3], EVENT_SCHEMA, f"{run}/events", 0)
    start = lambda: notifications.dedupe_notifications(
        notifications.event_stream(spark, f"{run}/events/arrival-*"), f"{run}/out", f"{run}/checkpoint"
    ).awaitTermination()
    start()
    land(spark, evs[3:], EVENT_SCHEMA, f"{run}/events", n)
    start()
    want = {}
    for e in evs:
        if e[3].startswith("ObjectCreated"):
            want.setdefault((e[4], e[7]), []).append(e)
    want = {(*k, min(e[2] for e in v), min(e[1] for e in v), len(v), max(e[5] for e in v)) for k, v in want.items()}
    rows = notifications.object_changes(spark, f"{run}/out").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_an_object_listed_after_its_notification_is_loaded_later(spark):
    files, records = build_stage(spark)
    run = new_run_dir(spark, "pending-test")
    name = ingest.create_ingest_table(spark, unique_name("pending_test"), f"{run}/table")
    evs = [e for e in events(EVENTS) if e[3].startswith("ObjectCreated")]
    listed = [files.limit(0), files]
    start = lambda: notifications.ingest_from_notifications(
        spark, notifications.event_stream(spark, f"{run}/events/arrival-*"), lambda: listed[0], lambda: records, name,
        f"{run}/checkpoints", f"{run}/work").awaitTermination()
    n = land(spark, evs[:-1], EVENT_SCHEMA, f"{run}/events", 0)
    start()
    assert spark.table(name).count() == 0
    listed.pop(0)
    land(spark, evs[-1:], EVENT_SCHEMA, f"{run}/events", n)
    start()
    notified = files.filter(F.col("path").isin([e[4] for e in evs]))
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == batch_rows(spark, Stage(notified, records))


def test_files_listed_before_their_records_are_loaded_later(spark):
    files, records = build_stage(spark)
    run = new_run_dir(spark, "late-records-test")
    there = [records.filter("file_id <> 1"), records]
    listing = sorted(files.collect(), key=lambda r: r["modified_at"])
    evs = events([(i, i, "ObjectCreated:Put", r["path"], 100, f"B{i}") for i, r in enumerate(listing)])
    names = [ingest.create_ingest_table(spark, unique_name("late_test"), f"{run}/table-{k}") for k in range(2)]
    n = 0
    for part in (slice(0, 4), slice(4, None)):
        land(spark, listing[part], files.schema, f"{run}/landing", n)
        n = land(spark, evs[part], EVENT_SCHEMA, f"{run}/events", n)
        ingest.auto_ingest(spark, ingest.listing_stream(spark, f"{run}/landing/arrival-*"), lambda: there[0], names[0],
                           f"{run}/checkpoints", f"{run}/work-0").awaitTermination()
        notifications.ingest_from_notifications(
            spark, notifications.event_stream(spark, f"{run}/events/arrival-*"), lambda: files, lambda: there[0], names[1],
            f"{run}/checkpoints", f"{run}/work-1").awaitTermination()
        there = there[1:]
    want = batch_rows(spark, Stage(files, records))
    for name in names:
        assert sorted(map(tuple, spark.table(name).collect()), key=repr) == want


def test_streaming_clean_equals_batch_clean(spark):
    df = feed_rows(spark, {}, {"city": "A, B"}, {"city": None}, {"period_begin": "junk"}, {"inventory": ""}, {})
    run = new_run_dir(spark, "feed-stream-test")

    def land_wave(k, part):
        (part.coalesce(1).write.option("sep", "\t").option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("compression", "gzip")
         .option("emptyValue", "").option("nullValue", "").csv(f"{run}/landing/wave-{k}"))

    rows = df.collect()
    start = lambda: feed_stream.clean_feed_stream(
        spark, feed_stream.feed_file_stream(spark, f"{run}/landing/wave-*"), f"{run}/out", f"{run}/checkpoint"
    ).awaitTermination()
    land_wave(0, spark.createDataFrame(rows[:3], df.schema))
    start()
    land_wave(1, spark.createDataFrame(rows[3:], df.schema))
    start()
    start()
    got = sorted(map(tuple, spark.read.parquet(f"{run}/out").collect()), key=repr)
    assert got == sorted(map(tuple, clean.clean_feed(df).collect()), key=repr)


def test_directory_ingest_loads_new_parquet_objects_once(spark, sf001, tmp_path):
    prefix = str(tmp_path / "prefix")
    rows = spark.read.parquet(f"{sf001}/market_stats.parquet").select(*TABLE_COLUMNS).limit(12)
    run = new_run_dir(spark, "dir-ingest-test")
    name = ingest.create_ingest_table(spark, unique_name("dir_pipe"), f"{run}/table")
    start = lambda: ingest.auto_ingest_directory(spark, prefix, name, f"{run}/checkpoints", f"{run}/work").awaitTermination()
    rows.coalesce(1).write.parquet(f"{prefix}/first")
    start()
    assert spark.table(name).count() == 12
    rows.select(*[F.col(c).alias(c.upper()) for c in reversed(TABLE_COLUMNS)]).coalesce(1).write.parquet(f"{prefix}/second")
    rows.withColumn("period_begin", F.col("period_begin").cast("timestamp")).coalesce(1).write.parquet(f"{prefix}/third")
    start()
    start()
    got = sorted(map(tuple, spark.table(name).collect()), key=repr)
    assert got == sorted(list(map(tuple, rows.collect())) * 2, key=repr)
    statuses = sorted(r["status"] for r in ingest.ingest_status(spark, f"{run}/work").collect())
    assert statuses == ["loaded", "loaded", "skipped"]


def ingest_late(spark, looks, notified: bool) -> list[int]:
    """Rows in the table after each start of a stream that finds these records one after another; all files are listed from the first."""
    files, _ = build_stage(spark)
    run = new_run_dir(spark, "late-records-test")
    name = ingest.create_ingest_table(spark, unique_name("late_test"), f"{run}/table")
    listing = files.collect()
    land(spark, listing, files.schema, f"{run}/landing", 0)
    land(spark, events([(i, i, "ObjectCreated:Put", r["path"], 100, f"B{i}") for i, r in enumerate(listing)]), EVENT_SCHEMA, f"{run}/events", 0)
    counts = []
    for there in looks:
        if notified:
            query = notifications.ingest_from_notifications(
                spark, notifications.event_stream(spark, f"{run}/events/arrival-*"), lambda: files, lambda there=there: there, name,
                f"{run}/checkpoints", f"{run}/work")
        else:
            query = ingest.auto_ingest(
                spark, ingest.listing_stream(spark, f"{run}/landing/arrival-*"), lambda there=there: there, name,
                f"{run}/checkpoints", f"{run}/work")
        query.awaitTermination()
        counts.append(spark.table(name).count())
        time.sleep(1)  # the clock ticks once a second
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == batch_rows(spark, Stage(files, looks[-1]))
    return counts


@pytest.mark.parametrize("notified", [False, True])
def test_late_records_are_loaded_without_a_later_file(spark, notified):
    _, records = build_stage(spark)
    complete = len(batch_rows(spark, Stage(*build_stage(spark))))
    # First no records at all, then the first one of each file, then all.
    counts = ingest_late(spark, [records.limit(0), records.filter("row_index = 0"), records], notified)
    assert counts[0] == 0 < counts[1] < counts[2] == complete


def test_merges_keep_the_latest_version_in_any_order(spark, sf001):
    """Made-up versions of real rows: later and earlier ones, ties, null times and null keys."""
    old = spark.read.parquet(f"{sf001}/market_stats.parquet").select(*TABLE_COLUMNS).limit(60)
    newer = old.limit(20).withColumns({"last_updated": F.lit("2031-01-01").cast("timestamp_ntz"), "inventory": F.lit(1.0)})
    undated = old.limit(30).withColumn("last_updated", F.lit(None).cast("timestamp_ntz"))
    keyless = old.limit(3).withColumns({"table_id": F.lit(None).cast("int"), "period_begin": F.lit(None).cast("date")})
    loads = [spark.createDataFrame(df.collect(), old.schema) for df in (old, newer, undated, keyless, newer)]
    results = []
    for order in (loads, loads[::-1]):
        run = new_run_dir(spark, "merge-test")
        name = current.create_current_table(spark, unique_name("merge_test"), f"{run}/table", buckets=5)
        for k, rows in enumerate(order):
            current.merge_rows(rows, name, f"load-{k}")
        results.append(sorted(map(tuple, spark.table(name).collect()), key=repr))
    together = loads[0].unionByName(loads[1]).unionByName(loads[2]).unionByName(loads[3])
    want = sorted(map(tuple, quality.latest_per_market(together).collect()), key=repr)
    assert results == [want, want]


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/market_stats.parquet").select(*TABLE_COLUMNS).limit(60)
    run = new_run_dir(spark, "bucket-test")
    name = current.create_current_table(spark, unique_name("bucket_test"), f"{run}/table", buckets=8)
    current.merge_rows(rows, name, "all")
    before = json.loads(tables.table_property(spark, name, current.FOLDERS))
    current.merge_rows(rows.limit(1), name, "one")
    after = json.loads(tables.table_property(spark, name, current.FOLDERS))
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
