"""Mixing sources to target weights by dependent rounding.

Every document of a source starts with the same expected number of copies, its source's target over
its size. Documents then settle in pairs: expected words move from one to the other, in a random
direction with odds that keep both expectations, until one has a whole number of copies. So the
source's total never changes. Groups of documents settle on their own, each leaves at most one
document unsettled, and those settle with each other level by level, as in a reduction tree.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 2000
FAN_IN = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of sources given as ``source, source_size``: ``target`` is added.

    Sources in code point order, null last, take the weights in turn and share ``share`` times the
    total size. No target exceeds ``most`` times its source's size; what is above goes to the others
    by weight. A common level does that: each target is its weight times the level, or its limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", turn.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    # If all sources with lower limits per weight stop at theirs, the rest reach this level; the highest one holds.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    levels = limits.withColumn("level", (total - below) / open_weight)
    return levels.withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight"))).drop("weight", "limit", "level")


def settle(sizes: list[int], copies: list[float], rng: random.Random, last: bool) -> list[float]:
    """Rounds expected copies to whole ones while the sum of size times copies stays. One may stay open unless ``last``.

    Rounding the last one shifts the sum, so documents of about the shift's size then go up or down by a copy.
    """
    expected, copies, held = copies, list(copies), -1
    for i, size in enumerate(sizes):
        if not size and copies[i] % 1:
            copies[i] = math.floor(copies[i]) + (rng.random() < copies[i] % 1)
        while held >= 0 and copies[i] % 1:
            a, b = held, i
            up_a, up_b = 1 - copies[a] % 1, 1 - copies[b] % 1
            # Words that can move from b to a, and from a to b, before one of them is whole.
            to_a = min(up_a * sizes[a], (1 - up_b) * sizes[b])
            to_b = min(up_b * sizes[b], (1 - up_a) * sizes[a])
            moved = to_a if rng.random() * (to_a + to_b) < to_b else -to_b
            for doc, words in ((a, moved), (b, -moved)):
                copies[doc] += words / sizes[doc]
                if abs(copies[doc] - round(copies[doc])) < 1e-9:
                    copies[doc] = float(round(copies[doc]))
            if not copies[a] % 1:
                held = -1
        if copies[i] % 1:
            held = i
    if last and held >= 0:
        whole = math.floor(copies[held]) + (rng.random() < copies[held] % 1)
        shift, copies[held] = (whole - copies[held]) * sizes[held], float(whole)
        for i, size in enumerate(sizes):  # largest first
            step = -1 if shift > 0 else 1
            if size and 2 * abs(shift) > size and math.floor(expected[i]) <= copies[i] + step <= math.ceil(expected[i]):
                copies[i] += step
                shift += step * size
    return copies


def _settle_group(seed: int, last: bool):
    def group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("order", "ascending")])
        rng = random.Random(f"{seed} {table.column('order')[0]}")
        copies = settle(table.column("size").to_pylist(), table.column("copies").to_pylist(), rng, last)
        return table.set_column(table.schema.get_field_index("copies"), "copies", pa.array(copies, pa.float64()))

    return group


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often each document enters a mix in which every source has about its target size in words.

    See ``source_targets`` for the targets. Returns one row per input row: ``doc`` (a struct of the input's
    columns), ``size`` (words; 0 for a null text), ``source_size``, ``target`` and ``copies`` (at most ``most``,
    rounded up). A source's taken words miss its target by less than one document. Reruns agree for
    the same ``seed``. Sources without words have target 0.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    rows = docs.select(doc, "source", size, F.xxhash64("doc_id", "text").alias("order"))
    sources = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), "sources")
    parts = (sources.agg(F.sum("rows")).first()[0] or 0) // GROUP_ROWS + 1
    targets = source_targets(sources.drop("rows"), weights, share, most).withColumnRenamed("source", "of")
    planned = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = planned.withColumn("copies", copies).withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts)))

    settled = []
    while True:
        grouped = open_rows.groupBy("source", "part").applyInArrow(_settle_group(seed + len(settled), parts == 1), open_rows.schema)
        if parts == 1:
            settled.append(grouped)
            break
        level = saved(grouped, "mix")
        settled.append(level.filter("copies = floor(copies)"))
        parts = parts // FAN_IN + 1 if parts > FAN_IN else 1
        open_rows = level.filter("copies <> floor(copies)").withColumn("part", F.pmod("part", F.lit(parts)))
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select("doc", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))
