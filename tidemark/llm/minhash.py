"""Near-duplicate documents by bottom-k sketches: documents whose word shingles are mostly the same link.

A document's sketch is the smallest hashes of its shingles under one hash function. Each retained
value has an inverted list of the documents that retained it. Documents that are alike share
at least half of their sketch values, so they meet in the list of one of their rarer values, however common
the others are. The two sketches together estimate the resemblance, and pairs that come near the limit are confirmed on
their full sets. Documents with equal sets are one node throughout.

No list is turned into all its pairs. First each member is compared with the list's most typical one, which joins
most groups of near copies. Members that are still apart from a list's largest group are then compared with the list
inside tasks, block by block, and only links that join groups leave a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import search_blocks
from tidemark.llm.components import connected_components
from tidemark.llm.storage import saved

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
SIZE = 64
# Sketches of documents with a resemblance of 0.8 have less than this share in common once in ten million times.
LEAST_SHARE = 0.5
BLOCK_ROWS = 1024


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Hashes of the different runs of ``words`` words in ascending order; of the whole sequence if it is shorter; none without a word."""
    from xxhash import xxh64_intdigest

    found = WORD.findall(text.lower())
    if not found:
        return np.zeros(0, np.int64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b]) for a, b in zip(first, last, strict=True)]
    return np.unique(np.array(hashes, np.uint64).view(np.int64))


def lists(sets: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)], dtype=np.int32), np.concatenate([*sets, np.zeros(0, np.int64)]))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text"))


def _sketches(words: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sets = [shingle_set(t, words) for t in _texts(batch)]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets]), lists([s[:SIZE] for s in sets])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *columns], ["doc_id", "text_hash", "n_shingles", "digest", "sketch"])

    return add


def _full_sets(words: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists([shingle_set(t, words) for t in _texts(batch)])], ["node", "shingles"])

    return add


def estimate(a: Column, b: Column) -> Column:
    """Share of the values of the union's sketch that both sketches have."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """``value, node``: each node in the lists of its rarest values, as many as make it meet every node like it.

    Of ``n`` values in order of rarity, two nodes that share ``m`` or more meet in one of the first ``n - m + 1``.
    """
    values = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1")
    own = values.join(shared, "value").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("members", "value"))).alias("shared"))
    size = F.least("n_shingles", F.lit(SIZE))
    # Small sets are known in full, and so are those of all that may link to them.
    common = F.when(100 * F.col("n_shingles") <= percent * SIZE, F.ceil(percent * F.col("n_shingles") / 100)).otherwise(F.ceil(size * LEAST_SHARE))
    alone = size - F.size("shared")  # values that no other node has come first
    first = F.slice("shared", F.lit(1), F.greatest(F.lit(0), size - common + 1 - alone).cast("int"))
    # What stands in the middle of a group of near copies has the values that most of them have.
    middle = F.aggregate("shared", F.lit(0).cast("long"), lambda total, of: total + of["members"])
    return own.select("node", middle.alias("middle"), F.explode(first).alias("of")).select("of.value", "node", "middle")


def full_sets(asked: DataFrame, nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``node, shingles``: the whole shingle set of each asked-for node."""
    texts = nodes.join(asked, "node").select("node", F.col("first.doc_id").alias("of"), F.col("first.text_hash").alias("hash"))
    texts = docs.join(texts, (docs.text_hash == texts.hash) & docs.doc_id.eqNullSafe(texts.of)).select("node", "text").dropDuplicates(["node"])
    return saved(texts.mapInArrow(_full_sets(words), "node long, shingles array<long>"), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) whose full shingle sets are alike enough."""
    sides = [sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")) for side in ("a", "b")]
    both = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    return saved(pairs.join(sides[0], "a").join(sides[1], "b").filter(alike).select("a", "b"), "links")


class Members:
    """Some members of an inverted list with an inverted list of their own for every value they hold."""

    def __init__(self, rows: pa.StructArray):
        self.nodes, self.groups, held = rows.field("node").to_numpy(), rows.field("component").to_numpy(), rows.field("held")
        self.sizes, values = np.diff(held.offsets.to_numpy()), held.flatten().to_numpy()
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(self.nodes)), self.sizes)[order]

    def overlaps(self, asking: pa.StructArray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """For each asking row its node, its group, its number of values, and how many of them each member holds."""
        held = asking.field("held")
        for i, (node, group) in enumerate(zip(asking.field("node").to_pylist(), asking.field("component").to_pylist(), strict=True)):
            own = held[i].values.to_numpy()
            low, high = np.searchsorted(self.values, own), np.searchsorted(self.values, own, "right")
            counts = high - low
            places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            yield node, group, len(own), np.bincount(self.owners[places], minlength=len(self.nodes))


def _possible(members: Members, asking: pa.StructArray) -> pa.RecordBatch:
    """The nodes of a block whose sketches allow a link between different groups, on both sides."""
    reached, asks = np.zeros(len(members.nodes), bool), []
    for node, group, size, shared in members.overlaps(asking):
        # A union's sketch has at least as many values as either sketch.
        near = (shared >= LEAST_SHARE * np.maximum(members.sizes, size)) & (members.groups != group)
        reached |= near
        if near.any():
            asks.append(node)
    nodes = [*members.nodes[reached].tolist(), *asks]
    keys = [asking.field("key")[0].as_py()] * len(nodes)
    columns = [pa.array(keys, pa.int64()), pa.array(nodes, pa.int64()), pa.array([i >= len(nodes) - len(asks) for i in range(len(nodes))], pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, ["block", "node", "asks"])


def _linked(percent: int):
    """Links between different groups by full sets: of all links in a block, those that join what was still apart."""

    def answer(members: Members, asking: pa.StructArray) -> pa.RecordBatch:
        joined: dict[int, int] = {}

        def group_of(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        links: list[tuple[int, int]] = []
        for node, group, size, shared in members.overlaps(asking):
            near = np.flatnonzero(100 * shared >= percent * (members.sizes + size - shared))
            groups, first = np.unique(members.groups[near], return_index=True)
            for other, at in zip(groups.tolist(), near[first].tolist(), strict=True):
                ends = group_of(group), group_of(other)
                if ends[0] != ends[1]:
                    joined[ends[0]] = ends[1]
                    links.append((node, int(members.nodes[at])))
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return answer


def _rest(members: DataFrame, nodes: DataFrame, docs: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of a list that ``found`` leaves in different groups; its head has met them all and isn't among them."""
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("value", "component").agg(F.count("*").alias("size"))
    whole = counts.groupBy("value").agg(F.sum("size").alias("size"), F.max_by("component", F.struct("size", "component")).alias("largest"), F.max("size").alias("most"))
    placed = placed.join(whole.filter("most < size"), "value")
    # Each block of those outside the largest group meets each block of the list.
    asks, holds = (F.ceil(n / BLOCK_ROWS).cast("int") for n in (F.col("size") - F.col("most"), F.col("size")))

    def dealt(rows: DataFrame, own: Column, other: Column, asking: bool) -> DataFrame:
        rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
        key = F.xxhash64("value", *(("own", "other") if asking else ("other", "own")))
        return rows.select(key.alias("block"), key.alias("key"), "node", "component", F.lit(asking).alias("asks"))

    both = saved(dealt(placed, holds, asks, False).unionByName(dealt(placed.filter("component <> largest"), asks, holds, True)), "blocks")

    def compared(sets: DataFrame, answer, schema: str) -> DataFrame:
        sides = [sets.filter(F.col("asks") == side).drop("asks") for side in (False, True)]
        return search_blocks(*sides, Members, answer, schema)

    sketches = nodes.select("node", F.col("sketch").alias("held"))
    possible = saved(compared(both.join(sketches, "node"), _possible, "block long, node long, asks boolean").distinct(), "candidates")
    sets = full_sets(possible.select("node").distinct(), nodes, docs, words).withColumnRenamed("shingles", "held")
    return saved(compared(both.join(possible, ["block", "node", "asks"], "left_semi").join(sets, "node"), _linked(percent), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that link, directly or through others, by sharing ``percent`` percent of their shingles.

    Shingles are runs of ``words`` words, compared without regard to the case of A-Z; a shorter text is one shingle. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (different ones), ``component_id`` (smallest ``doc_id`` of the group) and
    ``kept`` (whether the row has that id). Texts without a word, nulls included, link with nothing. A
    null ``doc_id`` is nobody's smallest unless all of the group's are null; such a row is kept only if it is a group of its own.
    Repeated rows are alike and all carry the same ``kept``. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = saved(docs.mapInArrow(_sketches(words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, digest binary, sketch array<long>"), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    nodes = rows.filter("n_shingles > 0").groupBy("digest").agg(first, F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = saved(inverted_lists(nodes, percent), "inverted-lists")
    heads = members.groupBy("value").agg(F.max_by("node", F.struct("middle", "node")).alias("head"))
    members = members.join(heads, "value").filter("head <> node")
    pairs = members.select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    sides = [nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"of_{side}")) for side in ("a", "b")]
    pairs = saved(pairs.join(sides[0], "a").join(sides[1], "b").filter(estimate(F.col("of_a"), F.col("of_b")) >= LEAST_SHARE).select("a", "b"), "candidates")
    links = confirmed(pairs, full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs, words), percent)
    links = links.unionByName(_rest(members, nodes, docs, connected_components(links), words, percent))

    grouped = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    classes = saved(grouped.join(least, "component").select("digest", "component_id"), "classes")
    result = rows.join(classes, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
