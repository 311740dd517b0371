"""Near-duplicate documents by SimHash: fingerprints that differ in few bits link their documents.

Two fingerprints that differ in at most ``radius`` bits agree on whole blocks when their 64 bits are
cut into more than ``radius`` blocks. Fingerprints that agree on such a choice of blocks meet in one
shard, and a BK-tree per shard finds those within the radius. Equal fingerprints are one node
throughout, and links stay links: no step lists the pairs of a group.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import saved

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
SHARD_FINGERPRINTS = 256


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """Majority bits of the hashes of all shingles, repeats included; 0 without a word."""
    from xxhash import xxh64_intdigest

    words = WORD.findall(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)], strict=True)], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, keep_text: bool = True) -> DataFrame:
    """Each row's ``doc`` (a struct of the columns other than ``text``), ``text`` if asked for, and ``fingerprint`` (long).

    A null text has no words.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0 for t in batch.column("text")]
            found = pa.array(np.array(found, np.uint64).view(np.int64))
            kept = batch if keep_text else batch.select(["doc"])
            yield pa.RecordBatch.from_arrays([*kept.columns, found], [*kept.schema.names, "fingerprint"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"), "text")
    return rows.mapInArrow(add, f"doc {rows.schema['doc'].dataType.simpleString()}, {'text string, ' * keep_text}fingerprint long")


class BKTree:
    """Integers under Hamming distance: a child's key is its distance to its parent.

    ``take`` finds and removes, so every value is found once however dense its surroundings are;
    branches with nothing left are not entered again.
    """

    def __init__(self, values: list[int]):
        self.values, self.children, self.parent = values, [{} for _ in values], [-1] * len(values)
        self.left, self.alive = [1] * len(values), [True] * len(values)
        for i, value in enumerate(values[1:], 1):
            at = 0
            while True:
                self.left[at] += 1
                below = self.children[at].setdefault((value ^ values[at]).bit_count(), i)
                if below == i:
                    self.parent[i] = at
                    break
                at = below

    def remove(self, i: int) -> None:
        self.alive[i] = False
        while i >= 0:
            self.left[i] -= 1
            i = self.parent[i]

    def take(self, value: int, radius: int) -> list[int]:
        """Removes all values within the radius and returns their places."""
        found, stack = [], [0] if self.left[0] else []
        while stack:
            at = stack.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius and self.alive[at]:
                found.append(at)
            stack.extend(c for d, c in self.children[at].items() if abs(d - distance) <= radius and self.left[c])
        for i in found:
            self.remove(i)
        return found


def _tree_links(radius: int):
    """Links from each fingerprint of a shard to the first one of its group there."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values = None, []

        def groups() -> tuple[list[int], list[int]]:
            a, b = [], []
            if len(values) < 2:
                return a, b
            tree = BKTree(values)
            for i in range(len(values)):
                if tree.alive[i]:
                    tree.remove(i)
                    queue = [i]
                    while queue:
                        near = tree.take(values[queue.pop()], radius)
                        a.extend([values[i]] * len(near))
                        b.extend(values[j] for j in near)
                        queue.extend(near)
            return a, b

        def table(found: list[tuple[list[int], list[int]]]) -> pa.RecordBatch:
            sides = [np.array([x for f in found for x in f[i]], np.uint64).view(np.int64) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(s) for s in sides], ["a", "b"])

        for batch in batches:
            found = []
            shards = zip(batch.column("choice").to_pylist(), batch.column("bits").to_pylist(), strict=True)
            for shard, value in zip(shards, batch.column("fingerprint").to_numpy().view(np.uint64).tolist(), strict=True):
                if shard != key:
                    found.append(groups())
                    key, values = shard, []
                values.append(value)
            yield table(found)
        yield table([groups()])

    return link


def _block_masks(count: int, radius: int) -> list[int]:
    """Bit masks of all choices of whole blocks, one of which two fingerprints within the radius share.

    More blocks make the shared part longer and the shards smaller, at the price of more choices.
    """
    blocks = radius + 1
    while count >> (64 * (blocks - radius) // blocks) > SHARD_FINGERPRINTS:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(choice) for choice in itertools.combinations(parts, blocks - radius)]


def _groups(rows: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint of ``rows``, its group's smallest fingerprint (``component``) and smallest document id."""
    nodes = rows.groupBy("fingerprint").agg(F.min("doc.doc_id").alias("least"))
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(nodes.count(), radius)]
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("choice", "bits")
    shards = nodes.select("fingerprint", keys).repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fingerprint")
    grouped = connected_components(shards.mapInArrow(_tree_links(radius), "a long, b long"))
    nodes = nodes.join(grouped, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    return nodes.select("fingerprint", "component").join(smallest, "component")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Groups documents whose fingerprints link, directly or through others, at ``radius`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` of the group (null only if all of the group's are null). Documents without a
    word, nulls included, have fingerprint zero and group like any other.
    """
    rows = saved(fingerprints(docs.select("doc_id", "text"), shingle, keep_text=False), "fingerprints")
    found = rows.join(_groups(rows, radius), "fingerprint")
    return found.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keeps one document of each group: the one with the smallest ``doc_id``, a null id last.

    Returns the input's columns. Of repeated rows one stays.
    """
    rows = fingerprints(docs, shingle).withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows, "fingerprints")
    ranked = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    kept = rows.join(_groups(rows, radius), "fingerprint").groupBy("component").agg(F.min(ranked).alias("kept")).select("kept.row")
    columns = [F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return rows.join(kept, "row", "left_semi").select(*columns)
