"""Ranked lexical search over all documents with a K2-treap of term impacts.

A block of documents is a grid: a row for each term, a column for each document, and in the cells the
term's impact on the document. A K2-treap is that grid's quadtree without its empty squares,
each square holding its greatest impact. A search follows the rows of all its terms down the tree
together: the weighted sum of their squares' impacts bounds the score of a range of documents, and ranges are
opened in the order of that bound until no other range can reach the results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import search_blocks, to_all_blocks
from tidemark.llm.storage import saved

# Runs of ASCII letters and digits and of everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = re.compile(TERM.encode())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_DOCUMENTS = 16384
# Asked-for terms are marked in this many slots; a document's terms in other slots are dropped at once.
SLOTS = 1 << 20
RANGES_AT_ONCE = 512


def terms(text: Column) -> Column:
    """All terms of a text in order; only A-Z are lower-cased, and a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


def _count_terms(slots: np.ndarray):
    """Counts each document's terms, and those apart that may be asked for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        asked = np.zeros(SLOTS, bool)
        asked[slots] = True
        known: dict[bytes, bool] = {}
        for batch in batches:
            totals, sizes, names, times = [], [], [], []
            for text in batch.column("text"):
                found = TERM_BYTES.findall(text.as_buffer().to_pybytes().lower()) if text.is_valid else []
                size = 0
                for term, n in Counter(found).items():
                    if term not in known:
                        known[term] = bool(asked[xxh64_intdigest(term, 42) % SLOTS])
                    if known[term]:
                        names.append(term)
                        times.append(n)
                        size += 1
                totals.append(len(found))
                sizes.append(size)
                if len(known) > 1_000_000:
                    known.clear()
            edges = np.cumsum([0, *sizes], dtype=np.int32)
            held = [pa.ListArray.from_arrays(edges, x) for x in (pa.array(names, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64()), *held], ["doc_id", "n_terms", "terms", "times"])

    return count


def interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Places of cells along the quadtree's order: the bits of both numbers in turn."""

    def spread(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.int64)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            x = (x | (x << shift)) & mask
        return x

    return (spread(rows) << 1) | spread(columns)


# For the filled quarters of a square (a bit each) and one of its quarters: that quarter's place among the filled ones, -1 if empty.
QUARTER = np.array([(filled & ((1 << q) - 1)).bit_count() if filled >> q & 1 else -1 for filled in range(16) for q in range(4)])


class K2Treap:
    """Greatest values in the squares of a sparse grid.

    ``levels[i]`` has the squares with sides of 2**i cells that aren't empty: their greatest values, and in one
    number the place of their first filled quarter on the level below and which quarters are filled. Each
    level ends with an empty square, to which the paths of rows without a cell lead.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        places = interleaved(rows, columns)
        order = np.argsort(places)
        places, values = places[order], values[order]
        self.levels = [(np.append(values, 0), None)]
        while places[-1] > 0:
            above = places >> 2
            starts = np.flatnonzero(np.diff(above, prepend=-1))
            filled = np.add.reduceat(1 << (places & 3), starts)
            places, values = above[starts], np.maximum.reduceat(values, starts)
            self.levels.append((np.append(values, 0), np.append(starts << 4 | filled, 0)))

    def halves(self, level: int, rows: np.ndarray, weights: np.ndarray, ranges: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Opens ranges of columns: the halves that hold any of ``rows``, the weighted sums of the rows' greatest values there, and the rows' squares."""
        squares, below = self.levels[level][1].take(paths), self.levels[level - 1][0]
        quarters, firsts = ((squares & 15) << 2) + 2 * (rows >> (level - 1) & 1), squares >> 4
        found = []
        for half in (0, 1):
            quarter = QUARTER.take(quarters + half)
            next_ = np.where(quarter < 0, len(below) - 1, firsts + quarter)
            sums = below.take(next_) @ weights
            some = np.flatnonzero(sums)
            found.append((np.full(len(some), level - 1), 2 * ranges[some] + half, sums[some], next_[some]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def top(self, rows: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The columns with the ``count`` highest weighted sums over ``rows`` above 0, equal sums by smaller column, and the sums."""
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        root = self.levels[-1][0][0] * weights.sum()
        level, ranges, bounds, paths = np.array([len(self.levels) - 1]), np.array([0]), np.array([root]), np.zeros((1, len(rows)), np.int64)
        while len(bounds):
            later = np.zeros(len(bounds), bool)
            if len(bounds) > RANGES_AT_ONCE:
                later[np.argpartition(-bounds, RANGES_AT_ONCE)[RANGES_AT_ONCE:]] = True
            done = ~later & (level == 0)
            columns, sums = np.append(columns, ranges[done]), np.append(sums, bounds[done])
            first = np.lexsort((columns, -sums))[:count]
            columns, sums = columns[first], sums[first]
            opened = [(level[later], ranges[later], bounds[later], paths[later])]
            for one in np.unique(level[~later]):
                if one:
                    own = ~later & (level == one)
                    opened.append(self.halves(int(one), rows, weights, ranges[own], paths[own]))
            level, ranges, bounds, paths = (np.concatenate(x) for x in zip(*opened, strict=True))
            if len(sums) == count:  # a range that can only equal the last result must hold smaller columns
                useful = (bounds > sums[-1]) | ((bounds == sums[-1]) & (ranges << level < columns[-1]))
                level, ranges, bounds, paths = level[useful], ranges[useful], bounds[useful], paths[useful]
        return columns, sums


def _build(docs: pa.StructArray) -> tuple[dict[str, int], np.ndarray, K2Treap | None]:
    """A block's grid: frequent terms first, so that neighbours have similar impacts, and documents by id."""
    ids, norms, terms_, times = docs.field("doc_id").to_numpy(), docs.field("norm").to_numpy(), docs.field("terms"), docs.field("times")
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    sizes, found = np.diff(terms_.offsets.to_numpy()), terms_.flatten().dictionary_encode()
    codes, n = found.indices.to_numpy(), times.flatten().to_numpy()
    row = np.empty(len(found.dictionary), np.int64)
    row[np.argsort(-np.bincount(codes, minlength=len(row)), kind="stable")] = np.arange(len(row))
    impacts = 1_000_000_000 * n // (1000 * n + 8 * np.repeat(norms, sizes))
    some = impacts > 0
    treap = K2Treap(row[codes][some], np.repeat(place, sizes)[some], impacts[some]) if some.any() else None
    return dict(zip(found.dictionary.to_pylist(), row.tolist(), strict=True)), np.sort(ids), treap


def _answer(count: int):
    def answer(index: tuple[dict[str, int], np.ndarray, K2Treap | None], items: pa.StructArray) -> pa.RecordBatch:
        rows, docs, treap = index
        found: list[list] = [[], [], []]
        for i, asked in enumerate(items.field("terms").to_pylist()):
            known = [(rows[t["term"]], t["weight"]) for t in asked if t["term"] in rows and t["weight"] > 0]
            if treap and known:
                columns, sums = treap.top(*np.array(known).T, count)
                for column, values in zip(found, ([i] * len(columns), docs[columns], sums), strict=True):
                    column.extend(values)
        item_ids = items.field("item_id").take(pa.array(found[0], pa.int64()))
        return pa.RecordBatch.from_arrays([item_ids, *(pa.array(c, pa.int64()) for c in found[1:])], ["item_id", "doc_id", "score"])

    return answer


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` highest-scoring documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A document's score is the sum over the
    item's different terms of their weight, which falls with the number of documents that hold the term, times
    a share that rises with the term's occurrences and falls with the document's length. All but the weights' logarithm is
    whole-number arithmetic, so results don't depend on how rows are dealt. Equal scores rank by ascending ``doc_id``.

    Null and empty texts have no terms: such items get no rows. An item without a document above 0 gets none, and rows
    of an item that repeats count as one item with the terms of all. A document that repeats ranks once for each of its
    rows; one with a null id counts in all statistics but is not returned. Other columns are ignored.
    """
    wanted = saved(items.select("item_id", F.explode(terms(F.col("text"))).alias("term")).distinct(), "item-terms")
    vocabulary = wanted.select("term").distinct()
    slots = vocabulary.select(F.pmod(F.xxhash64("term"), F.lit(SLOTS)).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = counted.mapInArrow(_count_terms(slots), "doc_id long, n_terms long, terms array<string>, times array<long>")
    counted = saved(counted, "term-counts")
    total, length = counted.filter("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    blocks = -(-total // BLOCK_DOCUMENTS) or 1

    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("documents") + 1)))
    asking = wanted.join(frequency, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))

    norm = F.expr(f"10 + (90 * n_terms * {total}L) div {max(length, 1)}L").alias("norm")
    block = F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int").alias("block")
    held = counted.filter("doc_id is not null and size(terms) > 0").select("doc_id", norm, "terms", "times", block)
    found = search_blocks(held, to_all_blocks(asking, blocks), _build, _answer(count), f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
