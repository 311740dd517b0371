"""Removing long strings of bytes that occur more than once in a corpus.

1. Each document is described as runs of strings that share an anchor (see ``anchors``); equal
   strings always share one, so only runs with a repeated anchor can hold repeats.
2. Runs that are equal as a whole are kept once, with their count. A run that occurs twice or more
   consists of repeats.
3. The other runs, with all that share their anchors, are gathered in shards of a few MB. In each
   shard a suffix array puts equal strings next to each other, and the common prefixes of
   neighbours tell which strings stand there twice.
4. The repeats go back to every document that holds their run, and the bytes they cover are cut out.

Strings of words are found the same way, with a hash in place of each word. The suffix arrays then
order words, not bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import anchors
from tidemark.llm.storage import saved
from tidemark.llm.suffixes import common_prefixes, suffix_array

SHARD_BYTES = 2 << 20
MAX_RUNS_PER_ANCHOR = 4000
WORD_BYTES = 8  # of a word's hash


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column and the places where its values end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary or string column and the places where its values end."""
    data, offsets = _binary(column)
    starts, stops = anchors.word_places(data, offsets)
    return anchors.word_hashes(data, starts, stops), np.searchsorted(starts, offsets)


def _find_runs(length: int, gram: int, in_words: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = (_words if in_words else _binary)(batch.column("text"))
            first = 0
            while first < batch.num_rows:
                # Texts up to one block together, or one longer text in overlapping blocks.
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + anchors.BLOCK, "right")) - 1)
                lo, hi = int(offsets[first]), int(offsets[last])
                for at in range(lo, max(hi - length + 1, lo + 1), anchors.BLOCK) if last == first + 1 else [lo]:
                    stop = min(hi, at + anchors.BLOCK + length - 1) if last == first + 1 else hi
                    start, n, anchor, whole = anchors.runs(data[at:stop], offsets[first + 1 : last + 1] - at, length, gram)
                    row = first + np.searchsorted(offsets[first + 1 : last + 1], start + at, "right")
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("row_a").take(pa.array(row)),
                            batch.column("row_b").take(pa.array(row)),
                            pa.array(start + at - offsets[row]),
                            pa.array(n),
                            pa.array(anchor),
                            pa.array(whole),
                        ],
                        ["row_a", "row_b", "start", "n", "anchor", "whole"],
                    )
                first = last

    return find


def _cut_runs(length: int, in_words: bool):
    """The bytes of the runs that are listed beside each text, each run once; for words, the hashes of the run's words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for text, row, runs in zip(batch.column("text"), batch.column("row"), batch.column("runs"), strict=True):
                if row == last:  # a repeated row
                    continue
                last, data = row, _words(pa.array([text.as_py()]))[0] if in_words else text.as_buffer()
                for run in runs.as_py():
                    part = data[run["start"] : run["start"] + run["n"] + length - 1]
                    rows.append(run | {"bytes": part.tobytes() if in_words else part.to_pybytes()})
            names = ["anchor", "whole", "copies", "crowded", "n", "bytes"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in zip(names, types, strict=True)], names)

    return cut


def _compare(length: int, in_words: bool):
    """Which strings of a shard's runs occur twice in it: ranges of string starts, relative to the run."""

    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        data, offsets = _binary(shard.column("bytes").chunk(0))
        if in_words:
            data, offsets = np.unique(np.frombuffer(data.tobytes(), np.uint64), return_inverse=True)[1], offsets // WORD_BYTES
        size = np.diff(offsets)
        # Bytes, or the numbers of the shard's different words, count from 2; each run ends in a 1 and the text in a 0.
        text = np.ones(len(data) + len(size) + 1, np.int32 if in_words else np.int16)
        begin = offsets[:-1] + np.arange(len(size))
        run = np.repeat(np.arange(len(size)), size)
        text[np.arange(len(data)) + run] = data.astype(text.dtype) + 2
        text[-1] = 0
        sa = suffix_array(text)
        equal = common_prefixes(text, sa)[sa[1:]] >= length
        twice = np.zeros(len(text) + 1, bool)
        twice[sa[1:][equal]] = True
        twice[sa[:-1][equal]] = True
        # Strings start in the first part of a run; common prefixes of later places reach into the next run.
        copies = shard.column("copies").to_numpy()
        for first, strings, end, copied in zip(begin, size - length + 1, begin + size + 1, copies > 1, strict=True):
            twice[first + strings : end] = False
            if copied:
                twice[first : first + strings] = True
        return _ranges(shard, begin, twice)

    return compare


def _ranges(shard: pa.Table, begin: np.ndarray, twice: np.ndarray) -> pa.Table:
    """The marked string starts as ranges, relative to the run; runs start at ``begin`` and end in an unmarked place."""
    edges = np.flatnonzero(np.diff(twice.astype(np.int8), prepend=0))
    start, stop = edges[::2], edges[1::2]
    run = np.searchsorted(begin, start, "right") - 1
    return pa.table(
        {
            "anchor": shard.column("anchor").take(pa.array(run)),
            "whole": shard.column("whole").take(pa.array(run)),
            "first": pa.array(start - begin[run], pa.int64()),
            "strings": pa.array(stop - start, pa.int64()),
        }
    )


def _crowded_repeats(runs: DataFrame, length: int, in_words: bool) -> DataFrame:
    """Repeats in runs whose anchor is too common for one shard, found by counting the strings themselves."""
    strings = runs.select("anchor", "whole", "copies", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("first"), "bytes")
    unit = WORD_BYTES if in_words else 1
    string = F.unhex(F.md5(F.substring("bytes", F.col("first") * unit + 1, F.lit(length * unit))))
    strings = strings.select("anchor", "whole", "copies", "first", string.alias("string"))
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("times")).filter("times > 1").select("string")
    return strings.join(repeated, "string", "left_semi").select("anchor", "whole", F.col("first").cast("long"), F.lit(1).cast("long").alias("strings"))


def _cut_out(length: int, as_text: bool, in_words: bool):
    """Each text without the bytes its repeats cover, and the maximal spans taken out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, marks in zip(batch.column("text"), batch.column("repeats"), strict=True):
                data, at, parts, removed = text.as_buffer(), 0, [], []
                found = sorted((m["start"], m["start"] + m["strings"] + length - 1) for m in marks.as_py() or [])
                if found and in_words:
                    starts, stops = anchors.word_places(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    found = [(int(starts[first]), int(stops[last - 1])) for first, last in found]
                for start, stop in found:
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], stop)
                    else:
                        removed.append([start, stop])
                for start, stop in removed:
                    parts.append(data[at:start].to_pybytes())
                    at = stop
                parts.append(data[at:].to_pybytes())
                kept.append(b"".join(parts).decode("utf-8", "ignore") if as_text else b"".join(parts))
                spans.append([{"start": a, "length": b - a} for a, b in removed])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary()),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})))],
                ["doc", "n_bytes", "kept", "removed"],
            )

    return cut


def remove_repeats(
    docs: DataFrame, length: int = 400, gram: int = 128, max_runs_per_anchor: int = MAX_RUNS_PER_ANCHOR, as_text: bool = False,
    in_words: bool = False,
) -> DataFrame:
    """Cuts every byte out of ``text`` that a string of ``length`` bytes covers which also starts elsewhere.

    Texts count as UTF-8 bytes, a null as empty. No string crosses documents, overlapping
    occurrences count, the same document counts, and all strings are judged on the input. Every
    occurrence goes, the first one too; so do all copies of a repeated row of enough length.

    ``in_words`` counts ``length`` and ``gram`` in words (see ``anchors.word_places``) instead of bytes. White space between
    words then doesn't matter.

    Returns one row per input row: ``doc`` (a struct of the input's other columns), ``n_bytes``,
    ``kept`` (the remaining bytes; ``as_text`` gives a string instead, without characters that a cut has split) and ``removed`` (the maximal
    spans taken out: ``start``, ``length``). An empty table gives no rows.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*others).alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.xxhash64("doc_id", "text").alias("row_a"),
        F.xxhash64("text", "doc_id").alias("row_b"),
    )
    found = rows.select("row_a", "row_b", "text").mapInArrow(
        _find_runs(length, gram, in_words), "row_a long, row_b long, start long, n long, anchor long, whole long"
    )
    runs = saved(found, "runs")
    # Written first, so that the join can split the runs of a very common anchor among tasks.
    common = saved(runs.groupBy("anchor").count().filter("count > 1").select("anchor"), "common-anchors")
    runs = saved(runs.join(common, "anchor", "left_semi"), "common-runs")

    distinct = runs.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("row_a", "row_b", "start", "n"))
    )
    distinct = saved(distinct, "distinct-runs")
    sharing = saved(distinct.groupBy("anchor").agg(F.count("*").alias("runs")), "shared-anchors")
    distinct = distinct.join(sharing, "anchor")
    alone = distinct.filter("runs = 1").select("anchor", "whole", F.lit(0).cast("long").alias("first"), F.col("n").alias("strings"))

    listed = (
        distinct.filter("runs > 1")
        .withColumn("crowded", F.col("runs") > max_runs_per_anchor)
        .groupBy("row_a", "row_b")
        .agg(F.collect_list(F.struct("anchor", "whole", "copies", "crowded", "start", "n")).alias("runs"))
    )
    texts = rows.select("row_a", "row_b", "text").join(listed, ["row_a", "row_b"]).select("text", F.struct("row_a", "row_b").alias("row"), "runs")
    cut = saved(texts.mapInArrow(_cut_runs(length, in_words), "anchor long, whole long, copies long, crowded boolean, n long, bytes binary"), "run-texts")
    size = cut.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shared = cut.filter("not crowded").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1)))
    compared = shared.groupBy("shard").applyInArrow(_compare(length, in_words), "anchor long, whole long, first long, strings long")
    crowded = _crowded_repeats(cut.filter("crowded"), length, in_words)

    repeats = alone.unionByName(compared).unionByName(crowded)
    marks = (
        runs.join(repeats, ["anchor", "whole"])
        .select("row_a", "row_b", F.struct((F.col("start") + F.col("first")).alias("start"), "strings").alias("mark"))
        .groupBy("row_a", "row_b")
        .agg(F.collect_set("mark").alias("repeats"))
    )
    marked = rows.join(marks, ["row_a", "row_b"], "left").select("doc", "text", "repeats")
    doc_type = rows.schema["doc"].dataType.simpleString()
    kept_type = "string" if as_text else "binary"
    return marked.mapInArrow(_cut_out(length, as_text, in_words), f"doc {doc_type}, n_bytes long, kept {kept_type}, removed array<struct<start: long, length: long>>")
