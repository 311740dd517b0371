"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder

GROUP_BYTES = 8 << 20


class CapacityTree:
    """A tournament tree over the free room of open bins: every node holds the larger room of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def first_fit(self, size: int) -> int:
        """The first bin with room for ``size``, which it takes."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bin_no = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_no


def pack_lengths(lengths: list[int], capacity: int, least_gap: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of every document once.

    Whole stretches of ``capacity`` tokens fill sequences of their own. The remainders are placed
    first-fit, longest first. Sequences that are emptiest after that are taken apart again, and
    their pieces, cut where needed, fill gaps of at least ``least_gap`` tokens in the others.
    """
    full, rest = [], []
    for d, n in enumerate(lengths):
        whole = n - n % capacity
        full.extend([(d, s, capacity)] for s in range(0, whole, capacity))
        if n > whole:
            rest.append((d, whole, n - whole))
    rest.sort(key=lambda piece: -piece[2])
    tree = CapacityTree(len(rest), capacity)
    bins: dict[int, list[tuple[int, int, int]]] = {}
    for piece in rest:
        bins.setdefault(tree.first_fit(piece[2]), []).append(piece)

    packed = sorted(((sum(p[2] for p in pieces), pieces) for pieces in bins.values()), key=lambda b: -b[0])
    at = 0
    loose: list[tuple[int, int, int]] = []
    while at < len(packed):
        used, pieces = packed[at]
        gap = capacity - used
        while gap >= least_gap:
            if not loose:
                if at == len(packed) - 1:
                    break
                loose = packed.pop()[1]
            d, start, n = loose.pop()
            pieces.append((d, start, min(n, gap)))
            if n > gap:
                loose.append((d, start + gap, n - gap))
            gap -= min(n, gap)
        at += 1
        if at == len(packed) and loose:
            packed.append((sum(p[2] for p in loose), loose))
            loose = []
    return full + [pieces for _, pieces in packed]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, least_gap: int = 16) -> DataFrame:
    """Packs every document's tokens, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, start`` (tokens of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place
    in its sequence, gapless from 0). A null text counts as empty and still has its end token.
    Repeated rows are packed as often as they occur. An empty table gives no rows.

    Documents are dealt at random, by a hash of their content, into groups of about 8 MB of text,
    and each group is packed on its own, so a task never holds more than a few groups and a
    rerun packs alike.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        enc, end = encoder(tokenizer_path), end_id.to_bytes(4, "little")
        table = table.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        ids = [(enc.encode(t.as_py()) if t.is_valid else b"") + end for t in table.column("text")]
        sequences = pack_lengths([len(x) // 4 for x in ids], capacity, least_gap)
        rows, sequence, offset = [], [], []
        for number, pieces in enumerate(sequences):
            at = 0
            for piece in pieces:
                rows.append(piece)
                sequence.append((key[0].as_py() << 32) + number)
                offset.append(at)
                at += piece[2]
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(pa.array([d for d, _, _ in rows], pa.int64())),
                "start": pa.array([s for _, s, _ in rows], pa.int64()),
                "length": pa.array([n for _, _, n in rows], pa.int64()),
                "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in rows], pa.binary()),
                "doc_tokens": pa.array([len(ids[d]) // 4 for d, _, _ in rows], pa.int64()),
                "sequence_id": pa.array(sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
            }
        )

    dealt = docs.select("doc_id", "text", F.xxhash64("text", "doc_id").alias("order"))
    # The group comes from other bits than the order, so that each group is in random order too.
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("order"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(
        pack,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
