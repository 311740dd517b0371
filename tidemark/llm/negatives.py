"""Hard negatives: for an anchor and a row of its label, the rows of other labels that come close to that row's score.

Every row keeps its angle to the nearest of a few reference directions. The angle between two vectors
lies between the difference and the sum of their angles to a third, so a strip of rows with similar
angles has bounds for its scores with an anchor before any is computed. Only strips whose bounds reach
into the wanted scores are scored, in whole numbers. All anchors meet all rows, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import search_blocks, to_all_blocks
from tidemark.llm.storage import saved

BLOCK_ROWS = 16384
STRIP_ROWS = 64
ANCHORS_AT_ONCE = 256
# Reference directions are chosen among this many rows.
SAMPLE_ROWS = 1024
DIRECTIONS = 32
UNSCORED = np.iinfo(np.int64).min


def matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def widened(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, max(0, width - a.shape[1]))))


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles of each vector to each unit vector in ``directions``; a zero vector counts as perpendicular."""
    width = max(vectors.shape[1], directions.shape[1])
    cosines = widened(vectors, width) @ widened(directions, width).T / np.maximum(norms(vectors), 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def choose_directions(sample: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors far from one another, taken from the sample one by one."""
    sample = sample[norms(sample) > 0]
    if not len(sample):
        return np.ones((1, 1))
    units = sample / norms(sample)[:, None]
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


@dataclass
class Block:
    """Rows of one block in strips: each strip has one label, one direction and similar angles to it."""

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    label: np.ndarray
    direction: np.ndarray
    angle: tuple[np.ndarray, np.ndarray]
    norm: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, rows: pa.StructArray) -> Block:
        ids, labels, direction = (rows.field(c).to_numpy() for c in ("id", "label", "direction"))
        angle, vectors = rows.field("angle").to_numpy(), matrix(rows.field("vector"))
        order = np.lexsort((ids, angle, direction, labels))
        ids, labels, direction, angle, vectors = (x[order] for x in (ids, labels, direction, angle, vectors))
        edges = np.flatnonzero(np.diff(labels) | np.diff(direction)) + 1
        runs = zip([0, *edges.tolist()], [*edges.tolist(), len(ids)], strict=True)
        starts = np.array([s for a, b in runs for s in range(a, b, STRIP_ROWS)])
        ends, norm = np.append(starts[1:], len(ids)), norms(vectors)
        least, most = np.minimum.reduceat(norm, starts), np.maximum.reduceat(norm, starts)
        return cls(ids, vectors, labels, starts, ends, labels[starts], direction[starts], (angle[starts], angle[ends - 1]), (least, most))

    def bounds(self, anchors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor (rows) with each strip (columns).

        Angles are exact to about 1e-8 only, so the bounds are moved apart by a millionth of the norms' product.
        """
        own, (low, high) = angles(anchors, directions)[:, self.direction], self.angle
        nearest = np.cos(np.maximum(0, np.maximum(low - own, own - high)))
        # The greatest angle is the sum, or what is left of the full circle beyond half a turn.
        farthest = np.where(own + low > np.pi, 2 * np.pi - own - low, np.minimum(own + high, np.pi))
        farthest = np.cos(farthest)
        least, most = (norms(anchors)[:, None] * n for n in self.norm)
        slack = 1e-6 * most + 1
        return np.where(farthest > 0, least, most) * farthest - slack, np.where(nearest > 0, most, least) * nearest + slack

    def scores(self, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Inner products of each anchor with the rows of its wanted strips; ``UNSCORED`` elsewhere."""
        width = max(anchors.shape[1], self.vectors.shape[1])
        anchors, vectors = widened(anchors, width), widened(self.vectors, width)
        if norms(anchors).max(initial=0) * self.norm[1].max(initial=0) < 2**52:  # exact in doubles, which multiply faster
            anchors, vectors = anchors.astype(np.float64), vectors.astype(np.float64)
        out = np.full((len(anchors), len(vectors)), UNSCORED)
        for strip in np.flatnonzero(wanted.any(axis=0)):
            asking, part = np.flatnonzero(wanted[:, strip]), slice(self.starts[strip], self.ends[strip])
            out[asking, part] = anchors[asking] @ vectors[part].T
        return out

    def first(self, scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` highest allowed scores, equal ones by ascending id."""
        places = np.flatnonzero(allowed)
        if len(places) > count:
            own = scores[places]
            places = places[own >= np.partition(own, len(own) - count)[len(own) - count]]
        return places[np.lexsort((self.ids[places], -scores[places]))][:count]


def parts(queries: pa.StructArray) -> Iterator[pa.StructArray]:
    for start in range(0, len(queries), ANCHORS_AT_ONCE):
        yield queries.slice(start, ANCHORS_AT_ONCE)


def table(columns: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _positives(directions: np.ndarray, count: int):
    """The ``count`` highest-scoring rows of an anchor's label in a block."""

    def answer(block: Block, queries: pa.StructArray) -> pa.RecordBatch:
        found: list[list] = [[], [], []]
        for part in parts(queries):
            ids, labels, anchors = part.field("id").to_numpy(), part.field("label").to_numpy(), matrix(part.field("vector"))
            same = labels[:, None] == block.label
            low, high = block.bounds(anchors, directions)
            # Rows in strips with high lower bounds settle which score is enough; rows with the anchor's own id don't count.
            enough_rows = count + (block.ids == ids[:, None]).sum(axis=1, keepdims=True)
            order = np.argsort(np.where(same, -low, np.inf), axis=1, kind="stable")
            held = np.cumsum(np.take_along_axis(np.where(same, block.ends - block.starts, 0), order, 1), axis=1)
            at = (held < enough_rows).sum(axis=1)
            enough = np.append(np.take_along_axis(low, order, 1), np.full((len(ids), 1), -np.inf), axis=1)[np.arange(len(ids)), at]
            scores = block.scores(anchors, same & (high >= enough[:, None]))
            for i, own in enumerate(scores):
                best = block.first(own, (own != UNSCORED) & (block.ids != ids[i]), count)
                for column, values in zip(found, ([ids[i]] * len(best), block.ids[best], own[best]), strict=True):
                    column.extend(values)
        return table(found, ["anchor_id", "positive_id", "positive_score"])

    return answer


def _negatives(directions: np.ndarray, count: int, low_share: int, high_share: int):
    """For each of an anchor's positives, the ``count`` highest-scoring rows of other labels within its share of scores."""

    def answer(block: Block, queries: pa.StructArray) -> pa.RecordBatch:
        found: list[list] = [[], [], [], [], []]
        for part in parts(queries):
            ids, labels, anchors = part.field("id").to_numpy(), part.field("label").to_numpy(), matrix(part.field("vector"))
            positives = [[(p["positive_id"], p["positive_score"]) for p in of] for of in part.field("positives").to_pylist()]
            wanted = np.array([[min(s for _, s in of) * low_share, max(s for _, s in of) * high_share] for of in positives])
            low, high = block.bounds(anchors, directions)
            reached = (100 * high >= wanted[:, :1]) & (100 * low <= wanted[:, 1:])
            scores = block.scores(anchors, (labels[:, None] != block.label) & reached)
            for i, own in enumerate(scores):
                scored = own != UNSCORED
                hundredfold = np.where(scored, own, 0) * 100
                for positive, score in positives[i]:
                    best = block.first(own, scored & (hundredfold >= low_share * score) & (hundredfold <= high_share * score), count)
                    n = len(best)
                    for column, values in zip(found, ([ids[i]] * n, [positive] * n, [score] * n, block.ids[best], own[best]), strict=True):
                        column.extend(values)
        return table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return answer


def _with_angles(directions: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(matrix(batch.column("vector")), directions)
            nearest = found.argmin(axis=1) if len(found) else np.zeros(0, np.int64)
            columns = [pa.array(nearest, pa.int32()), pa.array(found[np.arange(len(found)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "direction", "angle"])

    return add


def hard_negatives(
    rows: DataFrame,
    is_anchor: str,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low_share: int = 30,
    high_share: int = 90,
) -> DataFrame:
    """Hard negatives for each anchor and each of its ``positives`` highest-scoring rows of the same label.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on them. Components
    are multiplied by ``scale`` and rounded down, and scores are inner products of these whole numbers. A
    negative has another label and between ``low_share`` and ``high_share`` percent of the positive's score; the
    ``negatives`` highest are returned, equal scores by smaller ``vec_id``: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if the id, the label, the vector or a component is null, or a component isn't
    finite. Shorter vectors count as filled up with zeros. An anchor's own id is never its positive; an id
    that is repeated among anchors counts as one anchor, elsewhere each repeated row counts. Other
    columns are ignored. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"), F.expr(is_anchor).alias("asks"))
    sample = usable.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    directions = choose_directions(matrix(sample))

    count = usable.count()
    placed = usable.mapInArrow(_with_angles(directions), "id long, label long, vector array<long>, asks boolean, direction int, angle double")
    blocks = -(-count // BLOCK_ROWS) or 1
    # Neighbours in angle share a block, which makes its strips narrow.
    placed = saved(placed.repartitionByRange(blocks, "direction", "angle", "id").withColumn("block", F.spark_partition_id()), "vectors")
    blocks = (placed.agg(F.max("block")).first()[0] or 0) + 1

    held = placed.drop("asks")
    anchors = placed.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*")
    near = search_blocks(held, to_all_blocks(anchors, blocks), Block.of, _positives(directions, positives), "anchor_id long, positive_id long, positive_score long")
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", best).filter(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    asking = saved(anchors.join(near, "id"), "anchors")
    answer = _negatives(directions, negatives, low_share, high_share)
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = search_blocks(held, to_all_blocks(asking, blocks), Block.of, answer, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
