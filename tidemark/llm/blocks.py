"""Queries against all rows, one block of rows at a time.

Rows are dealt into blocks that fit a task. Every query goes to every block, or to the blocks named
for it, so nothing is broadcast and neither side has to fit one machine.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_all_blocks(queries: DataFrame, blocks: int) -> DataFrame:
    """Every query once for each of the blocks 0 to ``blocks - 1``."""
    return queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[pa.StructArray], Any],
    answer: Callable[[Any, pa.StructArray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Brings the rows and queries of each ``block`` together.

    ``build`` gets all rows of a block and returns what searches need; ``answer`` gets that and a batch
    of queries. A block without rows or without queries gives no result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(blocks) != 0) | np.diff(asks)) + 1
            for start, end in itertools.pairwise([0, *changes.tolist(), len(blocks)]):
                if start == end:
                    continue
                if blocks[start] != block:
                    block, held, index = blocks[start], [], None
                if not asks[start]:
                    held.append(batch.column("row").slice(start, end - start))
                elif held:
                    index = build(pa.concat_arrays(held)) if index is None else index
                    yield answer(index, batch.column("query").slice(start, end - start))

    def side(df: DataFrame, own: str, other: str, other_type: str, asks: bool) -> DataFrame:
        columns = F.struct(*(F.col(c) for c in df.columns if c != "block"))
        return df.select("block", F.lit(asks).alias("asks"), columns.alias(own), F.lit(None).cast(other_type).alias(other))

    row_type, query_type = (df.drop("block").schema.simpleString() for df in (rows, queries))
    both = side(rows, "row", "query", query_type, False).unionByName(side(queries, "query", "row", row_type, True))
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)
