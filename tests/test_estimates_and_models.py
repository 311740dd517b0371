"""Sketch-based estimates stay within their bounds; samples and models meet their acceptance rules."""

from __future__ import annotations

import math
from tidemark.session import read_table


def test_previews_return_real_rows_at_most_as_often_as_they_occur(spark, sf001, odd):
    from collections import Counter

    from tidemark.plans import queries as q
    from tidemark.schemas import TABLE_COLUMNS

    for folder in (sf001, odd):
        for job, table, n in ((q.preview, "market_stats", 10), (q.preview_feed, "market_feed", 5)):
            full = read_table(spark, folder, table)
            if table == "market_stats":
                full = full.select(*TABLE_COLUMNS)
            rows = Counter(map(tuple, job(spark, folder).collect()))
            everything = Counter(map(tuple, full.collect()))
            assert sum(rows.values()) == min(n, sum(everything.values()))
            assert not rows - everything
