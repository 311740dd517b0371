"""Hard negatives, ranked documents and shingle groups against plain computations. All rows are made up for these tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from tidemark.llm import minhash, negatives, ranking

WORDS = "river stone lamp orchard quiet seven market window copper field morning letter harbor travel music winter".split()
ASCII_LOWER = str.maketrans(ranking.UPPER, ranking.LOWER)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(words)]


def vectors() -> list[tuple]:
    """Clustered vectors, a common copy, ties, zeros, short and unusable ones."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(4, 6))
    rows = [(i, (middles[i % 4] + rng.normal(size=6) / 2).tolist(), i % 3, "x") for i in range(240)]
    rows += [(300 + i, [0.5, 0.25, 0.5, -0.5, 0.125, 1.0], i % 2, "x") for i in range(60)]
    rows += [(400, [0.0] * 6, 1, "x"), (410, [1.0, -2.0], 1, "x"), (420, [], 2, "x"), (430, None, 1, "x"), (440, [1.0, None], 1, "x")]
    rows += [(450, [1.0, float("nan")], 1, "x"), (460, [float("-inf"), 1.0], 1, "x"), (470, [1.0], None, "x"), (None, [1.0], 1, "x"), rows[7]]
    return rows


def plain_negatives(rows: list[tuple], positives: int, count: int) -> set[tuple]:
    usable = [r for r in rows if None not in r[:3] and None not in r[1] and all(map(math.isfinite, r[1]))]
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in usable]
    found = set()
    for anchor, own, label in [r for r in usable if r[0] % 10 == 0]:
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i, other) for i, v, other in usable)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            hard = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:count]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("block", [40, 16384])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "STRIP_ROWS", 8)
    df = spark.createDataFrame(vectors(), "vec_id long, embedding array<double>, label int, angle string").repartition(3)
    found = negatives.hard_negatives(df, "vec_id % 10 = 0", positives=3, negatives=4)
    assert {tuple(r) for r in found.collect()} == plain_negatives(vectors(), 3, 4)
    assert negatives.hard_negatives(df.limit(0), "true").count() == 0


def test_score_bounds_hold():
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-300, 300, 8).tolist(), int(rng.integers(3))) for i in range(500)]
    all_vectors = np.array([r[1] for r in rows])
    directions = negatives.choose_directions(all_vectors[:50], 5)
    found = negatives.angles(all_vectors, directions)
    import pyarrow as pa

    held = [{"id": i, "vector": v, "label": label, "direction": int(f.argmin()), "angle": float(f.min())} for (i, v, label), f in zip(rows, found, strict=True)]
    block = negatives.Block.of(pa.array(held))
    low, high = block.bounds(all_vectors, directions)
    exact = all_vectors @ block.vectors.T
    for strip, (start, end) in enumerate(zip(block.starts, block.ends, strict=True)):
        assert (low[:, strip] <= exact[:, start:end].min(axis=1)).all()
        assert (high[:, strip] >= exact[:, start:end].max(axis=1)).all()


def plain_ranking(docs: list[tuple], items: list[tuple], count: int) -> set[tuple]:
    split = re.compile(ranking.TERM)
    held = [(i, collections.Counter(split.findall((t or "").translate(ASCII_LOWER)))) for i, t, *_ in docs]
    documents, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    frequency = collections.Counter(t for _, c in held for t in c)
    asked = collections.defaultdict(set)
    for i, t in items:
        asked[i] |= set(split.findall((t or "").translate(ASCII_LOWER)))
    found = set()
    for item, terms in asked.items():
        scores = []
        for i, c in held:
            norm = 10 + 90 * c.total() * documents // length
            weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) for t in terms if c[t]}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weights.items()), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:count]
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("block", [16, 16384])
def test_ranked_documents_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranking, "RANGES_AT_ONCE", 8)
    docs = [(i, " ".join(prose(i % 70, 5 + i)), "x") for i in range(150)]
    docs += [(200, None, "x"), (201, "", "x"), (202, "É é STONE3", "x"), (203, "stone3, " * 9000, "x"), (204, "--", "x"), docs[9]]
    items = [(i, " ".join(prose(i, 12))) for i in range(20)] + [(30, None), (31, "unheardof"), (32, "é stone3_stone3"), (33, "É"), (4, "lamp1 lamp2"), (None, "stone3")]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in ranking.rank_documents(df, asked, 7).collect()} == plain_ranking(docs, items, 7)
    assert ranking.rank_documents(df.limit(0), asked).count() == 0
    assert ranking.rank_documents(df, asked.limit(0)).count() == 0


def texts() -> list[tuple]:
    """Copies, a group of edited copies around one text, a passage that unlike texts share, and odd ones."""
    rng, base, passage = random.Random(3), prose(1000, 160), prose(1001, 60)
    made = [" ".join(base)] * 4
    for i in range(60):
        edited = list(base)
        for at in rng.sample(range(160), i % 12):
            edited[at] = f"new{i}"
        made.append(" ".join(edited))
    made += [" ".join(passage + prose(i, 14 + i % 9)) for i in range(50)]
    made += [" ".join(prose(i, 1 + 3 * i)) for i in range(30)]
    made += [None, "", " \n", "word", "Word", "two words", "É x", "é x", "ab " * 9000, " ".join(prose(7, 30000))]
    return [(i, t, "x") for i, t in enumerate(made)] + [(None, made[0], "x"), (None, "alone here", "x"), (3, made[0], "x")]


def plain_groups(rows: list[tuple]) -> collections.Counter:
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append(frozenset(" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return collections.Counter((r[0], len(s), least[g], least[g] == r[0]) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("block", [8, 1024])
def test_shingle_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block)
    df = spark.createDataFrame(texts(), "doc_id long, text string, node string").repartition(5)
    assert collections.Counter(tuple(r) for r in minhash.near_duplicates(df, words=4).collect()) == plain_groups(texts())
    assert minhash.near_duplicates(df.limit(0)).count() == 0
