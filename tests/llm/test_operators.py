"""Each operator against a plain computation on small rows. All texts are made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import anchors, licenses, mixing, packing, quality, repeats, resampling, simhash, sketches, suffixes, tokens, toxicity, trees, urls
from tidemark.llm.components import connected_components
from tidemark.llm.encoding import Encoder, default_tokenizer

SCHEMA = "doc_id long, text string, source string, kept string"
WORDS = "river stone lamp orchard quiet seven market window copper field morning letter harbor travel music winter".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def rows() -> list[tuple]:
    """Copies, near copies, a shared passage, nulls, empty and long texts, a repeated row and a column named like results."""
    passage = prose(99, 90)
    texts = [prose(i, 30 + 20 * i) for i in range(6)]
    texts += [texts[5], texts[4] + " é中", "intro one " + passage, "另 " + passage + " closing", None, "", " \n", "word", "ab " * 3000]
    made = [(i, t, ("a", "b", None)[i % 3], "x") for i, t in enumerate(texts)]
    return [*made, made[3], (None, prose(50, 40), "b", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randint(1, rng.choice((1, 2, 4, 40))) for _ in range(rng.randint(0, 50))] * rng.randint(1, 3) + [0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        found = suffixes.suffix_array(np.array(text))
        assert found.tolist() == order
        shared = suffixes.common_prefixes(np.array(text), found)
        for a, b in zip(order, order[1:], strict=False):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def remaining(texts: list[bytes], length: int) -> list[bytes]:
    times = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if times[t[i : i + length]] > 1 for j in range(i, i + length)}
        out.append(bytes(b for j, b in enumerate(t) if j not in gone))
    return out


@pytest.mark.parametrize("most", [repeats.MAX_RUNS_PER_ANCHOR, 1])
def test_repeats_are_cut_as_by_brute_force(docs, most):
    given = [(r[0], (r[1] or "").encode()) for r in rows()]
    want = zip(given, remaining([t for _, t in given], 60), strict=True)
    found = repeats.remove_repeats(docs, length=60, gram=20, max_runs_per_anchor=most).collect()
    key = lambda x: (str(x[0]), x[1], x[2])
    assert sorted(((r["doc"]["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found), key=key) == sorted(
        ((i, len(t), kept) for (i, t), kept in want), key=key
    )


@pytest.mark.parametrize("most", [repeats.MAX_RUNS_PER_ANCHOR, 1])
def test_repeated_words_are_cut_as_by_brute_force(docs, most):
    def split(text):
        return [m.span() for m in re.finditer(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", text, re.ASCII)]

    given = [(r[0], r[1] or "") for r in rows()]
    strings = lambda t: [tuple(t[a:b] for a, b in split(t)[i : i + 12]) for i in range(len(split(t)) - 11)]
    times = collections.Counter(s for _, t in given for s in strings(t))
    want = []
    for i, text in given:
        places, gone = split(text), set()
        for at, string in enumerate(strings(text)):
            if times[string] > 1:
                gone |= set(range(places[at][0], places[at + 11][1]))
        want.append((i, "".join(c for at, c in enumerate(text) if at not in gone)))
    found = repeats.remove_repeats(docs, length=12, gram=4, max_runs_per_anchor=most, as_text=True, in_words=True).collect()
    assert sorted(((r["doc"]["doc_id"], r["kept"]) for r in found), key=str) == sorted(want, key=str)


def test_suffix_arrays_find_repeated_strings_of_words(monkeypatch):
    rng, sorted_texts = random.Random(5), []
    monkeypatch.setattr(repeats, "suffix_array", lambda text: sorted_texts.append(text) or suffixes.suffix_array(text))
    for _ in range(50):
        runs = [[rng.randint(1, 3) << 60 for _ in range(rng.randint(4, 12))] for _ in range(6)]
        copies = [rng.choice((1, 1, 1, 2)) for _ in runs]
        texts = pa.array([np.array(r, np.uint64).tobytes() for r in runs], pa.binary())
        shard = pa.table({"anchor": range(6), "whole": range(6), "copies": copies, "bytes": texts})
        found = {(r["anchor"], r["first"] + i) for r in repeats._compare(4, in_words=True)(shard).to_pylist() for i in range(r["strings"])}
        strings = {(i, at): tuple(r[at : at + 4]) for i, r in enumerate(runs) for at in range(len(r) - 3)}
        times = collections.Counter(s for (i, _), s in strings.items() for _ in range(copies[i]))
        assert found == {place for place, s in strings.items() if times[s] > 1}
    assert len(sorted_texts) == 50


def test_the_corpus_loses_repeated_passages_of_over_50_words(spark):
    passages = {n: prose(n, n) for n in (50, 51)}
    texts = [f"{prose(200 + 2 * n + i, 40)} start{i} {passages[n]} end{i}" for n in passages for i in range(2)]
    short = " ".join("abcdefghij"[i * 7 % 10] + "klmnopqrst"[i // 10] for i in range(51))
    texts += [f"one {short} two", f"three {short} four"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    want = [*texts[:2], *(t.replace(passages[51], "") for t in texts[2:4]), "one  two", "three  four"]
    assert [found[i]["text"] for i in range(6)] == want
    assert [found[i]["n_chars"] for i in range(6)] == [len(t) for t in want]


def test_long_texts_are_described_in_blocks(spark, monkeypatch):
    text = prose(7, 300)
    whole = repeats.remove_repeats(spark.createDataFrame([(1, text + " - " + text)], "doc_id long, text string"), 60, 20).first()
    monkeypatch.setattr(anchors, "BLOCK", 128)
    assert whole["kept"] == remaining([(text + " - " + text).encode()], 60)[0]


def test_token_counts_and_packing_keep_every_token(docs):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(default_tokenizer())
    ids = {r[0]: reference.encode(r[1] or "", add_special_tokens=False).ids for r in rows()}
    counted = tokens.count_tokens(docs, default_tokenizer(), max_tokens=50).collect()
    assert len(counted) == len(rows())
    assert all(r["n_tokens"] == len(ids[r["doc_id"]]) and r["over_limit"] == (r["n_tokens"] > 50) for r in counted)
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), default_tokenizer(), capacity=64, least_gap=4).collect()
    whole, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (str(p["doc_id"]), p["start"])):
        assert p["start"] == len(whole[p["doc_id"]]) and p["length"] == len(p["ids"]) // 4
        whole[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert whole == {i: [*x, 1] for i, x in ids.items()}
    for placed in sequences.values():
        placed.sort()
        assert [a for a, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 64
    assert len(sequences) <= math.ceil(sum(map(len, whole.values())) / 60)


def test_long_runs_of_one_character_are_encoded():
    from tokenizers import Tokenizer

    reference, enc = Tokenizer.from_file(default_tokenizer()), Encoder(default_tokenizer())
    for text in ("a" + " " * 1_500_000 + "b", "\n" * 1_500_000, "=" * 5000, "x" * 5000 + " y"):
        assert np.frombuffer(enc.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_near_duplicate_groups_match_all_pairs(docs):
    found = simhash.near_duplicate_groups(docs).collect()
    prints = {(r["doc_id"], int(r["fingerprint"], 16)) for r in found}
    for r in found:
        group, size = {(r["doc_id"], int(r["fingerprint"], 16))}, 0
        while size < len(group):
            size = len(group)
            group |= {p for p in prints if any((p[1] ^ q[1]).bit_count() <= 4 for q in group)}
        assert r["component_id"] == min((i for i, _ in group if i is not None), default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({(r["component_id"]) for r in found})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_sketches_estimate_and_merge(docs, spark):
    from pyspark.sql import functions as F

    found = sketches.edited_likeness(docs).collect()
    assert len(found) == len(rows()) and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    a, b = prose(1, 400), prose(2, 400)
    two = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, ab string")
    s = {c: sketches.sketch(F.col(c)) for c in two.columns}
    r = two.select(sketches.containment(s["a"], s["ab"]), sketches.resemblance(s["a"], s["ab"]), sketches.distinct_shingles(s["ab"]),
                   F.size(F.array_intersect(sketches.merge(s["a"], s["b"]), s["ab"]))).first()
    assert r[0] > 0.8 and abs(r[1] - 0.5) < 0.15 and abs(r[2] - 796) < 250 and r[3] >= 124


def test_source_mix_meets_its_targets(docs):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows())
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        assert r["size"] == len((r["doc"]["text"] or "").split()) and 0 <= r["copies"] <= 2
        source = r["doc"]["source"]
        sizes[source] += r["size"]
        taken[source] += r["copies"] * r["size"]
        target[source] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= max(r["size"] for r in found) for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))


def licenses_found(spark, texts: list) -> set[tuple[int, str]]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return {(r["doc_id"], r["license"]) for r in licenses.license_notices(docs).collect()}


def test_every_notice_is_found_in_the_middle_of_a_text(spark):
    texts = [f"{prose(i, 37 + i)}\n{notice}\n{prose(i + 50, 20)}" for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = licenses_found(spark, [*texts, prose(3, 200), None, "", f"{prose(4, 30_000)} {licenses.TEXTS[0][1]} {prose(5, 30_000)}"])
    assert found == {*enumerate(name for name, _ in licenses.NOTICES), (len(texts) + 3, "MIT")}


def test_licenses_are_found_by_their_common_wordings(spark):
    gnu = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation, either version %s of the License, or
 * (at your option) any later version."""
    wordings = {
        gnu % ("", 3): "GPL-3.0",
        gnu % ("", 2): "GPL-2.0",
        gnu % ("Lesser ", 2.1): "LGPL-2.1",
        gnu % ("Affero ", 3): "AGPL-3.0",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": "MPL-2.0",
        "Licensed under the MIT license": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "licensed under the Apache License 2.0": "Apache-2.0",
        "photo: CC BY-SA 3.0": "CC-BY-SA-3.0",
        "under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    }
    harmless = ["We sat under the apache helicopter.", "a license to use the lamp", "under the terms of the treaty of 1815 they left"]
    assert licenses_found(spark, [*wordings, *harmless]) == set(enumerate(wordings.values()))


def test_licenses_are_found_after_small_changes(spark):
    rng = random.Random(1)
    changed = [(name, " ".join(rng.choice(WORDS) if rng.random() < 0.02 else w for w in text.split())) for name, text in licenses.TEXTS * 20]
    found = licenses_found(spark, [f"{prose(i, i % 90)} {text} {prose(i, 20)}" for i, (_, text) in enumerate(changed)])
    right = set(enumerate(name for name, _ in changed))
    assert found <= right and len(found) >= 0.9 * len(right)


def test_trees_learn_and_keep_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * rng.normal(size=4000) > 0.6).astype(float)
    model = trees.fit(x[:3000], y[:3000], [1, 0, -1])
    assert ((trees.score(model, x[3000:]) > 0) == y[3000:]).mean() > 0.88
    line = np.repeat(x[:50], 20, axis=0)
    line[:, 0] = np.tile(np.linspace(0, 1, 20), 50)
    assert (np.diff(trees.score(model, line).reshape(50, 20), axis=1) >= -1e-12).all()


def test_quality_is_learnt_from_labels(spark):
    good = [(i, prose(i, 60 + i % 50)) for i in range(300)]
    bad = [(i, " ".join(w + "%%%" for w in prose(i, 60 + i % 50).split())) for i in range(300, 400)]
    docs = spark.createDataFrame([*good, *bad, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)] + [(1, None), (None, 1)], "doc_id long, quality long")
    for found in (
        {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, labels).collect()},
        {r["doc"]["doc_id"]: r["kept"] for r in resampling.resample(docs, labels).collect()},
    ):
        assert len(found) == 402
        assert sum(found[i] for i in range(1, 300, 2)) >= 148 and not any(found[i] for i in range(301, 400, 2))


def test_toxic_documents_leave_the_corpus(spark, monkeypatch):
    texts = [prose(i, 60 + i % 50) for i in range(400)]
    texts = [t + " Nitwit, " + prose(i, 20) if i % 8 < 2 else t for i, t in enumerate(texts)]  # an insult in every fourth, made up
    bad = [" ".join(w + "%%%" for w in prose(i, 60).split()) for i in range(400, 480)]
    docs = spark.createDataFrame([*enumerate([*texts, *bad, None])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400), int(i < 400 and i % 8 < 2)) for i in range(0, 480, 2)], "doc_id long, quality long, toxic long")
    assert toxicity.toxic_words(docs, labels) == ["nitwit"]
    assert toxicity.drop_toxic(docs, labels.drop("toxic")).count() == 481
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: labels)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, docs, "").collect()}
    clean = {i for i in range(400) if i % 8 >= 2}
    assert not kept & (set(range(400)) - clean) and len(kept & clean) >= 290


def test_url_rules_and_words(spark):
    cases = [
        ("http://a.shop.org/x", "org/", "allow"), ("https://shop.org/bad/1?x", "shop.org/bad/", "block"), ("http://my-casino.net/", None, "block"),
        ("http://free.net/a", None, "allow"), ("http://free-bets.net/a", None, "block"), ("http://essexcasinos.net/", None, "allow"),
        ("http://a.net/p%6Frn/1", None, "block"), ("http://free.net/frees/free", None, "allow"), ("http://a.net/loan-poker", None, "block"),
        ("http://SHOP.ORG", None, "allow"), ("no address", None, "allow"), (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(cases)], "page_id long, url string")
    found = urls.judge_urls(pages, {"org/": "allow", "shop.org/bad/": "block"}).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [(rule, verdict) for _, rule, verdict in cases]


def test_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality long")
    results = [
        repeats.remove_repeats(none), tokens.count_tokens(none, default_tokenizer()), packing.pack_documents(none, default_tokenizer()),
        simhash.near_duplicate_groups(none), sketches.edited_likeness(none), mixing.mix_sources(none), licenses.license_notices(none),
        quality.judge_quality(none, labels), resampling.resample(none, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_fingerprints_follow_their_definition():
    from xxhash import xxh64_intdigest

    for text in [r[1] or "" for r in rows()] + ["One TWO three\tFour é É five", "a b c", "a b c d"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == want


def test_text_statistics_follow_their_definition():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "Ab", "é", "#", "|", "!", " ", " ", " ", "\n", "\n", "\t", "\xa0"]) for _ in range(rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + n for i, w in enumerate(windows) if windows.count(w) > 1 for n in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert quality.statistics(text)[:5] == want


@pytest.mark.parametrize("ranges", [3, 1024])
@pytest.mark.parametrize("spread", ["hashed", "negative", "one far"])
def test_buckets_stay_small_however_ids_are_spread(spark, monkeypatch, spread, ranges):
    monkeypatch.setattr(sketches, "BUCKET_ROWS", 20)
    monkeypatch.setattr(sketches, "RANGES", ranges)
    rng = random.Random(4)
    ids = {"hashed": [rng.randrange(-(2**63), 2**63) for _ in range(1000)], "negative": list(range(-1000, 0)), "one far": [*range(999), 2**62]}[spread]
    df = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(3)
    placed, in_bucket = sketches.with_next(df)
    found = placed.withColumn("next", F.lead("text").over(in_bucket)).filter("not borrowed").collect()
    ids.sort()
    assert {r["doc_id"]: r["next"] for r in found} == {i: f"text {j}" for i, j in zip(ids, ids[1:] + ids[:1], strict=True)}
    most = max(collections.Counter(r["bucket"] for r in found).values())
    # With few quantiles, the far id's range is one bucket: a third of the rows, give or take the quantiles' error.
    assert most <= (60 if ranges == 1024 else 500)


def test_edited_texts_take_their_end_from_the_next_document(docs):
    named = sorted((r[0], r[1] or "") for r in rows() if r[0] not in (None, 3))
    found = {r["doc_id"]: r for r in sketches.edited_likeness(docs.filter("doc_id <> 3")).collect()}
    assert len(found) == len(named)
    for (i, text), (_, following) in zip(named, named[1:] + named[:1], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
