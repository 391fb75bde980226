"""Line rules, exact and near duplicates against plain Python. All texts are invented for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import exact_duplicates as X
from forumlens.llm import line_rules as L
from forumlens.llm import near_duplicates as N
from tests.conftest import bag, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a b c a b c a b c", "x\x0by\x0cz\r\nx y z x y z", "é\u00a0è ça\u2003va", "a\n\na\n \na", "##|| <a> $5"]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)) + "."


def counts(text):
    words = WORD.findall(text or "")
    places = collections.defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(documents):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n\t#", k=rng.randint(0, 200))) for _ in range(60)] + ["w v u " * 5000]
    got = L.clean_lines(documents(texts)).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: r[1:] for r in rows(got)} == {i: counts(t) for i, t in enumerate(texts)}


def test_failing_lines_leave_and_clean_texts_stay(documents):
    clean, menu = prose(1), "Home | About | Contact | Help"
    junk = " | ".join(prose(2).split())
    decorated = " ".join(w + "###" for w in prose(3).split())
    texts = [clean, f"{menu}\n{clean}\nAll rights reserved.", junk, decorated, "too short", prose(4).upper().replace(" ", "!! "), None]
    got = {r.doc_id: r for r in L.cleaned_documents(documents(texts)).collect()}
    assert {i: r.text for i, r in got.items()} == {0: clean, 1: clean}
    assert got[1].n_chars == len(clean) and got[1].kept == "x"


@pytest.mark.parametrize("line", [
    "Bake the cookies for ten minutes and let them cool.", "Copyright law protects authors of original works.",
    "She asked him to log in before noon.", "## Installation", "C# and F# differ", "**Note:** mind the gap", "if (a && b) { return *p; }",
    "Copyright law", "Stop!! No!!", "The drug was licensed under strict conditions.", "| name | age |\n|------|-----|\n| Ada | 36 |",
])
def test_ordinary_lines_stay(documents, line):
    texts = [f"{prose(1)}\n{line}\n{prose(2)}", f"{line}\n\n{prose(1)}"]
    assert [r.clean_text for r in L.clean_lines(documents(texts)).orderBy("doc.doc_id").collect()] == texts


def test_menus_and_notices_leave(documents):
    lines = [
        "Home | About | Contact | Help", "Home » News » Sport", "All rights reserved.", "© 2014 Someone", "Copyright (c) 2014 by someone", "Log in", "Privacy policy",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
        "We use cookies to improve this page.", "Subscribe to our newsletter", "Sign up or log in", "Please enable JavaScript.", "buy### now$$$ all&&& of%%% it***",
    ]
    got = L.clean_lines(documents([f"{prose(1)}\n{line}\n{prose(2)}" for line in lines])).select("doc.doc_id", "clean_text")
    assert [lines[i] for i, text in rows(got) if text != f"{prose(1)}\n{prose(2)}"] == []


def test_line_rules_on_an_empty_table(documents):
    assert rows(L.clean_lines(documents(["x"]).where("false"))) == []


@pytest.mark.parametrize("digest", [X.sha256_hex, lambda c: F.substring(F.sha2(c, 256), 1, 1)])
def test_exact_duplicates_even_when_digests_collide(documents, scratch, digest):
    rng = random.Random(2)
    texts = ODD + [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(150)] + ["same"] * 80
    documents(texts).repartition(3).write.parquet(f"{scratch}/docs")
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = [(i, g[-1], len(g), i == g[-1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    docs = X.exact_duplicates(documents(texts).sparkSession, f"{scratch}/docs", digest)
    assert sorted(rows(docs)) == sorted(want)


def test_only_texts_with_copies_are_shuffled_to_be_compared(spark, documents):
    seen = documents(["a1", "b1", "b1", "c1", "c2", "d1"]).select(F.substring("text", 1, 1).alias("digest"), "text")
    mixed = X.mixed_digests(seen, spark.createDataFrame([("b",), ("c",)], "digest string"))
    compared, scanned = mixed._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin", 1)
    assert "Exchange hashpartitioning(digest" in compared and "Exchange hashpartitioning(digest" not in scanned
    assert rows(mixed) == [("c",)]


@pytest.mark.parametrize("digest", [X.sha256_hex, lambda c: F.substring(c, 1, 1)])
def test_exact_duplicates_of_rows_without_or_with_repeated_ids(spark, scratch, digest):
    data = [(None, "alone"), (None, "twice"), (3, "twice"), (4, "same row"), (4, "same row"), (4, "some text"), (5, None)]
    spark.createDataFrame(data, "doc_id long, text string").repartition(2).write.parquet(f"{scratch}/docs")
    got = X.exact_duplicates(spark, f"{scratch}/docs", digest)
    assert bag(got.drop("text_sha256")) == [
        (3, 3, 2, True), (4, 4, 1, True), (4, 4, 2, True), (4, 4, 2, True), (5, 5, 1, True), (None, 3, 2, None), (None, None, 1, None)
    ]


def test_without_exact_duplicates(documents):
    df = documents(["a", "b", "a", None, ""])
    left = X.without_exact_duplicates(df)
    assert left.columns == df.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 4]
    assert rows(X.without_exact_duplicates(df.where("false"))) == []


def similar_groups(texts):
    sets, top = [], list(range(len(texts)))
    for t in texts:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    for _ in range(len(texts)):
        before = list(top)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
        if before == top:
            return [(i, len(s), top[i], top[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(3)
    texts = [*ODD, "one", "ONE"]
    for group in range(8):  # copies of copies, each with some words changed
        text = prose(100 + group, 150).split()
        for _ in range(12):
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = "changed"
            texts.append(" ".join(text))
    assert sorted(rows(N.near_duplicates(documents(texts)))) == similar_groups(texts)


def test_lone_pairs_among_many_texts_just_under_the_limit(documents, monkeypatch):
    # Texts of one template share 73.9 % at most; only two pairs, which change two shingles less, share 75.4 %.
    template, texts = [f"w{k}" for k in range(204)], []
    pairs = {300: 2, 900: 2, 500: 201, 1100: 201}
    for i in range(1200):
        text = list(template)
        for at in (20, 45, 70, 95, 120, pairs.get(i, 150 + 5 * (i % 9))):
            text[at] = f"own{i}x{at}"
        texts.append(" ".join(text))
    monkeypatch.setattr(N, "BLOCK", 1 << 17)  # several blocks to a bucket
    groups = {r.doc_id: r.component_id for r in N.near_duplicates(documents(texts)).collect()}
    assert {i: c for i, c in groups.items() if i != c} == {900: 300, 1100: 500}


def test_shared_shingles_and_spanning_links(monkeypatch):
    monkeypatch.setattr(N, "COLUMNS", 7)
    rng = np.random.default_rng(6)
    left, right = ([np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in rng.integers(1, 40, k)] for k in (9, 12))
    assert N.shared_shingles(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
    for _ in range(50):
        linked = rng.random((8, 9)) < 0.15
        groups = []
        for edges in (np.argwhere(linked).tolist(), N._spanning(linked)):
            top = list(range(17))
            for i, j in edges:
                old, new = top[8 + j], top[i]
                top = [new if t == old else t for t in top]
            groups.append({frozenset(k for k in range(17) if top[k] == t) for t in top})
        assert groups[0] == groups[1]


def test_near_duplicates_of_nothing(documents):
    assert rows(N.near_duplicates(documents(["x"]).where("false"))) == []
    assert sorted(rows(N.near_duplicates(documents([None, "", " "])))) == [(0, 0, 0, True), (1, 0, 1, True), (2, 0, 2, True)]


def test_sketches_merge_and_estimate():
    hashes = np.random.default_rng(4).integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = hashes[:2500], hashes[500:]
    assert (np.maximum(N.registers(a), N.registers(b)) == N.registers(hashes)).all()
    estimates = []
    for seed in range(40):
        h = np.random.default_rng(seed).integers(0, 2**63, 3000, dtype=np.uint64)
        pair = [N.registers(x)[None, :] for x in (h[:2500], h[500:])]
        estimates.append(N.estimate_similarity(*pair, np.array([2500.0]), np.array([2500.0]))[0])
    assert abs(np.mean(estimates) - 2000 / 3000) < 0.03


def test_long_texts_hash_like_short_ones(monkeypatch):
    import pyarrow as pa

    from forumlens.llm import shingles

    texts = pa.array([prose(5, 400), "x" * 900 + " y", None, " lead", prose(6, 3)])
    whole = [w.tolist() for w in shingles.word_hashes(texts)]
    monkeypatch.setattr(shingles, "PIECE_BYTES", 64)
    assert [w.tolist() for w in shingles.word_hashes(texts)] == whole
    assert [len(w) for w in whole] == [400, 2, 0, 1, 3]
