"""Prefix tries, fill-in-the-middle cuts and quality ranking against plain Python. All texts and turns are invented."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forumlens.llm import fill_in_middle as M
from forumlens.llm import prefix_trie as P
from forumlens.llm import quality_ranking as Q
from tests.conftest import rows

TURNS = "conv_id long, turn long, role string, text string, n_convs string, name string"


def plain_trie(turns, extra=()):
    found = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    built = {c: [t[2:] for t in sorted(v)] for c, v in found.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(built):
        for depth in range(len(built[conv]) + 1):
            members[tuple(built[conv][:depth])].append(conv)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        found, below = members[prefix], children[prefix]
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        saved[prefix] = (len(found) - 1) * words + sum(saved[p] for p in below)
        ends = ",".join(str(c) for c in found if len(built[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        out.add((found[0], len(prefix), parent, len(found), len(below), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
        if prefix:
            children[prefix[:-1]].append(prefix)
    return out


@pytest.mark.parametrize("tree_keys", [1, 3, 20_000])
def test_trie_equals_plain_python(spark, tree_keys):
    rng = random.Random(tree_keys)
    turns = [(None, 0, "user", "lost", "x", "y"), (900, None, None, None, "x", "y"), (901, 2, "user", " a b\tc ", "x", "y")]
    for conv in range(300):
        # A third of all conversations are the same, many stop early, some go on for long.
        length = 3 if conv % 3 == 0 else rng.choice([1, 2, 3, 4, 40])
        words = ["hi there"] * length if conv % 3 == 0 else [rng.choice(["hi there", "a", "b c d", None]) for _ in range(length)]
        turns += [(conv, i, "user" if i % 2 == 0 else "assistant", text, "x", "y") for i, text in enumerate(words)]
    turns += turns[-5:]
    ids = spark.createDataFrame([(c,) for c in [*range(300), 900, 901, 950, 951]], "conv_id long")
    got = rows(P.prefix_trie(spark.createDataFrame(turns, TURNS), ids, tree_keys))
    assert len(got) == len(set(got)) and set(got) == plain_trie(turns, (950, 951))


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert rows(P.prefix_trie(none)) == []
    only = spark.createDataFrame([(7,)], "conv_id long")
    assert rows(P.prefix_trie(none, only)) == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]


def test_layouts_grow_and_keep_their_order():
    bytes_in = random.Random(3).sample(range(256), 256)
    top, seen = P.Node(b""), []
    for n, byte in enumerate(bytes_in, 1):
        top.attach(byte, P.Node(bytes([byte])))
        seen.append(type(top.children).__name__)
        assert [node.path[0] for node in top.children.in_order()] == sorted(bytes_in[:n])
        assert top.children.get(byte).path[0] == byte
    assert [seen.count(name) for name in ("Few", "Indexed", "Full")] == [16, 32, 208]


def plain_cut(text, doc_id):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_cuts_equal_plain_python_and_texts_come_back(documents):
    rng = random.Random(9)
    signs = ["word", "Ab", " ", "\n", "é", "ß", "漢", "😀", "<", ">", "P", "S>", "<S", "M", "\x00", "\\", "1"]
    texts = [None, "", "a", "é", "has <P> in it", "<M>", "x" * 9000, "é" * 9000] + ["".join(rng.choices(signs, k=rng.choice([1, 5, 300, 9000]))) for _ in range(120)]
    done = M.fill_in_middle(documents(texts))
    got = rows(done.select("*", M.restored(done.output, done.form)))
    assert sorted(r[:6] for r in got) == [plain_cut(t or "", i) for i, t in enumerate(texts)]
    assert [r[6] for r in sorted(got)] == [t or "" for t in texts]
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_every_rank_of_a_long_text_is_found(monkeypatch):
    monkeypatch.setattr(M, "NODE_BYTES", 5)
    monkeypatch.setattr(M, "FANOUT", 3)
    monkeypatch.setattr(M, "PIECE_NODES", 4)
    text = "".join(random.Random(2).choices(["abc", "é", " ", "漢", "longerword", "😀"], k=200))
    index, units = M.UnitIndex(text.encode()), re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    assert index.units == len(units) and len(index.lanes) > 3
    for rank in range(len(units) + 1):
        before = "".join(units[:rank])
        assert index.find(rank) == (len(before.encode()), len(before))


def prose(rng, n):
    return " ".join(rng.choice(["the", "river", "runs", "slowly", "past,", "old", "mills.", "Then", "it", "turns"]) + rng.choice(["", "", "s"]) for _ in range(n))


def test_ranking_finds_held_out_poor_texts(spark, documents):
    rng = random.Random(4)
    texts = [None, "", " \n"]
    for i in range(3, 600):
        text = prose(rng, rng.randrange(20, 200))
        if i % 6 == 0:
            text = rng.choice([lambda: text.replace(" ", " | "), lambda: text.upper() + "!!!", lambda: "buy " * 80, lambda: text.replace(" ", "$$ ")])()
        texts.append(text)
    labels = spark.createDataFrame([(i, int(i % 6 != 0), 0, "x") for i in range(3, 600)] + [(5, None, 1, "x")], "doc_id long, quality int, toxic int, score string")
    got = {r[0]: r[1:] for r in rows(Q.rank_quality(documents(texts), labels))}
    assert len(got) == 600 and all(0 <= score <= 1 and kept == (score >= 0.3) for _, score, kept in got.values())
    held = [i for i in range(3, 600) if got[i][0]]
    assert len(held) > 80 and sum(got[i][2] == (i % 6 != 0) for i in held) >= 0.97 * len(held)
    # Labels of held-out rows change nothing.
    turned = labels.selectExpr("doc_id", "IF(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0, 1 - quality, quality) AS quality")
    assert {r[0]: r[1:] for r in rows(Q.rank_quality(documents(texts), turned))} == got


def test_ranking_without_both_kinds_of_labels(spark, documents):
    for data in ([], [(1, 1), (2, 1)]):
        labels = spark.createDataFrame(data, "doc_id long, quality int")
        assert [round(r[2], 6) for r in rows(Q.rank_quality(documents(["a b", None, "c"]), labels))] == [0.3] * 3
    assert rows(Q.rank_quality(documents([]), labels)) == []


def test_pair_loss_is_at_its_minimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, len(Q.FEATURES)))
    good = features[:, 0] + rng.normal(size=60) > 0
    model = Q.learn_ranking(features, good)

    def loss(weights):
        scores = np.clip((features - model.middle) / model.scale, -4, 4) @ weights
        pairs = [np.log1p(np.exp(b - a)) for a in scores[good] for b in scores[~good]]
        return np.mean(pairs) + Q.RIDGE / 2 * weights @ weights

    best = loss(model.weights)
    assert all(loss(model.weights + 0.05 * rng.normal(size=len(model.weights))) > best for _ in range(30))


def test_ranking_learns_from_every_labelled_row(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(9000, len(Q.FEATURES)))
    good = features[:, 1] + rng.normal(size=9000) > -1
    table = pa.table({"doc_id": np.arange(9000), "quality": good.astype("int32"), "features": pa.array(list(features), pa.list_(pa.float64()))})
    model, whole = Q.learn_ranking_from(spark.createDataFrame(table).repartition(5)), Q.learn_ranking(features, good)
    assert np.allclose(model.middle, features.mean(axis=0), atol=1e-8) and np.allclose(model.scale, features.std(axis=0), atol=1e-8)
    assert np.allclose(model.weights, whole.weights, atol=1e-6) and abs(model.threshold - whole.threshold) < 1e-6
    # The slope of the loss over all pairs, each compared by itself, is flat.
    scaled, raw = model.scaled(features), model.raw(features)
    wrong = 1 / (1 + np.exp(raw[good][:, None] - raw[~good][None, :]))
    slope = (wrong.sum(axis=1) @ scaled[good] - wrong.sum(axis=0) @ scaled[~good]) / wrong.size
    assert np.allclose(slope, Q.RIDGE * model.weights, atol=1e-5)


def test_ranking_uses_labels_beyond_the_first_thousands(spark):
    # Texts and labels made up for the test: only the labels of the rows below tell which of two kinds is poor.
    docs = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'plain words here.', 'BUY | NOW | !!!') AS text").localCheckpoint()
    usable = docs.where(~Q.held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"))
    first = {r.doc_id for r in usable.limit(4000).collect()}
    labels = spark.createDataFrame([(i, int(i in first or i % 2 == 0)) for i in range(6000)], "doc_id long, quality int")
    scores = {r.doc_id % 2: r.score for r in Q.rank_quality(docs, labels).collect()}
    assert scores[0] > scores[1]


def test_features_of_long_and_empty_texts(monkeypatch):
    text = "Some Words, some words! | # 12\n" * 50
    whole = Q.text_features(pa.array([text, None, "", " "]))
    monkeypatch.setattr(Q, "PIECE_BYTES", 100)
    assert np.array_equal(whole, Q.text_features(pa.array([text, None, "", " "]))) and not whole[1:].any()
