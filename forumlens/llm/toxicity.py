"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is a bag of byte n-grams that do not reach across words, so an unseen
misspelling still shares most of its n-grams with the word it hides. The
embeddings of all n-grams are averaged and go through a linear softmax over
two classes; embeddings and softmax are trained jointly in numpy.

The driver only sees hashed bags of at most ``TRAINING_ROWS`` labelled
documents, each of at most ``TRAINING_BUCKETS`` numbers. Every document is then scored, whole, where its data lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.shingles import mix
from forumlens.sources.tables import read_table

TRAINING_ROWS = 4000
TRAINING_BUCKETS = 8192  # a longer bag is learnt from as a sample of so many buckets, which bounds the driver's memory
BUCKETS = 1 << 17
SIZES = (3, 4, 5, 6)
DIMENSIONS = 8
STEPS = 160
DECAY = 1e-4  # pulls embeddings to zero; without it, single n-grams learn single documents
PIECE_BYTES = 1 << 20

_PLACES = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of a lower-cased text's n-grams, piece by piece; white space only stands at their ends."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    for at in range(0, len(data), PIECE_BYTES):
        part = data[at : at + PIECE_BYTES + SIZES[-1]]
        space = _SPACE[part]
        values = np.where(space, np.uint8(32), part).astype(np.uint64)
        for n in SIZES:
            m = min(len(part) - n + 1, PIECE_BYTES)
            if m > 0:
                inside = ~space[1 : m + 1]
                for k in range(2, n - 1):
                    inside &= ~space[k : k + m]
                at_n = np.flatnonzero(inside)
                total = np.full(len(at_n), n, dtype=np.uint64)
                for k in range(n):
                    total += values[at_n + k] * _PLACES[k]
                yield (mix(total) >> np.uint64(47)).astype(np.int64)


def _lowered(texts: pa.Array) -> list[bytes]:
    return [t.encode() for t in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct buckets and their shares of the bag: at most ``TRAINING_BUCKETS`` of them."""
    for batch in batches:
        for i, text in enumerate(_lowered(batch.column("text"))):
            counts = sum((np.bincount(b, minlength=BUCKETS) for b in ngram_buckets(text)), np.zeros(BUCKETS, dtype=np.int64))
            used = np.flatnonzero(counts)
            if len(used) > TRAINING_BUCKETS:  # a draw that depends on the text alone
                used = np.sort(used[np.argsort(mix(used.astype(np.uint64) + (np.uint64(counts.sum()) << np.uint64(20))))[:TRAINING_BUCKETS]])
            shares = (counts[used] / max(1, counts[used].sum())).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(i, 1), pa.array([used.astype(np.int32).tobytes()]), pa.array([shares.tobytes()])],
                names=["toxic", "buckets", "shares"],
            )


def _by_bucket(buckets: np.ndarray, weights) -> np.ndarray:
    """Sum ``weights(slice)`` by bucket, a slice at a time to keep temporary arrays small."""
    total = np.zeros(BUCKETS)
    for at in range(0, len(buckets), PIECE_BYTES):
        part = slice(at, at + PIECE_BYTES)
        total += np.bincount(buckets[part], weights(part), minlength=BUCKETS)
    return total


def train(labels: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], seed: int = 5) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; returns the weight that each bucket adds to the log-odds, and their offset."""
    rng = np.random.default_rng(seed)
    sizes = np.array([len(b) for b, _ in bags])
    labels, bags = labels[sizes > 0], [bag for bag in bags if len(bag[0])]
    offset = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if not bags or labels.min() == labels.max():
        return np.zeros(BUCKETS, dtype=np.float32), float(offset)
    rows = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b) for b, _ in bags])
    starts = np.concatenate([[0], np.cumsum([len(b) for b, _ in bags])[:-1]])
    buckets, shares = np.concatenate([b for b, _ in bags]), np.concatenate([s for _, s in bags])
    # Frequent n-grams have large shares; scaling by the root of their mean share lets rarer ones learn as fast.
    mean = _by_bucket(buckets, lambda part: shares[part]) / len(bags)
    scale = (1 / np.sqrt(np.maximum(mean, 1e-4))).astype(np.float32)
    shares = shares * scale[buckets]

    embedding = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0.0, offset], dtype=np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (embedding, softmax, bias)]
    for step in range(1, STEPS + 1):
        toward = softmax[:, 1] - softmax[:, 0]
        odds = np.add.reduceat(shares * (embedding @ toward)[buckets], starts) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        pull = _by_bucket(buckets, lambda part: shares[part] * error[rows[part]]).astype(np.float32)
        down = embedding.T @ pull
        gradients = (
            np.outer(pull, toward) + DECAY * embedding,
            np.stack([-down, down], axis=1),
            np.array([-error.sum(), error.sum()], dtype=np.float32),
        )
        for p, g, m in zip((embedding, softmax, bias), gradients, moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p -= 0.02 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    toward = softmax[:, 1] - softmax[:, 0]
    return ((embedding @ toward) * scale).astype(np.float32), float(bias[1] - bias[0])


def held_out(doc_id) -> F.Column:
    """One document in five is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    Learns from at most ``training_rows`` rows of ``labels(doc_id, toxic)``,
    those of the smallest hashed ids, none of them held out. Null or empty
    texts get the score of an empty bag; without usable labels, or with one
    class only, all texts get the same score.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    table = labelled.mapInArrow(_bags, "toxic int, buckets binary, shares binary").toArrow()
    bags = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for b, s in zip(table["buckets"].to_pylist(), table["shares"].to_pylist())]
    order = sorted(range(len(bags)), key=lambda i: (len(bags[i][0]), table["buckets"][i].as_py()))  # whatever order the tasks end in
    toxic, bags = np.array(table["toxic"].to_pylist(), dtype=float)[order], [bags[i] for i in order]
    del table
    model = spark.sparkContext.broadcast(train(toxic, bags))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = model.value
        for batch in batches:
            scores = []
            for text in _lowered(batch.column("text")):
                found = [(weights[b].sum(dtype=np.float64), len(b)) for b in ngram_buckets(text)]
                total, n = map(sum, zip(*found)) if found else (0.0, 0)
                scores.append(1 / (1 + np.exp(-np.clip(total / max(1, n) + offset, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
