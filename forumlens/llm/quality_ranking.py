"""Document quality learnt by comparing documents in pairs.

Every document labelled good should score above every one labelled poor. A
Bradley-Terry model says how likely that is: the logistic function of the
difference of two scores, each a weighted sum of features of a whole text. The
weights minimise the logistic loss over all such pairs. The score below which
the labelled share of poor documents lies then becomes the threshold.

The pairs are never listed. Each step of the fit adds documents of nearly equal
score up into groups, and compares the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.shingles import word_hashes
from forumlens.plans.storage import stored
from forumlens.sources.tables import read_table

KEEP_FROM = 0.3  # the score that the threshold is moved to
STEPS = 30
RIDGE = 1e-3
SCORE_GROUPS = 2000  # equal parts of the range of possible scores; documents in one part are compared as a group
DECIMALS = 9  # of all that is learnt: the order in which Spark adds numbers up changes only later ones
PIECE_BYTES = 1 << 20

# Kinds of bytes, each a feature: its share of all bytes.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\r",
    "lines": b"\n",
    "sentence ends": b".?",
    "commas": b",;:",
    "shouts": b"!",
    "bars": b"|<>",
    "symbols": b"#$%&*@^~=+_{}[]\\/",
    "quotes": b"\"'()-`",
}
_KIND_OF_BYTE = np.zeros((256, len(KINDS)))
for _i, _members in enumerate(KINDS.values()):
    _KIND_OF_BYTE[list(_members), _i] = 1
FEATURES = (*KINDS, "words repeated at once", "distinct words", "word length", "length")


def _byte_counts(text: memoryview) -> np.ndarray:
    counts = np.zeros(256, dtype=np.int64)
    for at in range(0, len(text), PIECE_BYTES):
        counts += np.bincount(np.frombuffer(text[at : at + PIECE_BYTES], dtype=np.uint8), minlength=256)
    return counts


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null counts as empty, and an empty text has zeros."""
    rows = np.zeros((len(texts), len(FEATURES)))
    for row, text, words in zip(rows, texts.cast(pa.large_binary()), word_hashes(texts)):
        if not len(words):
            continue
        counts = _byte_counts(memoryview(text.as_buffer()))
        n = counts.sum()
        # Square roots tell one stray sign in a thousand from none.
        row[: len(KINDS)] = np.sqrt(counts @ _KIND_OF_BYTE / n)
        row[len(KINDS) :] = (
            np.sqrt(np.count_nonzero(words[1:] == words[:-1]) / len(words)),
            len(np.unique(words)) / len(words),
            np.log(n / len(words)),
            np.log(len(words)),
        )
    return rows


@dataclass
class Ranking:
    """A score for each row of features, from 0 to 1; the threshold lies at ``KEEP_FROM``."""

    weights: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    threshold: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        # A feature far outside what was learnt counts as four deviations.
        return np.clip((rows - self.middle) / self.scale, -4, 4)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return (self.scaled(rows) * self.weights).sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        odds = self.raw(rows) - self.threshold + np.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def new_ranking(middle: np.ndarray, deviation: np.ndarray) -> Ranking:
    """A model that scores all texts alike."""
    return Ranking(np.zeros(len(middle)), np.round(middle, DECIMALS), np.maximum(np.round(deviation, DECIMALS), 1e-6), 0.0)


def score_groups(model: Ranking, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers, even for poor rows and odd for good ones, and each group's sums.

    The sums are those of all products of two entries of ``(1, *scaled features)``,
    so they hold the number of rows, the features' totals and their squares.
    """
    scaled = model.scaled(rows)
    width = max(8 * np.abs(model.weights).sum() / SCORE_GROUPS, 1e-9)
    group = 2 * np.floor(model.raw(rows) / width).astype(np.int64) + good
    order = np.argsort(group, kind="stable")
    groups, starts = np.unique(group[order], return_index=True)
    entries = np.column_stack([np.ones(len(rows)), scaled])[order]
    return groups, np.array([part.T @ part for part in np.split(entries, starts[1:])])


def _merged(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sums of each group over all parts."""
    groups, sums = np.zeros(0, dtype=np.int64), np.zeros((0, len(FEATURES) + 1, len(FEATURES) + 1))
    for part in parts:
        both, more = np.concatenate([groups, part[0]]), np.concatenate([sums, part[1]])
        order = np.argsort(both, kind="stable")
        groups, starts = np.unique(both[order], return_index=True)
        sums = np.add.reduceat(more[order], starts) if len(starts) else more
    return groups, sums


def fit_weights(model: Ranking, grouped: Callable[[Ranking], tuple[np.ndarray, np.ndarray]]) -> None:
    """Minimise the loss over all pairs of a good and a poor row by Newton's method.

    ``grouped`` gives the ``score_groups`` of all rows. A row's chances are those
    at its group's mean score, plus their slope there times the row's distance
    from it. Without both kinds of rows nothing can be compared, and the
    weights stay as they are.
    """
    for _ in range(STEPS):
        groups, sums = grouped(model)
        good = groups % 2 == 1
        if good.all() or not good.any():
            return
        n, total = sums[:, 0, 0], sums[:, 0, 1:]
        mean = total / n[:, None]
        between = total[:, :, None] * mean[:, None, :]
        raw = mean @ model.weights
        wrong = 1 / (1 + np.exp(np.clip(raw[good][:, None] - raw[~good][None, :], -30, 30)))  # chance that the poor document of a pair wins
        bend = wrong * (1 - wrong)
        pairs = n[good].sum() * n[~good].sum()
        steep = np.zeros(len(n))
        steep[good], steep[~good] = bend @ n[~good], n[good] @ bend
        within = np.tensordot(steep, sums[:, 1:, 1:] - between, 1)
        cross = total[good].T @ bend @ total[~good]
        curve = within + np.tensordot(steep, between, 1) - cross - cross.T
        pull = (wrong @ n[~good]) @ total[good] - (n[good] @ wrong) @ total[~good] - within @ model.weights
        slope = RIDGE * model.weights - pull / pairs
        step = np.linalg.solve(curve / pairs + RIDGE * np.eye(len(slope)), slope)
        model.weights = np.round(model.weights - step, DECIMALS)
        if np.abs(step).max() < 1e-6:
            return


def learn_ranking(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """The model for labelled features held in memory."""
    model = new_ranking(rows.mean(axis=0), rows.std(axis=0))
    fit_weights(model, lambda m: score_groups(m, rows, good))
    model.threshold = float(np.quantile(model.raw(rows), 1 - good.mean()))
    return model


def _rows(lists: pa.Array | pa.ChunkedArray, width: int = len(FEATURES)) -> np.ndarray:
    flat = lists.combine_chunks().flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), pa.float64()))


def learn_ranking_from(learnt: DataFrame) -> Ranking:
    """The model for all rows of ``learnt(doc_id, quality, features)``; the driver sees sums only."""
    each = [F.col("features")[i] for i in range(len(FEATURES))]
    n, n_good, middle, deviation = learnt.agg(
        F.count(F.lit(1)), F.count_if(F.col("quality") == 1), F.array(*[F.avg(f) for f in each]), F.array(*[F.stddev_pop(f) for f in each])
    ).first()
    if n_good in (0, n):
        return new_ranking(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    model = new_ranking(np.array(middle), np.array(deviation))

    side = len(FEATURES) + 1

    def packed(groups: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(groups), _lists(sums.reshape(-1, side * side))], names=["group", "sums"])

    def unpacked(part: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return part["group"].to_numpy(), _rows(part["sums"], side * side).reshape(-1, side, side)

    def grouped(model: Ranking) -> tuple[np.ndarray, np.ndarray]:
        def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield packed(*_merged(score_groups(model, _rows(b.column("features")), b.column("quality").to_numpy() == 1) for b in batches))

        def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield packed(*_merged(unpacked(b) for b in batches))

        schema = "group long, sums array<double>"
        return unpacked(learnt.mapInArrow(sum_rows, schema).repartition("group").mapInArrow(sum_parts, schema).toArrow().combine_chunks())

    fit_weights(model, grouped)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.raw(_rows(batch.column("features"))))], names=["doc_id", "raw"])

    place = (1 - n_good / n) * (n - 1)
    in_order = learnt.mapInArrow(raw, "doc_id long, raw double").orderBy("raw", "doc_id").rdd.map(lambda r: r.raw).zipWithIndex()
    beside = sorted(in_order.filter(lambda r: place - 1 < r[1] < place + 1).map(lambda r: r[::-1]).collect())
    model.threshold = round(float(np.interp(place, *zip(*beside))), DECIMALS)
    return model


def held_out(doc_id: F.Column) -> F.Column:
    """One document in five is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = _lists(text_features(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), features], names=["doc_id", "features"])


def rank_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    Learns from every row of ``labels(doc_id, quality)`` that is not held out.
    A null or empty text gets the score of an empty one; without labels of both
    kinds every text scores ``KEEP_FROM``. ``predicted`` is 1 from that score on.
    """
    features = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_with_features, "doc_id long, features array<double>"))
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    model = docs.sparkSession.sparkContext.broadcast(learn_ranking_from(stored(features.join(usable, "doc_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.score(_rows(batch.column("features"))), pa.float64())], names=["doc_id", "score"])

    scored = features.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def quality_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return rank_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
