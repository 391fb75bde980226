"""Near-duplicate documents with SetSketch registers, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles. Its sketch has 128
registers; each is the exponentially spaced level of a truncated minimum over
hashes of the set (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", VLDB 2021). Sketches of parts merge by taking the larger
register, and two sketches agree in a register about as often as their sets
overlap.

1. Documents with equal sets form a class; only its smallest id goes on, so
   thousands of copies cost no more than one.
2. Registers are banded. Documents in a bucket of equal bands may be linked.
3. Most links are found through centres. First each document meets a single
   one, the smallest id it shares any bucket with. Members of buckets that still
   span several components then meet the smallest of their bucket. The likelihood
   of a pair's registers, given both set sizes, estimates the overlap and clears
   hopeless pairs; the others are confirmed on full sets.
4. In buckets that span several components even then, all members of different
   components are compared on full sets. Blocks of members meet block by block,
   and matrix products count what their sets share, so the rows that move grow
   with the number of blocks, not of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.shingles import mix, shingle_set, word_hashes
from forumlens.operators.graph import connected_components
from forumlens.operators.joins import possible_matches
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import read_table

SIMILARITY = 75  # percent of the union that two sets must share
REGISTERS = 128
BAND = 4  # registers to a band: a pair at the limit misses all 32 bands five times in a million
BASE, RATE, LEVELS = 1.001, 20.0, 2**16 - 2
BLOCK = 1 << 19  # shingles to a block of members, each member counting ROW more: 2,048 members at most, give or take
ROW = 256
COLUMNS = 4096  # shingles to a matrix product
ESTIMATE_SLACK = 0.19  # five standard deviations of the estimate at the limit

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_TERMS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) + np.uint64(2**32))

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes; the element-wise maximum of two sketches is that of the union."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), 1024):
        part = hashes[at : at + 1024]
        np.minimum(least, (_FACTORS[:, None] * part[None, :] + _TERMS[:, None]).min(axis=1), out=least)
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-52)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LEVELS + 1).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches (rows), given the set sizes."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        p = [-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j)]
        parts = ((above, p[0]), (below, p[1]), (equal, 1 - p[0] - p[1]))
        return sum(n * np.log(np.maximum(x, 1e-12)) for n, x in parts)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):  # the likelihood has one peak: keep the two thirds around it
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rising = log_likelihood(left) < log_likelihood(right)
        low, high = np.where(rising, left, low), np.where(rising, high, right)
    return (low + high) / 2


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = (shingle_set(words) for words in word_hashes(batch.column(1)))
        rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), registers(s).tobytes()) for s in sets]
        n, digest, sketch = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(sketch, pa.binary())],
            names=["doc_id", "n_shingles", "digest", "registers"],
        )


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose registers make the wanted similarity all but impossible."""
    for batch in batches:
        if batch.num_rows:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b")
            )
            n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            keep = estimate_similarity(a, b, n_a, n_b) >= SIMILARITY / 100 - ESTIMATE_SLACK
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets overlap enough."""
    for batch in batches:
        keep = []
        for words_a, words_b in zip(word_hashes(batch.column("text_a")), word_hashes(batch.column("text_b"))):
            a, b = shingle_set(words_a), shingle_set(words_b)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _saved(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, with its true size known to the planner."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _links(pairs: DataFrame, candidates: DataFrame, work: str) -> DataFrame:
    """The pairs ``a, b`` that are linked, out of candidate pairs."""
    side = {
        s: candidates.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"registers_{s}"))
        for s in "ab"
    }
    text = {s: candidates.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    sketched = pairs.join(side["a"], "a").join(side["b"], "b")
    likely = _saved(sketched.mapInArrow(_likely, "a long, b long"), f"{work}-likely")
    both = likely.join(text["a"], "a").join(text["b"], "b").select("a", "b", "text_a", "text_b")
    return _saved(both.mapInArrow(_confirmed, "a long, b long"), f"{work}-links")


def _pairs_across(members: DataFrame, found: DataFrame, one_each: bool) -> DataFrame:
    """Pairs ``a, b`` of a bucket's members with its centre, the smallest of them.

    Both are of different components, and their set sizes allow a link. With
    ``one_each``, a member only meets the smallest of its centres.
    """
    placed = _placed(members, found)
    centre = F.min(F.struct("doc_id", "n_shingles", "component")).alias("c")
    spans = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), centre).where("low != high")
    across = placed.join(spans.select("band", "c"), "band").where("component != c.component")
    sizes = ("n_shingles", "c.n_shingles")
    across = across.where(100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes))
    if one_each:
        across = across.groupBy("doc_id").agg(F.min("c").alias("c"))
    return across.select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b")).distinct()


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    return members.join(found.withColumnRenamed("node", "doc_id"), "doc_id").select("band", "doc_id", "n_shingles", "component")


def _blocks(members: DataFrame, found: DataFrame) -> DataFrame:
    """``band, i, j, left, doc_id, component``: which blocks of a bucket's members meet.

    In each cell ``i, j`` of a bucket, the members on the left meet the others.
    Those outside the bucket's largest component are once on the left of every
    ``j``, and all members are once on the right of every ``i``.
    """
    placed = _placed(members, found)
    parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("n_shingles") + ROW).alias("size"))
    spans = parts.groupBy("band").agg(
        F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts")
    )
    # A bucket's smallest member has met all others, so two members have nothing left to compare.
    spans = spans.where("parts > 1 AND n > 2").select(
        "band", F.col("main.component").alias("main"), F.ceil((F.col("size") - F.col("main.size")) / BLOCK).alias("n_i"), F.ceil(F.col("size") / BLOCK).alias("n_j")
    )
    place = F.xxhash64("doc_id", "band")
    cells = placed.join(spans, "band").withColumn("own_i", F.pmod(place, "n_i")).withColumn("own_j", F.pmod(place, "n_j"))
    right = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_i") - 1), lambda i: F.struct(i.alias("i"), F.col("own_j").alias("j"), F.lit(False).alias("left")))
    left = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_j") - 1), lambda j: F.struct(F.col("own_i").alias("i"), j.alias("j"), F.lit(True).alias("left")))
    both = F.when(F.col("component") == F.col("main"), right).otherwise(F.concat(right, left))
    return cells.select("band", "doc_id", "component", F.explode(both).alias("cell")).select("band", "cell.*", "doc_id", "component")


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right."""
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for at in range(0, len(common), COLUMNS):
        part = common[at : at + COLUMNS]
        sides = []
        for sets in (left, right):
            owner, hashes = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
            column = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            has = part[column] == hashes
            matrix = np.zeros((len(sets), len(part)), dtype=np.float32)
            matrix[owner[has], column[has]] = 1
            sides.append(matrix)
        shared += sides[0] @ sides[1].T
    return shared.astype(np.int64)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Entries of a true-or-false matrix that connect the same rows and columns as all its true ones, without a circle."""
    new_rows, new_columns, edges = linked.any(axis=1), linked.any(axis=0), []
    for first in np.flatnonzero(new_rows):
        waiting = [first] if new_rows[first] else []
        new_rows[first] = False
        while waiting:
            row = waiting.pop()
            columns = np.flatnonzero(linked[row] & new_columns)
            new_columns[columns] = False
            edges.extend((row, c) for c in columns)
            for c in columns:
                rows = np.flatnonzero(linked[:, c] & new_rows)
                new_rows[rows] = False
                edges.extend((r, c) for r in rows)
                waiting.extend(rows)
    return edges


def _met(cell: pa.Table) -> pa.Table:
    """Links ``a, b`` that connect all members of a cell which are linked across its two sides and components."""
    ids, components, is_left = (cell.column(c).to_numpy() for c in ("doc_id", "component", "left"))
    a, b = [], []
    if is_left.any() and not is_left.all():
        sets = [shingle_set(words) for chunk in cell.column("text").chunks for words in word_hashes(chunk)]
        left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        shared = shared_shingles([sets[k] for k in left], [sets[k] for k in right])
        sizes = np.array([len(s) for s in sets])
        linked = 100 * shared >= SIMILARITY * (sizes[left][:, None] + sizes[right][None, :] - shared)
        linked &= components[left][:, None] != components[right][None, :]
        for i, j in _spanning(linked):
            pair = sorted((int(ids[left[i]]), int(ids[right[j]])))
            a.append(pair[0])
            b.append(pair[1])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_left(members: DataFrame, found: DataFrame, candidates: DataFrame, work: str) -> DataFrame:
    """Links ``a, b`` that connect all components with linked members in a common bucket."""
    cells = _blocks(members, found).join(candidates.select("doc_id", "text"), "doc_id")
    return _saved(cells.groupBy("band", "i", "j").applyInArrow(_met, "a long, b long"), f"{work}-links")


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found(node, component)`` with the components that ``links`` connect made one."""
    joined = links.join(found.toDF("a", "u"), "a").join(found.toDF("b", "v"), "b").select("u", "v")
    merged = connected_components(found.select(F.col("component").alias("node")).distinct(), joined)
    return found.join(merged.toDF("component", "top"), "component").select("node", F.col("top").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links between documents
    that share at least 75 % of the union of their shingles; that document is
    the one kept. A text without words, or null, has no shingles and is linked
    with nothing. Rows that repeat a ``doc_id`` count as copies of one document
    if their texts agree. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = _saved(docs.mapInArrow(_sketch, SKETCH_SCHEMA), f"{work}/sketches")

    # One representative for each distinct set.
    filled = sketches.where("n_shingles > 0")
    least = filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("r"))
    classes = _saved(least.select("digest", "r.*"), f"{work}/classes")
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 2 * BAND * k + 1, 2 * BAND)) for k in range(REGISTERS // BAND)])
    buckets = classes.select("doc_id", "n_shingles", F.explode(bands).alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = _saved(buckets.join(shared, "band"), f"{work}/members")

    # What the comparisons need of every document that shares a bucket.
    wanted = members.select("doc_id").distinct()
    sketched = possible_matches(classes.select("doc_id", "n_shingles", "registers"), wanted, "doc_id")
    candidates = possible_matches(docs, wanted, "doc_id").join(sketched, "doc_id").join(wanted, "doc_id", "left_semi")
    candidates = _saved(candidates, f"{work}/candidates")

    found = wanted.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    for turn in range(3):
        if turn < 2:
            links = _links(_pairs_across(members, found, turn == 0), candidates, f"{work}/turn-{turn}")
        else:
            links = _links_left(members, found, candidates, f"{work}/turn-{turn}")
        if not links.isEmpty():
            found = _saved(_merged(found, links), f"{work}/components-{turn}")

    of_class = classes.select("digest", F.col("doc_id").alias("node")).join(found, "node", "left")
    of_class = of_class.select("digest", F.coalesce("component", "node").alias("component"))
    labelled = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return labelled.join(of_class, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; columns stay as they are."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near-duplicates and whether it is the one kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
