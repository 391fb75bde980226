"""Mixing sources to target weights by budgeting down a domain-language-source tree.

Each node's token budget is split among its children by weight. No child can
take more than its texts give in ``max_epochs`` passes; what it cannot take
goes to its siblings, and since every budget is capped by what the whole
subtree can give, a shortage leaves a family only when all of it is short.

A leaf spends its budget on seeded epochs: every epoch orders the leaf's
documents by a new seeded hash, and the budget takes whole epochs and then the
longest prefix of the next one that fits. The cut inside a leaf is found from
token sums over ranges of the hash, so no task ever sorts a whole leaf.

Everything here is built-in DataFrame operations. Null and missing levels
count as the empty name; a text's tokens are estimated from its bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
SEED = 20
BYTES_PER_TOKEN = 4
RANGE_BITS = 12  # a leaf's hashes fall into 4,096 ranges; only the range of the cut is looked at row by row

# The mix of the site's corpus: parts among siblings, by path; a path not named has one part.
CRAWL_SOURCE = "src0"
WEIGHTS = {
    ("crawl",): 1,
    ("curated",): 3,
    ("crawl", "en"): 3,
    ("curated", "en"): 3,
}


def domain_of(source: Column) -> Column:
    """The broad domain of a source: the web crawl, or one of the curated sites."""
    return F.when(source == CRAWL_SOURCE, "crawl").otherwise("curated")


def estimated_tokens(text: Column) -> Column:
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN).cast("long")


def _weight(path: Sequence[str], weights: Mapping[tuple, int]) -> Column:
    """The weight of the node at ``path`` (column names), one where none is given."""
    given = [(names, w) for names, w in weights.items() if len(names) == len(path)]
    found = F.lit(None).cast("long")
    for names, w in given:
        same = F.lit(True)
        for column, name in zip(path, names):
            same = same & (F.col(column) == name)
        found = F.when(same, F.lit(w).cast("long")).otherwise(found)
    return F.coalesce(found, F.lit(1).cast("long"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[tuple, int], budget: int | None, max_epochs: int, levels: Sequence[str] = LEVELS) -> DataFrame:
    """``leaves(*levels, tokens)`` with the ``quota`` of tokens each leaf may spend.

    Siblings are filled in the order in which they run short: with capacity
    ``c`` and weight ``w``, those of small ``c / w`` are used up, and the others
    share the rest by weight.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive; leave a source out of the table instead")
    given = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumns({"capacity": F.col("tokens") * max_epochs, "weight": _weight(path, weights)})
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        if parent:
            nodes = nodes.join(given, parent)
        else:
            wanted = F.sum("tokens").over(family) if budget is None else F.lit(budget).cast("long")
            nodes = nodes.withColumn("given", F.least(wanted, F.sum("capacity").over(family)))
        filling = family.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        before = filling.rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.withColumns(
            {
                "taken": F.coalesce(F.sum("capacity").over(before), F.lit(0)),
                "open": F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
            }
        )
        short = F.col("capacity").cast("double") * F.col("open") <= (F.col("given") - F.col("taken")).cast("double") * F.col("weight")
        nodes = nodes.withColumn("short", short)
        spent = F.sum(F.when(F.col("short"), F.col("capacity")).otherwise(0)).over(family)
        sharing = F.sum(F.when(~F.col("short"), F.col("weight")).otherwise(0)).over(family)
        share = F.floor((F.col("given") - spent).cast("double") * F.col("weight") / F.greatest(sharing, F.lit(1)))
        quota = F.when(F.col("short"), F.col("capacity")).otherwise(F.least(share, "capacity")).cast("long")
        given = nodes.select(*path, quota.alias("given"))
    return leaves.join(given.withColumnRenamed("given", "quota"), list(levels))


def _order(seed: int, epoch: Column, doc_id: Column) -> Column:
    """A document's place in an epoch of its leaf."""
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def mixing_plan(
    measured: DataFrame, weights: Mapping[tuple, int], budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """For every leaf: ``tokens``, ``quota``, whole ``epochs`` and the last hash ``cut`` of the next one.

    ``measured`` has the columns of ``LEVELS``, ``doc_id`` and ``tokens``.
    Rows that repeat a ``doc_id`` share its place and are taken or left together.
    """
    spark, levels = measured.sparkSession, list(LEVELS)
    work = fresh_dir(spark, "mixing-plan")
    leaves = measured.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    leaves.write.parquet(f"{work}/leaves")
    leaves = spark.read.schema(leaves.schema).parquet(f"{work}/leaves")
    plan = leaf_budgets(leaves, weights, budget, max_epochs)
    plan = plan.withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.greatest("tokens", F.lit(1)))).otherwise(1).cast("long"))
    plan = plan.withColumn("rest", F.col("quota") - F.col("epochs") * F.col("tokens"))
    plan.write.parquet(f"{work}/quotas")
    plan = spark.read.schema(plan.schema).parquet(f"{work}/quotas")

    placed = measured.join(plan.select(*levels, "epochs", "rest"), levels).where("rest > 0")
    placed = placed.withColumn("place", _order(seed, F.col("epochs"), F.col("doc_id")))
    placed = placed.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    ranges = placed.groupBy(*levels, "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*levels).orderBy("range"))
    edge = ranges.withColumn("upto", upto).where("upto > rest AND upto - n <= rest")
    edge = edge.select(*levels, "range", (F.col("rest") - F.col("upto") + F.col("n")).alias("left"))
    places = placed.select(*levels, "range", "place", "tokens").join(edge, [*levels, "range"])
    places = places.groupBy(*levels, "range", "left", "place").agg(F.sum("tokens").alias("n"))
    running = F.sum("n").over(Window.partitionBy(*levels).orderBy("place"))
    fits = F.max(F.when(F.col("upto") <= F.col("left"), F.col("place")))
    # When not even the first document of the range fits, the cut lies just below the range.
    below = F.shiftleft(F.col("range"), 64 - RANGE_BITS)
    cuts = places.withColumn("upto", running).groupBy(*levels, "range").agg(fits.alias("last"))
    cuts = cuts.select(*levels, F.coalesce("last", below).alias("cut"), F.col("last").isNotNull().alias("closed"))
    plan = plan.join(cuts, levels, "left")
    plan.write.parquet(f"{work}/plan")
    return spark.read.schema(plan.schema).parquet(f"{work}/plan")


def _copies(seed: int) -> Column:
    """How often a document is taken, given its leaf's plan."""
    place = _order(seed, F.col("epochs"), F.col("doc_id"))
    taken = (place < F.col("cut")) | (F.col("closed") & (place == F.col("cut")))
    return F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("long")


def _measured(docs: DataFrame) -> DataFrame:
    """The leaf, id and tokens of every document."""
    name = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source")}
    return docs.select(
        domain_of(name["source"]).alias("domain"), name["lang"].alias("lang"), name["source"].alias("source"), "doc_id", estimated_tokens(F.col("text")).alias("tokens")
    )


def mix_sources(docs: DataFrame, weights: Mapping[tuple, int] = WEIGHTS, budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``doc_id, domain, lang, source, tokens, copies``: how often the mix takes each document.

    One row per row of ``docs(doc_id, text, lang, source)``; ``copies`` is 0 for
    a document left out. ``budget`` is in tokens; by default the mix is as large
    as the corpus. An empty table gives no rows.
    """
    work = fresh_dir(docs.sparkSession, "mixing")
    measured = _measured(docs)
    measured.write.parquet(work)
    measured = docs.sparkSession.read.schema(measured.schema).parquet(work)
    plan = mixing_plan(measured, weights, budget, max_epochs, seed).drop("tokens")
    return measured.join(plan, list(LEVELS)).select("doc_id", *LEVELS, "tokens", _copies(seed).alias("copies"))


def mixed_documents(docs: DataFrame, weights: Mapping[tuple, int] = WEIGHTS, budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as its leaf's epochs take it, with the columns of ``docs``."""
    plan = mixing_plan(_measured(docs), weights, budget, max_epochs, seed).drop("tokens")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    rows = rows.withColumn("domain", domain_of(F.col("source"))).join(plan, list(LEVELS))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), _copies(seed).cast("int"))).alias("copy")).select("doc.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix to the site's target weights takes each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
