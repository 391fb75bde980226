"""Placing items in shards of equal size, with linked items together where room allows.

Balanced label propagation. Linked items start dealt evenly over the shards. In
each round, every link group names the shard that holds most of it; members
elsewhere move there unless their own shard holds more. The places of those who
leave count as room, so full shards can swap members, and no shard outgrows its
quota. Every move brings a group closer together, so the rounds come to an end.
Items without links then fill each shard exactly to its quota.

Groups are stars around their key, never pairs of items. Ranks within a shard
come from counts over ranges of a hash, so no task sorts a whole shard, and
the driver only ever sees one count per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.joins import hot_groups, salted_join
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import read_table

SHARDS = 24
IDLE = 4  # rounds without a move before the end; ties are drawn anew in each
RANGE_BITS = 12


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_rank(rows: DataFrame, group: str, place: Column, tie: str) -> DataFrame:
    """Add ``rank``: each row's gapless position, from 0, within ``group`` in the order of the hash ``place``."""
    placed = rows.withColumn("_place", place).withColumn("_range", F.shiftright("_place", 64 - RANGE_BITS))
    counts = placed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n")
    offsets = counts.select(group, "_range", earlier.alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy("_place", tie)) - 1
    ranked = placed.join(offsets, [group, "_range"]).withColumn("rank", F.col("_before") + within)
    return ranked.drop("_place", "_range", "_before")


def _per_shard(rows: DataFrame, shards: int) -> list[int]:
    """How many rows each shard has; one number per shard reaches the driver."""
    found = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard + 1)


def admitted(wishes: list[list[int]], room: list[int]) -> list[list[int]]:
    """How many of ``wishes[i][j]`` movers from shard i to j can go at once, if ``room`` is free besides what they leave."""
    flows, shards = [list(row) for row in wishes], range(len(room))
    full = True
    while full:
        full = False
        for j in shards:
            over = sum(flows[i][j] for i in shards) - room[j] - sum(flows[j])
            for i in sorted(shards, key=lambda i: -flows[i][j]):
                if over > 0:
                    cut = min(over, flows[i][j])
                    flows[i][j] -= cut
                    over -= cut
                    full = True
    return flows


def propagate_labels(linked: DataFrame, quotas: list[int], work: str) -> DataFrame:
    """Settle ``linked(item, hub)``: one row per item with its ``shard``, groups together as far as quotas allow."""
    shards = len(quotas)
    dealt = with_rank(linked.withColumn("all", F.lit(0)), "all", F.xxhash64("item"), "item")
    placed = _saved(dealt.select("item", "hub", (F.col("rank") % shards).cast("int").alias("shard")), f"{work}/round-0")
    room = [q - n for q, n in zip(quotas, _per_shard(placed, shards))]
    turn = idle = 0
    while idle < IDLE:
        turn += 1
        votes = placed.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("votes"))
        # A shard filled by one group takes no more of it. Every other round asks only for shards with free places.
        open_to = votes.where(F.col("votes") < _by_shard(quotas, F.col("shard")))
        if turn % 2 == 0:
            open_to = open_to.where(_by_shard(room, F.col("shard")) > 0)
        tie = F.xxhash64(F.lit(turn), "hub", "shard")
        wishes = open_to.groupBy("hub").agg(F.max(F.struct("votes", tie.alias("tie"), "shard")).alias("to"))
        own = votes.join(wishes, "hub").where("shard != to.shard AND votes <= to.votes")
        # A large group has many members in one shard: they are spread over several tasks.
        here = F.concat_ws("/", "shard", "hub").alias("here")
        moving = salted_join(placed.select("item", "shard", here), own.select(here, F.col("to.shard").alias("to")), "here", ["item"], hot=hot_groups(votes.select(here, "votes"), "here", "votes"))
        moving = _saved(moving.select("item", "shard", "to", (F.col("shard") * shards + F.col("to")).alias("way")), f"{work}/moving-{turn}")
        wanted = [[0] * shards for _ in quotas]
        for r in moving.groupBy("shard", "to").agg(F.count(F.lit(1)).alias("n")).collect():
            wanted[r["shard"]][r["to"]] = r["n"]
        if not any(map(any, wanted)) and turn % 2:
            break
        flows = admitted(wanted, room)
        if not any(map(any, flows)):
            idle += 1
            continue
        idle = 0
        ranked = with_rank(moving, "way", F.xxhash64(F.lit(turn), "item"), "item")
        moved = ranked.where(F.col("rank") < _by_shard(sum(flows, []), F.col("way"))).select("item", "to")
        placed = placed.join(moved, "item", "left").select("item", "hub", F.coalesce("to", "shard").alias("shard"))
        placed = _saved(placed, f"{work}/round-{turn}")
        room = [r + sum(flows[s]) - sum(row[s] for row in flows) for s, r in enumerate(room)]
    return placed.select("item", "shard")


def assign_shards(items: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``item, shard, slot`` for ``items(item, hub)``: shard sizes differ by one at most, slots count from 0.

    Items with the same non-null ``hub`` are linked. ``item`` must be unique.
    """
    work = fresh_dir(items.sparkSession, "shards")
    items = _saved(items.select("item", "hub"), f"{work}/items")
    total = items.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = _saved(items.where("hub IS NOT NULL").groupBy("hub").agg(F.count(F.lit(1)).alias("n")), f"{work}/sizes")
    linked = salted_join(items, sizes.where("n > 1").select("hub"), "hub", ["item"], hot=hot_groups(sizes, "hub", "n"))
    linked = _saved(linked.select("item", "hub"), f"{work}/linked")
    settled = propagate_labels(linked, quotas, work)

    # Linked items keep their places up to the quota; everything else fills the gaps in order.
    ranked = _saved(with_rank(settled, "shard", F.xxhash64("item"), "item"), f"{work}/settled")
    fits = F.col("rank") < _by_shard(quotas, F.col("shard"))
    kept = ranked.where(fits)
    used = _per_shard(kept, shards)
    free = items.join(kept.select("item"), "item", "left_anti").select("item", F.lit(0).alias("all"))
    free = with_rank(_saved(free, f"{work}/free"), "all", F.xxhash64("item"), "item")
    ends, end = [], 0
    for q, n in zip(quotas, used):
        end += q - n
        ends.append(end)
    starts = [e - (q - n) for e, q, n in zip(ends, quotas, used)]
    shard = sum((F.col("rank") >= e).cast("int") for e in ends)
    free = free.withColumn("shard", shard)
    slot = F.col("rank") - _by_shard(starts, F.col("shard")) + _by_shard(used, F.col("shard"))
    return kept.select("item", "shard", F.col("rank").alias("slot")).unionByName(free.select("item", "shard", slot.alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and slot for every row of ``docs(doc_id, text)``, equal texts together where they fit.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has none
    and equals the empty one. Row counts of shards differ by one at most, which
    ``law`` names. ``doc_id`` must be unique and not null.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("hub"),
    )
    measured = _saved(measured, fresh_dir(docs.sparkSession, "shard-sizes"))
    placed = assign_shards(measured.select(F.col("doc_id").alias("item"), "hub"), shards)
    return measured.join(placed.withColumnRenamed("item", "doc_id"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
