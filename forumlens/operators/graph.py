"""Connected components and communities with DataFrames, and groups of tags built on them.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) needs O(log^2 n) rounds. Each round is a few
aggregations and joins on node ids: no node's neighbour list is ever
collected, so a hub linked to every other node is just a hot aggregation key
that partial aggregation absorbs. Every round's edges are checkpointed in the
shared folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.posts import question_tag_sets
from forumlens.operators.tags import tag_pairs
from forumlens.plans.storage import cut_lineage, stored

# A safety stop far above the O(log^2 n) rounds the algorithm needs.
MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: each node's component, named by its smallest node.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v``.
    Converged edges form one star per component whose centre is the
    component's minimum; the loop stops when every leaf has a single centre
    and no centre is also a leaf.
    """
    current = cut_lineage(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    for _ in range(MAX_ROUNDS):
        current = cut_lineage(_small_star(_large_star(current)))
        leaves = current.select(F.col("u").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
        centres = current.select(F.col("v").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
        roles = leaves.unionByName(centres).groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
        if roles.where("leaf > 1 OR (leaf = 1 AND centre = 1)").isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def tag_clusters(posts: DataFrame) -> DataFrame:
    """``tag, cluster, cluster_size``: tags linked by co-occurring on a question.

    A question's tags are all linked, and for connectivity a star suffices:
    each tag is joined to the question's smallest tag, k - 1 edges instead of
    k(k - 1)/2 pairs. ``cluster`` is the cluster's smallest tag.
    """
    sets = question_tag_sets(posts)
    nodes = sets.select(F.col("tag").alias("node")).distinct()
    per_question = sets.groupBy("question_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    edges = per_question.where(F.size("tags") > 1).select(
        F.col("tags")[0].alias("u"), F.explode(F.slice("tags", 2, F.size("tags") - 1)).alias("v")
    )
    labelled = connected_components(nodes, edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias("tag"), F.col("component").alias("cluster"), "cluster_size"
    )


# Every tag reachable from each tag through shared questions, by recursion;
# a cluster is named by its smallest reachable tag.
TAG_CLUSTERS_SQL = """
WITH RECURSIVE s AS (
  SELECT DISTINCT post_id AS question_id, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag
  FROM posts WHERE post_type_id = 1 AND post_id IS NOT NULL AND tags IS NOT NULL
), e AS (
  SELECT DISTINCT a.tag AS x, b.tag AS y FROM s a JOIN s b ON a.question_id = b.question_id
), r(tag, reach) AS (
  SELECT DISTINCT tag, tag FROM s
  UNION
  SELECT r.tag, e.y FROM r JOIN e ON r.reach = e.x
), c AS (
  SELECT tag, min(reach) AS cluster FROM r GROUP BY tag
)
SELECT tag, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM c
"""


# Rounds without a better division that end a level of the community search.
IDLE_ROUNDS = 3


def _settle(links: DataFrame, total: float) -> DataFrame:
    """Move vertices to the community they gain most from, until no round helps: ``a, community``.

    ``links`` has ``a, b, weight`` in both directions, and ``total`` is the sum
    of all weights. Half of the vertices, drawn anew each round, may move at
    once, so that neighbours don't swap places for ever.
    """
    state = links.groupBy("a").agg(F.sum("weight").alias("strength")).withColumn("community", F.col("a"))
    state, best, best_quality, idle, turn = stored(state), None, float("-inf"), 0, 0
    loops = links.where("a = b").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    links = links.where("a != b")
    while idle < IDLE_ROUNDS:
        turn += 1
        sizes = state.groupBy("community").agg(F.sum("strength").alias("size"))
        toward = links.join(state.select(F.col("a").alias("b"), "community"), "b").select("a", "community", "weight")
        toward = toward.unionByName(state.select("a", "community", F.lit(0.0).alias("weight")))
        at_home = F.col("community") == F.col("home")
        others = F.col("size") - F.when(at_home, F.col("strength")).otherwise(0)
        options = (
            toward.groupBy("a", "community")
            .agg(F.sum("weight").alias("weight"))
            .join(state.withColumnRenamed("community", "home"), "a")
            .join(sizes, "community")
            .withColumn("gain", F.round(F.col("weight") - F.col("strength") * others / total, 9))
        )
        judged = options.groupBy("a", "home", "strength").agg(
            F.max(F.struct("gain", "community")).alias("to"),
            F.max(F.when(at_home, F.col("gain"))).alias("stay"),
            F.max(F.when(at_home, F.col("weight") / total - F.col("strength") * F.col("size") / total**2)).alias("quality"),
        )
        moves = (F.col("to.gain") > F.col("stay")) & (F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0)
        judged = stored(judged.select("a", "home", "strength", "quality", F.when(moves, F.col("to.community")).otherwise(F.col("home")).alias("community")))
        quality = judged.agg(F.sum("quality")).first()[0] + loops / total  # of the division before these moves
        if quality > best_quality + 1e-6:
            best, best_quality, idle = judged.select("a", F.col("home").alias("community")), quality, 0
        else:
            idle += 1
        state = judged.select("a", "strength", "community")
    return best


def communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, community``: a division of weighted links with high modularity.

    ``nodes`` has one column ``node``, ``links`` has ``u, v, weight``, each pair
    once. Modularity compares the weight inside communities with what chance
    would put there, so a few stray links don't merge two groups. As in the
    Louvain method (Blondel et al., 2008), vertices first settle on their own;
    then each community becomes one vertex and the search starts again, until
    nothing merges. A node without links stays alone.
    """
    graph = links.select(F.col("u").alias("a"), F.col("v").alias("b"), F.col("weight").cast("double").alias("weight")).where("a != b")
    graph = stored(graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    total = graph.agg(F.sum("weight")).first()[0]
    placed = nodes.select("node", F.col("node").alias("community"))
    while total:
        settled = _settle(graph, total)
        placed = placed.join(settled.select(F.col("a").alias("community"), F.col("community").alias("wider")), "community", "left")
        placed = stored(placed.select("node", F.coalesce("wider", "community").alias("community")))
        vertices, groups = settled.agg(F.count(F.lit(1)), F.countDistinct("community")).first()
        if groups == vertices:
            break
        ends = [settled.select(F.col("a").alias(end), F.col("community").alias(f"of_{end}")) for end in ("a", "b")]
        joined = graph.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        graph = stored(joined.agg(F.sum("weight").alias("weight")))
    return placed


def tag_communities(posts: DataFrame) -> DataFrame:
    """``tag, community, community_size``: tags divided into topics by how many questions they share.

    Every tag of a question is in one community, named by its smallest tag.
    """
    tags = question_tag_sets(posts).select(F.col("tag").alias("node")).distinct()
    pairs = tag_pairs(posts).select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v"), F.col("n_questions").alias("weight"))
    placed = communities(tags, pairs)
    names = placed.groupBy("community").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("community_size"))
    return placed.join(names, "community").select(F.col("node").alias("tag"), F.col("name").alias("community"), "community_size")
