"""A join that spreads hot keys over many tasks, and a filter that drops rows without a match early.

A single question can hold a large share of all answers. Joining answers to
questions on that id would send all of its answers to one task. ``salted_join``
calls a key hot when it has more rows than an average shuffle partition, and
spreads its rows over as many salt values as it would fill partitions; only
the small side's rows of those keys are copied, once per salt value. There are
fewer hot keys than shuffle partitions, whatever the data, so their list is
safe to broadcast. Other keys join as usual. The salt is a hash of row columns,
not a random number, so a task recomputed after an executor loss makes the
same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_SPLITS = "_splits"
FILTER_BITS = 1 << 26  # size of the broadcast bitmap of keys: 8 MB, however many there are


def hot_keys(df: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, and how many tasks each fills.

    The default is the mean size of a shuffle partition of ``df``.
    """
    keyed = df.where(F.col(key).isNotNull())
    if rows_per_task is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(1, keyed.count() // partitions)
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_task)
    return counts.select(key, F.ceil(F.col("_rows") / rows_per_task).cast("int").alias(_SPLITS))


def hot_groups(counts: DataFrame, key: str, n: str) -> DataFrame:
    """As ``hot_keys``, from rows already counted: one row per key with its number ``n`` of rows."""
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mean = F.greatest(F.lit(1), counts.select(F.expr(f"sum({n}) div {partitions}")).scalar())
    return counts.where(F.col(n) > mean).select(key, F.ceil(F.col(n) / mean).cast("int").alias(_SPLITS))


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``large.join(small, key, how)`` with each hot key of ``large`` split over several tasks.

    ``spread_by`` names columns of ``large`` that vary within a hot key (for
    example the answer id). ``how`` is one the small side can be copied for:
    inner, left, left_semi or left_anti. ``hot`` saves counting where the hot
    keys are known (see ``hot_groups``).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join cannot copy the small side for a {how!r} join")
    hot = F.broadcast(hot_keys(large, key, rows_per_task) if hot is None else hot)
    splits = F.coalesce(F.col(_SPLITS), F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), splits).cast("int")
    large_salted = large.join(hot, key, "left").withColumn(_SALT, salt).drop(_SPLITS)
    copies = F.explode(F.sequence(F.lit(0), splits - 1))
    small_salted = small.join(hot, key, "left").withColumn(_SALT, copies).drop(_SPLITS)
    return large_salted.join(small_salted, [key, _SALT], how).drop(_SALT)


def possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, dropped before any shuffle.

    A bitmap of hashed keys of fixed size is broadcast. Some other rows pass it,
    so what follows must be right for them too, as an exact join is.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    hashed = keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    bitmap = hashed.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "part")
    return found.where(F.getbit(byte, bit.bitwiseAND(7)) == 1).select(*rows.columns)
