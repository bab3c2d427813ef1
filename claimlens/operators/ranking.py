"""Skew-safe ranking and sampling within groups.

A window partitioned by a group key sends the whole group to one task. When
one retailer or one reason code holds a third of all claims, that task does a
third of the work alone. The two operators here avoid that:

* ``rank_within`` numbers rows inside their group with a global range-
  partitioned sort (Spark splits even one hot group over many tasks by the
  order columns), then adds per-partition offsets taken from a small table
  of (partition, group) counts. The sorted rows are checkpointed once with
  their positions, so the counts and the rows come from the same physical
  partitioning (a recomputed sort could sample other range bounds or be
  coalesced differently).
* ``sample_within`` draws k rows per group with a salted two-stage top-k:
  every (group, salt) task keeps at most k candidates, and the second stage
  sees at most ``salt_buckets * k`` rows per group. Spark plans each
  ``row_number() <= k`` filter with a partial group limit before its
  shuffle, so every map task also sends at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import require_checkpoint_dir

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def _in_order(df: DataFrame, group_cols: list[str], order_cols: list[Column]) -> DataFrame:
    """``df`` sorted over all tasks, with each row's range partition (``_part``) and place in it (``_pos``)."""
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_cols)
    ordered = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    require_checkpoint_dir(df.sparkSession)
    return ordered.checkpoint(eager=True)


def previous_within(df: DataFrame, group_cols: list[str], order_cols: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row before in the same group; NULL for the first.

    A group of any size is sorted over many tasks. Each task looks back within
    its own range of rows; the last row of a range is carried over to the
    group's next range. ``order_cols`` must make the order total.
    """
    ordered = _in_order(df, group_cols, order_cols)
    within = Window.partitionBy("_part", *group_cols).orderBy("_pos")
    ends = ordered.groupBy("_part", *group_cols).agg(F.min("_pos").alias("_first"), F.max_by(F.struct(value), "_pos").alias("_last"))
    carried = F.lag(F.col("_last")[value]).over(Window.partitionBy(*group_cols).orderBy("_part"))
    ends = ends.select(F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)], "_first",
                       carried.alias("_carried"))
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(group_cols)]
    rows = ordered.withColumn("_before", F.lag(value).over(within)).join(ends, cond, "inner")
    before = F.when(F.col("_pos") == F.col("_first"), F.col("_carried")).otherwise(F.col("_before"))
    return rows.select(*df.columns, before.alias(name))


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based row number of each row inside its group, in
    ``order_cols`` order. ``order_cols`` must make the order total (end with a
    unique key) so the numbering is the same on every run and after a task is
    retried.
    """
    ordered = _in_order(df, group_cols, order_cols)
    counts = ordered.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                       F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_o_part"),
                            *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)], "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(group_cols)]
    j = ordered.join(offsets, cond, "inner")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return j.select(*df.columns, rank.alias(name))


def sample_within(df: DataFrame, group_cols: list[str], id_col: str, k: int, seed: int,
                  salt_buckets: int = 64) -> DataFrame:
    """Keep ``min(k, group size)`` rows per group, every row of a group equally
    likely, chosen by a seeded hash of ``id_col`` (same seed, same sample).
    """
    u = F.xxhash64(F.lit(seed), F.col(id_col))
    salt = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(salt_buckets))
    keyed = df.withColumn("_u", u).withColumn("_salt", salt)
    order = [F.col("_u").asc(), F.col(id_col).asc()]
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    stage1 = keyed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    stage2 = stage1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return stage2.drop("_u", "_salt", "_r")


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str, how: str = "left", hot: int = 256,
                replicas: int = 64) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``keys``; the most frequent keys are spread over tasks.

    The ``hot`` most frequent keys of ``rows`` are measured first. Each of their rows in
    ``table`` is repeated ``replicas`` times, and a row of ``rows`` asks the copy that
    ``spread_by`` picks. All other keys are joined as they are.
    """
    measured = rows.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(hot).select(*keys, F.lit(True).alias("_hot"))
    measured = F.broadcast(measured)  # at most ``hot`` rows
    copy = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(replicas)).cast("int")).otherwise(0)
    copies = F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(replicas - 1))).otherwise(F.array(F.lit(0))))
    asking = rows.join(measured, keys, "left").withColumn("_copy", copy).drop("_hot")
    asked = table.join(measured, keys, "left").withColumn("_copy", copies).drop("_hot")
    return asking.join(asked, [*keys, "_copy"], how).drop("_copy")
