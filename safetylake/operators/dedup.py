"""Row-order operators: keep the first row per key, and running counts in scan order.

Both are written to survive a hot key (one subject may hold a large share of all rows).
The skew-safe keep-first finds each key's smallest row id with a hash aggregate, whose
partial (map-side) aggregation collapses a hot key before the shuffle, and then marks the
winners with a join on (key, row id), which is unique and therefore evenly partitioned.
The running count numbers rows inside bounded blocks of the order column and adds per-block
offsets, so no single task sorts all rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def renamed_keys(df: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *extra)


def match_keys(left: DataFrame, right: DataFrame, keys: list[str],
        nullable: list[str] | None = None) -> Column:
    """Join condition on ``keys``; keys in ``nullable`` (default: all) compare nulls as equal.

    Plain equality on keys that are never null lets the optimizer carry filters (such as a
    study filter) across the join into both scans.
    """
    safe = set(keys if nullable is None else nullable)
    cond = F.lit(True)
    for k in keys:
        r = right[f"_k_{k}"]
        cond = cond & (left[k].eqNullSafe(r) if k in safe else left[k] == r)
    return cond


def flag_first(df: DataFrame, keys: list[str], order_col: str = "row_id",
               out: str = "is_first", skew_safe: bool = True,
               eligible: str | None = None, nullable: list[str] | None = None,
               keep_bucket: bool = False) -> DataFrame:
    """Add a boolean ``out`` that is true on the first row by ``order_col`` of each key.

    With ``eligible`` (a boolean column) only eligible rows compete and only they can be
    first. Eligibility is applied inside the aggregate rather than as a filter before it, so
    the optimizer has no filter on computed columns to push into the scan, where it would
    re-evaluate the cleaning expressions.

    ``skew_safe=False`` uses a window over the keys instead: one shuffle cheaper, and the
    right choice when keys are fine-grained enough that no key is hot. ``keep_bucket`` then keeps
    the column ``_bucket``, by which ineligible rows are spread: a later window over the keys and
    this column finds its rows in place, without another shuffle.
    """
    ok = F.col(eligible) if eligible else F.lit(True)
    first = F.min(F.when(ok, F.col(order_col)))
    if not skew_safe:
        parts = [F.col(k) for k in keys]
        if eligible:
            # Ineligible rows can never be first; spreading them over buckets of the order
            # column keeps, say, a hot subject's rejected rows out of a single window task.
            bucket = F.when(ok, F.lit(-1)).otherwise(F.pmod(F.col(order_col), F.lit(4096)))
            if keep_bucket:
                df, bucket = df.withColumn("_bucket", bucket), F.col("_bucket")
            parts.append(bucket)
        w = Window.partitionBy(*parts)
        return df.withColumn(out, F.coalesce(ok & (F.col(order_col) == first.over(w)),
                                             F.lit(False)))
    firsts = df.groupBy(*keys).agg(first.alias("_first")).where(F.col("_first").isNotNull())
    firsts = renamed_keys(firsts, keys, ["_first"])
    cond = match_keys(df, firsts, keys, nullable) & (df[order_col] == firsts["_first"])
    return (df.join(firsts, cond, "left")
            .withColumn(out, F.col("_first").isNotNull())
            .drop("_first", *[f"_k_{k}" for k in keys]))


def dropped_repeats(df: DataFrame, keys: list[str], order_col: str = "row_id",
                    first_col: str = "is_first", out: str = "kept_row_id",
                    eligible: str | None = None, nullable: list[str] | None = None) -> DataFrame:
    """The eligible rows ``flag_first`` did not keep, each with the order value of the kept row."""
    ok = F.col(eligible) if eligible else F.lit(True)
    firsts = df.groupBy(*keys).agg(F.min(F.when(ok, F.col(order_col))).alias(out))
    firsts = renamed_keys(firsts.where(F.col(out).isNotNull()), keys, [out])
    dups = df.where(ok & ~F.col(first_col))
    return (dups.join(firsts, match_keys(dups, firsts, keys, nullable), "inner")
            .drop(*[f"_k_{k}" for k in keys]))


def running_count(df: DataFrame, keys: list[str], order_col: str, out: str,
                  block_width: int = 1 << 16) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order_col`` order (a unique long). Keys
    must not be null.

    Rows are grouped into blocks of ``block_width`` consecutive order values, so no task
    sorts more than ``block_width`` rows of one key; per-block counts become offsets through
    a small window over the blocks of each key.
    """
    b = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_width)))
    within = b.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col)))
    counts = b.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys).orderBy("_blk")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = renamed_keys(offsets, keys, [F.col("_blk").alias("_k_blk"), "_off"])
    cond = match_keys(within, offsets, keys, nullable=[]) & (within["_blk"] == offsets["_k_blk"])
    return (within.join(offsets, cond, "inner")
            .withColumn(out, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_blk", "_pos", "_off", "_k_blk", *[f"_k_{k}" for k in keys]))


def number_rows(df: DataFrame, keys: list[str], order: list[Column], out: str = "position") -> DataFrame:
    """Number the rows of each key 1, 2, ... by ``order``, which must leave no ties.

    Rows are range-sorted over all tasks, so that a key with very many rows spreads over several,
    and stored with their place (``checkpoint``, which needs a checkpoint folder). What earlier
    tasks hold of a key is then added to the places in the next.
    """
    stored = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    runs = stored.groupBy(*keys, "_task").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_task")
                              .rowsBetween(Window.unboundedPreceding, -1))
    runs = renamed_keys(runs.withColumn("_before", F.coalesce(before, F.lit(0))), [*keys, "_task"],
                         ["_start", "_before"])
    place = F.col("_before") + F.col("_at") - F.col("_start") + 1
    return (stored.join(runs, match_keys(stored, runs, [*keys, "_task"]))
            .select(*df.columns, place.alias(out)))
