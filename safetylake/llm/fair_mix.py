"""Mixing documents of several sources to target shares by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safetylake.llm.frames import ROWS_PER_BUCKET, cut, running_total

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float,
                   max_repeats: int) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``budget_share`` of all words. No target exceeds ``max_repeats`` times its source; what is
    cut there is shared among the others by weight. That fixes one level of words per weight,
    found where the sources, ordered by the level at which they reach their limit, use up the
    budget. ``sizes`` has one row per source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    rows = sizes.select("source", "source_size", weight.alias("w"),
                        (F.col("source_size") * F.lit(float(max_repeats))).alias("most"))
    by_limit = Window.orderBy(F.col("most") / F.col("w"), F.col("source").isNull(), "source")
    left = F.sum("source_size").over(Window.partitionBy()) * F.lit(budget_share) - F.coalesce(
        F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shared = F.sum("w").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / shared)
    level = F.max(F.when(F.col("level") <= F.col("most") / F.col("w"), F.col("level"))).over(
        Window.partitionBy())
    return rows.select("source", "source_size", F.coalesce(
        F.least("most", F.col("w") * level), "most").alias("target"))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5,
                max_repeats: int = 2, seed: int = 17, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """How often each document enters a mix in which sources hold their target shares.

    Documents of a source are shuffled by a seeded hash and queued ``max_repeats`` times over.
    Each copy's virtual finish time is the number of its source's words up to its end, divided
    by the source's target. All copies are ordered by that time and taken until the total
    budget is used up; the last copy is taken if at least half of it fits.

    Returns one row per document: doc_id, size (words), source_size, target (of its source),
    copies and taken (copies times size). Null and empty texts have size 0 and are taken once,
    as they cost nothing. Documents with null or repeated ids count like others. Reruns agree.
    """
    return _queue(docs, weights, budget_share, max_repeats, seed, doc_id, text, source).drop("turn")


def repeat_by_source(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5,
                     max_repeats: int = 2, seed: int = 17, doc_id: str = "doc_id", text: str = "text",
                     source: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it.

    Rows alike in id and text are taken equally often.
    """
    taken = _queue(docs, weights, budget_share, max_repeats, seed, doc_id, text, source)
    taken = taken.groupBy(F.col("turn").alias("_turn")).agg(F.max("copies").alias("_copies"))
    return (docs.withColumn("_turn", _turn(seed, doc_id, text)).join(taken.where("_copies > 0"), "_turn")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def _turn(seed: int, doc_id: str, text: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.coalesce(F.col(text), F.lit("")))


def _queue(docs: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int, seed: int,
           doc_id: str, text: str, source: str) -> DataFrame:
    rows = cut(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        _turn(seed, doc_id, text).alias("turn")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_repeats)
    targets = cut(targets.withColumn("queue", F.xxhash64(F.col("source").isNull(), "source")))
    rows = rows.withColumn("queue", F.xxhash64(F.col("source").isNull(), "source")).drop("source")
    queued = running_total(rows, "queue", "turn", "size", "upto").join(targets, "queue")

    finish = (F.col("round") * F.col("source_size") + F.col("upto")) / F.col("target")
    copies = cut(queued.where("size > 0 and target > 0")
                 .select("turn", "size", "target", "source_size", "upto",
                         F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("round"))
                 .select("size", "turn", "round", finish.alias("finish")))
    last = _budget_end(copies, targets.agg(F.sum("target").alias("budget")))
    end = F.struct("end.finish", "end.turn", "end.round")
    used = sum((F.struct(((F.lit(r) * F.col("source_size") + F.col("upto")) / F.col("target")).alias("finish"),
                         "turn", F.lit(r).alias("round")) <= end).cast("int") for r in range(max_repeats))
    taken = F.when(F.col("size") == 0, 1).when(F.col("target") > 0, F.coalesce(used, F.lit(0))).otherwise(0)
    return (queued.crossJoin(F.broadcast(last)).withColumn("copies", taken)
            .select("doc_id", "turn", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _budget_end(copies: DataFrame, budget: DataFrame) -> DataFrame:
    """One row, ``end``: the last copy, by finish time, that the budget holds.

    Virtual time runs evenly over the words, so equal slices of it hold about equally many;
    sums of slices find the one where the budget ends, and only its rows are ordered.
    """
    slices = copies.count() // ROWS_PER_BUCKET * 2 + 64
    sliced = copies.withColumn("slice", F.floor(F.col("finish") * slices))
    upto = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sliced.groupBy("slice").agg(F.sum("size").alias("n")).withColumn("upto", F.sum("n").over(upto))
    # The slice before is kept too: its last copy ends the mix when none of the slice fits.
    near = (sums.crossJoin(F.broadcast(budget)).withColumn("before", F.col("upto") - F.col("n"))
            .where("before < budget").orderBy(F.desc("slice")).limit(2)
            .select("slice", "before", "budget"))
    order = (Window.partitionBy("slice").orderBy("finish", "turn", "round")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = sliced.join(F.broadcast(near), "slice").withColumn("total", F.col("before") + F.sum("size").over(order))
    return (inside.where(F.col("total") - F.col("size") / 2 <= F.col("budget"))
            .agg(F.max(F.struct("finish", "turn", "round")).alias("end")))
