"""Shards of near equal bytes whose documents have similar metadata, by a k-d tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safetylake.llm.frames import cut, running_total

GRID = 1024  # steps along each metadata dimension
HASHES = 1 << 16  # steps among documents that share a grid step
HEAVY_HASHES = 1 << 10  # the first of these steps, for texts whose copies weigh much
HEAVY = 0.0005  # the part of all bytes from which on they do


def _place(value: Column) -> Column:
    """A category's fixed place on the grid; null has its own."""
    return F.when(value.isNull(), 0).otherwise(F.pmod(F.xxhash64(value), F.lit(GRID - 1)) + 1).cast("int")


def _median(rows: DataFrame, step: str, want: DataFrame) -> DataFrame:
    """(node, cut, need, weight): the step at which each node's bytes reach ``need``.

    ``need`` becomes what is still wanted from within that step, and ``weight`` its bytes.
    """
    upto = Window.partitionBy("node").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    sums = (rows.groupBy("node", step).agg(F.sum("size").alias("weight"))
            .withColumn("upto", F.sum("weight").over(upto)).join(F.broadcast(want), "node"))
    at = F.min_by(F.struct(F.col(step).alias("cut"), (F.col("need") - F.col("upto") + F.col("weight")).alias("need"),
                           "weight"), step)
    return sums.where("upto >= need").groupBy("node").agg(at.alias("x")).select("node", "x.*")


def _split(rows: DataFrame) -> DataFrame:
    """Divide every node that still stands for more than one shard at its weighted median."""
    axes = ["by_source", "by_lang", "by_size"]
    open_rows = rows.where("shards > 1")
    spread = F.greatest(*[F.struct((F.max(a) - F.min(a)).alias("width"), F.lit(-i).alias("axis"))
                          for i, a in enumerate(axes)])
    nodes = (open_rows.groupBy("node").agg(spread["axis"].alias("axis"), F.sum("size").alias("bytes"),
                                           F.first("shards").alias("n")))
    nodes = cut(nodes.select("node", "axis", "bytes", F.floor(F.col("n") / 2).cast("int").alias("lower"),
                             (F.col("bytes") * F.floor(F.col("n") / 2) / F.col("n")).alias("need"),
                             (F.col("bytes") / F.col("n")).alias("shard_bytes")))
    # A node stands for one shard or more, so this table is never longer than the shard count.
    at = F.array(*axes)[-F.col("axis")]
    placed = open_rows.join(F.broadcast(nodes.select("node", "axis")), "node").withColumn("at", at)
    first = cut(_median(placed, "at", nodes.select("node", "need")))
    within = placed.join(F.broadcast(first.select("node", F.col("cut").alias("at"))), ["node", "at"])
    second = cut(_median(within, "text_step", first.select("node", "need")))
    within = within.join(F.broadcast(second.select("node", F.col("cut").alias("text_step"))),
                         ["node", "text_step"])
    third = _median(within, "row_step", second.select("node", "need"))
    half = lambda weight, need: F.when(F.col(need) * 2 >= F.col(weight), 1).otherwise(0)
    cuts = (nodes.join(first.select("node", F.col("cut").alias("cut1")), "node")
            .join(second.select("node", F.col("cut").alias("cut2"), F.col("weight").alias("weight2"),
                                F.col("need").alias("need2")), "node")
            .join(third.select("node", F.col("cut").alias("cut3"), F.col("weight").alias("weight3"),
                               F.col("need").alias("need3")), "node")
            .withColumn("end", F.when(F.col("weight2") <= F.col("shard_bytes"),
                                      half("weight2", "need2") * HASHES)
                        .otherwise(F.col("cut3") + half("weight3", "need3")))
            .select("node", "axis", "lower", "cut1", "cut2", "end"))
    below = (F.struct(at, F.col("text_step"), F.col("row_step"))
             < F.struct(F.col("cut1"), F.col("cut2"), F.col("end").cast("int")))
    joined = rows.join(F.broadcast(cuts), "node", "left")
    stays = F.col("lower").isNull() | below
    return joined.select(
        *[c for c in rows.columns if c not in ("node", "shards")],
        F.when(stays, F.col("node")).otherwise(F.col("node") + F.col("lower")).alias("node"),
        F.when(F.col("lower").isNull(), F.col("shards")).when(stays, F.col("lower"))
        .otherwise(F.col("shards") - F.col("lower")).alias("shards"))


def shard_documents(docs: DataFrame, *, shards: int | None = 16, target_bytes: int | None = None,
                    doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """Put every document into one of ``shards`` shards (or as many as ``target_bytes`` asks for).

    The tree's dimensions are source, language and length. Each node is divided at the median,
    by bytes, of the dimension along which its documents spread widest, until it stands for one
    shard. Ties on the grid are ordered by a hash of the text, so equal texts share a shard, unless
    they outweigh one. Texts with very many copies come first, so that light ones fill the shards
    up evenly. Equal texts take part with the smallest source and language among them.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``bytes``: shard sizes are near
    equal), shard, slot (0, 1, ... within the shard, in hashed order) and grown_shard (null: a
    shard more would move other documents too). Null and empty texts have size 1; null ids,
    repeated rows and an empty table are fine.
    """
    raw = F.col(text)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(raw), F.lit(0)).cast("long").alias("bytes"),
        F.crc32(F.coalesce(raw, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(raw, F.lit(""))).alias("text_hash"),
        F.col(lang).alias("lang"), F.col(source).alias("source"))
    rows = cut(rows.withColumn("size", F.col("bytes") + 1)
               .withColumn("turn", F.xxhash64("doc_id", "text_hash", "source", "lang")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if target_bytes is not None:
        shards = max(1, -(-total // target_bytes))
    same = ["text_hash", "text_crc32", "size"]
    places = rows.groupBy(*same).agg(F.min("source").alias("source"), F.min("lang").alias("lang"),
                                      F.sum("size").alias("weight"))
    light = F.pmod("text_hash", F.lit(HASHES - HEAVY_HASHES)) + HEAVY_HASHES
    step = F.when(F.col("weight") > total * HEAVY, F.pmod("text_hash", F.lit(HEAVY_HASHES))).otherwise(light)
    places = places.select(*same, step.cast("int").alias("text_step"), _place(F.col("source")).alias("by_source"),
                           _place(F.col("lang")).alias("by_lang"))
    log_size = F.least(F.floor(F.log2("size") * 24), F.lit(GRID - 1)).cast("int")
    tree = cut(rows.drop("source", "lang", "bytes").join(places, same).select(
        "doc_id", "size", "text_crc32", "turn", "by_source", "by_lang", log_size.alias("by_size"),
        "text_step", F.pmod("turn", F.lit(HASHES)).cast("int").alias("row_step"),
        F.lit(0).alias("node"), F.lit(shards).alias("shards")))
    for _ in range((shards - 1).bit_length()):
        tree = cut(_split(tree))
    placed = running_total(tree.withColumn("one", F.lit(1)), "node", "turn", "one", "place")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("node").cast("int").alias("shard"), (F.col("place") - 1).cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
