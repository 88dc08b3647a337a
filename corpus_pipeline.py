"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the stored tables. Stages are written as Parquet and read again, so a lost executor or a failed
stage costs no more than that stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from safetylake.llm import fair_mix, kd_shards, quality, simhash, templates
from safetylake.llm.frames import shared_folder, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    return templates.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return fair_mix.repeat_by_source(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document of the mix."""
    return kd_shards.shard_documents(docs)


STAGES = [("quality", keep_good), ("near copies", drop_copies), ("decontamination", drop_leaks),
          ("mix", mix), ("shards", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents and return what the last one returns."""
    docs = table(spark, folder, "documents")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
