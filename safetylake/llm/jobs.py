"""The corpus operators applied to stored tables, each with the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetylake.llm import (byte_bpe, fair_mix, kd_shards, neighbours, personal_data, ppm, quality, ranked_search,
                            simhash, templates, toxicity, url_rules)
from safetylake.llm.frames import table

# action, host, path: a rule covers the host's subdomains and all paths that start so.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by url rules that reach aliases through redirects."""
    rules = spark.sql("select * from values " + ", ".join(map(str, URL_RULES)) + " as t(action, host, path)")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a training mix with fixed source weights."""
    return fair_mix.mix_sources(table(spark, folder, "documents"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes, documents of like source and length together."""
    return kd_shards.shard_documents(table(spark, folder, "documents"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, whichever group of people it mentions."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped with their near copies by SimHash fingerprints."""
    return simhash.group_near_copies(table(spark, folder, "documents"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is worth training on, from statistics of its text."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def find_leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, perhaps with other numbers or names."""
    return templates.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, ip addresses, cards and phone numbers in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def score_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a byte-context model of the corpus."""
    return ppm.score_texts(table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Length and digests of every document's token ids, and of what they decode to.

    ``ranks`` is a rank file; by default the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.token_digests(table(spark, folder, "documents"), byte_bpe.read_ranks(ranks))


def search_benchmark_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    index = ranked_search.build_index(table(spark, folder, "documents"))
    return ranked_search.search(index, table(spark, folder, "benchmark"))
