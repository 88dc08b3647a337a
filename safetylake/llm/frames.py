"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows that one window group holds at most on average; more rows make more groups.
ROWS_PER_BUCKET = 50_000


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share.

    Only when the session names none (local runs, tests) is a new one made.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder, for large narrow tables.

    Parquet takes a fraction of a checkpoint's space.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bucket_of(order: Column, buckets: int) -> Column:
    """Which of ``buckets`` equal ranges of the 64-bit hashes ``order`` falls in, in order."""
    high = F.shiftright(order, 32) + F.lit(1 << 31)
    return F.shiftright(high * F.lit(buckets), 32).cast("int")


def running_total(rows: DataFrame, key: str, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``key`` up to this one.

    Rows are taken by ascending ``order``, a well-mixed 64-bit hash. Its range is cut into
    buckets of bounded size that are summed separately and then offset by the sums before
    them, so no key's rows meet in one task. ``rows`` is read more than once; ``key`` and
    ``order`` must not be null.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("_bucket", bucket_of(F.col(order), buckets))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
               .select(key, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy(key, "_bucket").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(offsets, [key, "_bucket"])
            .withColumn(total, F.col("_before") + F.sum(value).over(inside))
            .drop("_bucket", "_before"))
