"""Nearest neighbours by cross-polytope hashing with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safetylake.llm.frames import cut

LARGEST_PART = 20_000  # vectors of one bucket that one task compares


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    for flip in signs:
        x = x * flip
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            x = x.reshape(len(pairs), -1)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, table: int, seed: int, probes: int) -> np.ndarray:
    """For each vector the ``probes`` signed axes nearest to it after the table's rotation.

    Axis a is numbered a when the coordinate is positive and a plus the dimension when not.
    """
    width = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, width - x.shape[1])))
    y = rotate(x, np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width)))
    signed = np.concatenate([y, -y], axis=1)
    if probes >= 2 * width:
        return np.tile(np.arange(2 * width), (len(x), 1))
    if probes == 1:
        return signed.argmax(axis=1)[:, None]
    return np.argpartition(-signed, probes, axis=1)[:, :probes]


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, seed: int, probes: int) -> Iterator[pa.RecordBatch]:
    """(size, bucket, id, vector) for every table and probe of the column ``lifted``.

    Vectors travel as bytes of doubles. Where lifting doubles the axes, twice as many are probed.
    """
    for batch in batches:
        vectors, lifted, ids = batch.column("vector").to_pylist(), batch.column("lifted").to_pylist(), batch.column("id").to_numpy()
        sizes = np.fromiter(map(len, vectors), np.int32, len(vectors))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            raw = pa.array([np.array(vectors[i], float).tobytes() for i in at], pa.binary())
            x = np.array([lifted[i] for i in at], float)
            wider = 1 << (x.shape[1] - 1).bit_length() - (int(size) - 1).bit_length()
            for table in range(tables):
                axes = nearest_axes(x, table, seed, probes * wider if probes > 1 else 1)
                for probe in range(axes.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(sizes[at]), pa.array((axes[:, probe] * tables + table).astype(np.int32)),
                         pa.array(ids[at]), raw], ["size", "bucket", "id", "vector"])


def _rerank(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one part of a bucket for each query that probes it."""
    found = []
    if len(queries) and len(rows):
        ids = rows["id"].to_numpy()
        x = np.frombuffer(b"".join(rows["vector"]), float).reshape(len(rows), -1)
        for query, raw in zip(queries["id"], queries["vector"], strict=True):
            distance = np.sqrt(((x - np.frombuffer(raw, float)) ** 2).sum(axis=1))
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                kth = np.partition(distance[others], k - 1)[k - 1]
                others = others[distance[others] <= kth]
            best = others[np.lexsort((ids[others], distance[others]))][:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distance[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _lifted(rows: DataFrame) -> DataFrame:
    """Add ``as_row`` and ``as_query``: vectors whose directions are near where the rows are near.

    A row x is near a query q where q.x - x.x / 2 is large. With s > 0 and m the mean of x.x, that is,
    but for a constant, the product of (q, s, 0) and (x, (m - x.x) / 2s, h). h brings all rows to the
    same norm. Rows of about equal norm need none of this and stay as they are.
    """
    size, v = F.size("vector").alias("size"), F.col("vector")
    rows = rows.withColumn("square", F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    norms = rows.groupBy(size).agg(F.avg("square").alias("m"), F.sqrt(F.stddev_pop("square") / 2).alias("s"),
                                   F.min("square").alias("low"), F.max("square").alias("high"))
    height = lambda square: (F.col("m") - square) / (2 * F.col("s"))
    norm = lambda square: square + height(square) * height(square)
    top = F.greatest(norm(F.col("low")), norm(F.col("high")))  # the norm is convex in the square
    rest = F.sqrt(F.greatest(top - norm(F.col("square")), F.lit(0.0)))
    uneven = F.col("high") - F.col("low") > 1e-3 * F.col("m")
    return (rows.withColumn("size", size).join(F.broadcast(norms), "size")
            .select("id", "vector", "asks", "size",
                    F.when(uneven, F.concat(v, F.array(height(F.col("square")), rest))).otherwise(v).alias("as_row"),
                    F.when(uneven, F.concat(v, F.array(F.col("s"), F.lit(0.0)))).otherwise(v).alias("as_query")))


def _compare(asked: DataFrame, data: DataFrame, keys: list[str], k: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` nearest rows of each part of each group for its queries."""
    parts = cut(data.groupBy(*keys).agg(F.ceil(F.count("*") / LARGEST_PART).cast("int").alias("parts")))
    data = (data.join(F.broadcast(parts), keys)
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    asked = (asked.join(F.broadcast(parts), keys)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    keys = [*keys, "part"]
    return (asked.select(*keys, "id", "vector").groupBy(*keys)
            .cogroup(data.select(*keys, "id", "vector").groupBy(*keys))
            .applyInPandas(lambda q, d: _rerank(q, d, k), "query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, k: int = 10, tables: int = 12, probes: int = 8,
                       seed: int = 7, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every query row.

    Every row is put into one bucket in each of ``tables`` tables, the signed axis its rotated
    direction is nearest to; a query looks into the ``probes`` nearest axes of each table and
    ranks what it meets by exact Euclidean distance, ties to the smaller id. Vectors of unequal norm
    are first lifted to equal norm. A query that meets fewer than ``k`` rows is compared with all. On isotropic 64-dimensional unit vectors
    12 tables and 8 probes find over nine tenths of the true neighbours.

    Vectors are compared with those of their own length. Null and zero vectors, vectors with null
    or non-finite parts, and null ids take no part. Rows that repeat an id and a vector count once. Buckets of
    over ``LARGEST_PART`` rows are dealt to several tasks.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.transform(F.col(vector), lambda x: x.cast("double")).alias("vector"),
                          is_query.alias("asks"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = rows.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    rows = cut(rows.distinct())
    schema = "size int, bucket int, id long, vector binary"
    hashed = partial(_hashed, tables=tables, seed=seed)
    lifted = _lifted(rows)
    data = lifted.select("id", "vector", F.col("as_row").alias("lifted")).mapInArrow(partial(hashed, probes=1), schema)
    asked = (lifted.where("asks").select("id", "vector", F.col("as_query").alias("lifted"))
             .mapInArrow(partial(hashed, probes=probes), schema))
    # Two buckets for each padded dimension and table: a small table of parts whatever the number of rows.
    near = cut(_compare(asked, data, ["size", "bucket"], k).distinct())
    served = near.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = cut(lifted.where("asks").join(served, "id", "left_anti").select("size", "id", "vector"))
    if not short.isEmpty():
        raw = F.udf(lambda x: np.array(x, float).tobytes(), "binary")
        every = _compare(short.withColumn("vector", raw("vector")),
                         lifted.select(F.col("size").alias("size"), F.col("id").alias("id"), raw("vector").alias("vector")), ["size"], k)
        near = near.union(every)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
