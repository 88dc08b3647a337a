"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut
from safetylake.llm.words import as_bytes, remainder, texts

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"
DIGITS = b"0123456789"
FEATURES = ["words", "word_length", "upper", "marks", "digits", "distinct", "doubled", "lines_repeated"]


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of one text.

    Shares near 0 are spread out by a logarithm. A few neutral characters, words and lines are
    counted in, so that one capital or one repeat does not stand out in a very short text.
    """
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [0.0] * len(FEATURES)
    share = lambda marks: (size - len(text.translate(None, marks)) + 1) / (size + 50)
    lines = [x for x in text.split(b"\n") if x]
    doubled = sum(map(eq, words, words[1:])) / (n + 20)
    spread = lambda x: float(np.log(x + 0.01))
    return [float(np.log1p(n)), float(np.log(size / n)), spread(share(UPPER)), spread(share(MARKS)),
            spread(share(DIGITS)), float(np.log(len(set(words)) + 20) / np.log(n + 20)), spread(doubled),
            spread((len(lines) - len(set(lines))) / (len(lines) + 5))]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t) for t in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                         [*batch.schema.names[:-1], "x"])


def with_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``x``, the statistics of each row's text."""
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.select(*keep).dtypes)
    return docs.select(*keep, as_bytes(text).alias("text")).mapInArrow(_statistics, f"{schema}, x array<double>")


def fit(examples: DataFrame, shrinkage: float) -> dict:
    """Mean, Cholesky factor and size of each class from (label, x).

    Counts, sums and products are added up by Spark over all examples; a few dozen numbers
    reach the driver. Each class covariance is drawn by ``shrinkage`` towards that of both
    classes together.
    """
    d = len(FEATURES)
    one = F.concat(F.array(F.lit(1.0)), "x")
    products = F.flatten(F.transform(one, lambda a: F.transform(one, lambda b: a * b)))
    sums = (examples.select("label", F.posexplode(products)).groupBy("label", "pos")
            .agg(F.sum("col").alias("total")).collect())
    moments = np.zeros((2, (d + 1) ** 2))
    for row in sums:
        moments[row["label"], row["pos"]] = row["total"]
    moments = moments.reshape(2, d + 1, d + 1)
    both = moments.sum(axis=0)
    spread = lambda m: m[1:, 1:] / max(m[0, 0], 1) - np.outer(m[0, 1:], m[0, 1:]) / max(m[0, 0], 1) ** 2
    classes = []
    for m in moments:
        n = m[0, 0]
        covariance = (1 - shrinkage) * spread(m) + shrinkage * spread(both) + 1e-3 * np.eye(d)
        classes.append((m[0, 1:] / max(n, 1), np.linalg.cholesky(covariance), n))
    return {"classes": classes}


def probability(x: np.ndarray, model: dict) -> np.ndarray:
    """Of class 1, from the difference of the classes' log densities and their sizes."""
    logs = []
    for mean, factor, n in model["classes"]:
        z = np.linalg.solve(factor, (x - mean).T)
        logs.append(np.log(n + 1) - np.log(np.diag(factor)).sum() - (z**2).sum(axis=0) / 2)
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _scored(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array(batch.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(probability(x, model))],
                                         [*batch.schema.names[:-1], "score"])


def _good(batches: Iterator[pa.RecordBatch], text: str, model: dict, accept: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array([statistics(t) for t in texts(batch.column(text))], float).reshape(-1, len(FEATURES))
        yield batch.filter(pa.array(probability(x, model) >= accept))


def _learn(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, shrinkage: float, doc_id: str, text: str,
           label: str) -> tuple[DataFrame, dict]:
    """(doc_id, held_out, x) of all documents, and the model of those that are not held out."""
    fold = remainder(F.col(doc_id), folds)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       (fold == held_out).alias("held_out"))
    rows = cut(with_statistics(rows, "text", ["doc_id", "held_out"]))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    return rows, fit(rows.where("not held_out").join(known.where("label in (0, 1)"), "doc_id"), shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, *, folds: int = 4, held_out: int = 2,
                  shrinkage: float = 0.2, accept: float = 0.7, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each document is of good quality.

    Learns from ``labels`` (doc_id and a 0/1 column) of all documents but those whose id falls in
    the fold ``held_out``. Only the text is looked at. Null and empty texts are scored as texts
    without words; null labels and labels without a document are ignored; repeated labels count
    each time. Without labels of both classes the larger class wins.
    """
    rows, model = _learn(docs, labels, folds, held_out, shrinkage, doc_id, text, label)
    scored = rows.mapInArrow(partial(_scored, model=model), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, *, folds: int = 4, held_out: int = 2,
                        shrinkage: float = 0.2, accept: float = 0.7, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose score (see ``score_quality``) is ``accept`` or more."""
    _, model = _learn(docs, labels, folds, held_out, shrinkage, doc_id, text, label)
    return docs.mapInArrow(partial(_good, text=text, model=model, accept=accept), docs.schema)
