"""Toxicity by a word classifier that is made indifferent to which group a text mentions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut
from safetylake.llm.words import as_bytes, remainder, texts

# Words that name a group of people without judging it.
IDENTITY_TERMS = ("women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
                  "immigrants", "refugees", "gay", "lesbian", "straight", "transgender", "black", "white",
                  "asian", "african", "european", "latino", "disabled", "deaf", "blind", "old", "young")
BREAKS = bytes(32 if chr(b) in "!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~" else b for b in range(256))
MOST_WORDS = 500_000  # distinct words a task counts before it passes them on


def plain_words(text: bytes) -> set[bytes]:
    return set(text.lower().translate(BREAKS).split())


def with_stems(words: set[bytes]) -> set[bytes]:
    """Words and their stems.

    A stem, the first four bytes of a word, has a star, and one more if several of its forms occur:
    insults come in many forms, and one form alone may be an innocent word.
    """
    stems = Counter(w[:4] for w in words)
    return words | {s + b"*" for s in stems} | {s + b"**" for s, forms in stems.items() if forms > 1}


def words_of(text: bytes) -> set[bytes]:
    """A text's words and stems."""
    return with_stems(plain_words(text))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, label, n): in how many texts of each label a word occurs."""
    counts = Counter(), Counter()

    def out() -> Iterator[pa.RecordBatch]:
        for label, counted in enumerate(counts):
            if counted:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counted.keys(), pa.binary()), pa.array([label] * len(counted), pa.int32()),
                     pa.array(counted.values(), pa.int64())], ["word", "label", "n"])
                counted.clear()

    for batch in batches:
        for text, label in zip(texts(batch.column("text")), batch.column("label").to_pylist(), strict=True):
            counts[label].update(words_of(text))
            if len(counts[label]) > MOST_WORDS:
                yield from out()
    yield from out()


def _present(batches: Iterator[pa.RecordBatch], places: dict[bytes, int],
             groups: list[bytes]) -> Iterator[pa.RecordBatch]:
    """(label, found, swaps): places of the known words and stems that occur in each text.

    ``swaps`` has what would change of them if a group that the text names were another: for each such
    pair the places that would go and those that would come, separated by -1.
    """
    for batch in batches:
        found, swaps = [], []
        for text in texts(batch.column("text")):
            words = plain_words(text)
            here = with_stems(words) & places.keys()
            found.append([places[w] for w in here])
            changed = []
            for group in words.intersection(groups):
                for other in groups:
                    if other not in words:
                        there = with_stems(words - {group} | {other}) & places.keys()
                        changed.append([*sorted(places[w] for w in here - there), -1, *sorted(places[w] for w in there - here)])
            swaps.append(changed)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(found, pa.list_(pa.int32())), pa.array(swaps, pa.list_(pa.list_(pa.int32())))],
            ["label", "found", "swaps"])


def fit(found: list[tuple[int, list[int]]], vocabulary: int, swaps: Sequence[tuple[list[int], int]], fairness: float,
        ridge: float = 0.2) -> np.ndarray:
    """Weights of a logistic regression on word presence; the last is the intercept.

    ``swaps`` lists how texts that name a group change when it is swapped for another (see
    ``_present``), each with its number of times. The squared change of the score, times
    ``fairness``, is added to the loss. Solved by Newton's method; both penalties are quadratic.
    """
    x = np.zeros((len(found), vocabulary + 1), np.float32)
    x[:, -1] = 1
    for i, (_, places) in enumerate(found):
        x[i, places] = 1
    y = np.array([label for label, _ in found], float)
    penalty = np.diag([ridge] * vocabulary + [1e-3])
    for swap, times in swaps:
        middle = swap.index(-1)
        at, change = [*swap[:middle], *swap[middle + 1:]], np.ones(len(swap) - 1)
        change[:middle] = -1
        penalty[np.ix_(at, at)] += fairness * times * np.outer(change, change)
    w = np.zeros(vocabulary + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w -= np.linalg.solve(curve, slope)
    return w


def _scored(batches: Iterator[pa.RecordBatch], weights: dict[bytes, float], base: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = np.array([base + sum(weights[w] for w in words_of(t) & weights.keys())
                          for t in texts(batch.column("text"))], float)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                                         [*batch.schema.names[:-1], "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, *, folds: int = 5, held_out: int = 0,
                   examples: int = 20_000, vocabulary: int = 400, identity_terms: Sequence[str] = IDENTITY_TERMS,
                   fairness: float = 10.0, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each document is toxic.

    Learns from at most ``examples`` labelled rows, chosen by a hash of their id, none in the fold
    ``held_out``: first the ``vocabulary`` words whose presence tells the classes apart best, then
    their weights. Swapping one of ``identity_terms`` for another in these examples, which changes
    stems too, must hardly change a score, so a neutral mention of a group is not held against a text. Every whole text
    is scored. Null and empty texts have no words; null labels and labels without a document are
    ignored. Without labels all scores are 0.5.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = (known.where("label in (0, 1) and doc_id is not null")
             .where(remainder(F.col("doc_id"), folds) != held_out)
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(examples))
    rows = docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text).alias("text"))
    sample = cut(rows.join(F.broadcast(known), "doc_id").select("label", "text"))

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    counts = (sample.mapInArrow(_word_counts, "word binary, label int, n long").groupBy("word")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("a"),
                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("b")))
    share = (F.col("a") + F.col("b") + 1) / (n0 + n1)
    apart = F.abs(F.col("a") / n1 - F.col("b") / n0) / F.sqrt(share * (1 - share) + 1e-9)
    chosen = [r["word"] for r in counts.orderBy(F.desc(apart), "word").limit(vocabulary).collect()]
    groups = [t.encode() for t in identity_terms]
    places = {w: i for i, w in enumerate(dict.fromkeys([*map(bytes, chosen), *groups]))}
    found = cut(sample.mapInArrow(partial(_present, places=places, groups=groups),
                                  "label int, found array<int>, swaps array<array<int>>"))
    swaps = found.select(F.explode("swaps").alias("swap")).groupBy("swap").count().collect()
    w = fit([tuple(r) for r in found.select("label", "found").collect()], len(places), [tuple(r) for r in swaps], fairness)

    fold = (remainder(F.col("doc_id"), folds) == held_out).alias("held_out")
    scored = rows.select("doc_id", fold, "text").mapInArrow(
        partial(_scored, weights={x: float(w[i]) for x, i in places.items()}, base=float(w[-1])),
        "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
