"""Hard negatives: rows of another label that lie almost as near an anchor as its positives do.

Rows are stored as blocks in the order of a Hilbert curve, so a block covers a small region. Each
block's smallest and largest value of every dimension (its zone map) bounds the score of any row in
it, which tells whether an anchor has to read the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safetylake.llm.frames import cut, stored

BLOCK_ROWS = 8192  # vectors in a block; also anchors that travel together
MAPS = 4096  # zone maps that one task compares with a group of anchors
SLICE = 256  # anchors scored against a block at once
HILBERT_BITS = 2  # steps along the curve for each dimension: 4


def hilbert_keys(x: np.ndarray, low: float, high: float) -> list[bytes]:
    """The place of each row on a Hilbert curve through the cube from ``low`` to ``high``.

    The usual way from coordinates to the curve's index, for all rows at once: from the highest bit
    down, a dimension whose bit is set turns the first dimension round, one whose bit is not set
    trades its lower bits with it; a Gray code then orders the bits of all dimensions.
    """
    steps = 1 << HILBERT_BITS
    x = np.clip((x - low) * steps // max(high - low, 1), 0, steps - 1).astype(np.int64).T.copy()
    bit = steps >> 1
    while bit > 1:
        below = bit - 1
        for row in x:
            turned = (row & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(turned, below, swap)
            row ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(1, HILBERT_BITS):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    bits = np.stack([row >> bit & 1 for bit in range(HILBERT_BITS - 1, -1, -1) for row in x], axis=1)
    return [row.tobytes() for row in np.packbits(bits.astype(np.uint8), axis=1)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole inner products of every row of ``a`` with every row of ``b``; fast where doubles hold them."""
    largest = lambda x: float(np.abs(x).max(initial=0))
    if largest(a) * largest(b) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _keyed(batches: Iterator[pa.RecordBatch], scale: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Vectors as scaled whole numbers in bytes, with their place on the curve."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        flat, ends = np.floor(vectors.flatten().to_numpy() * scale).astype(np.int64), np.cumsum(sizes)
        keys = [b""] * len(sizes)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            x = flat[(ends[at] - size)[:, None] + np.arange(size)]
            for i, key in zip(at.tolist(), hilbert_keys(x, low, high), strict=True):
                keys[i] = key
        raw = [flat[end - size:end].tobytes() for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), batch.column("asks"), pa.array(sizes, pa.int32()),
             pa.array(keys, pa.binary()), pa.array(raw, pa.binary())], ["id", "label", "asks", "size", "key", "vector"])


BLOCK = pa.schema([("block", pa.int64()), ("size", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
                   ("labels", pa.binary()), ("ids", pa.binary()), ("row_labels", pa.binary()), ("rows", pa.binary()),
                   ("asks", pa.binary())])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``BLOCK_ROWS`` rows of equal vector size; its arrays travel as bytes."""
    number, held = TaskContext.get().partitionId() << 32, None

    def block(rows: pa.Table) -> pa.RecordBatch:
        x = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.int64).reshape(len(rows), -1)
        labels = rows.column("label").to_numpy()
        return pa.RecordBatch.from_pylist([{
            "block": number, "size": x.shape[1], "low": x.min(axis=0).tobytes(), "high": x.max(axis=0).tobytes(),
            "labels": np.unique(labels).tobytes(), "ids": rows.column("id").to_numpy().tobytes(),
            "row_labels": labels.tobytes(), "rows": x.tobytes(),
            "asks": rows.column("asks").to_numpy().tobytes()}], BLOCK)

    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]) if held else new
        while len(held):
            sizes = held.column("size").to_numpy()
            same = int(np.searchsorted(sizes, sizes[0], "right"))
            if same < BLOCK_ROWS and same == len(held):
                break
            yield block(held[:min(same, BLOCK_ROWS)])
            number, held = number + 1, held[min(same, BLOCK_ROWS):]
    if held:
        yield block(held)


def store_blocks(rows: DataFrame, scale: int) -> DataFrame:
    """Rows (id, label, asks, vector) as blocks in the order of the curve, stored as Parquet.

    The columns ``low``, ``high`` and ``labels`` are the zone maps, and can be read alone.
    """
    ends = rows.agg(F.count("*").alias("n"), F.min(F.array_min("vector")).alias("low"),
                    F.max(F.array_max("vector")).alias("high")).first()
    low, high = (int(np.floor((x or 0) * scale)) for x in (ends["low"], ends["high"]))
    keyed = cut(rows.mapInArrow(partial(_keyed, scale=scale, low=low, high=high + 1),
                                "id long, label long, asks boolean, size int, key binary, vector binary"))
    ordered = keyed.repartitionByRange(ends["n"] // BLOCK_ROWS + 1, "size", "key", "id")
    return stored(ordered.sortWithinPartitions("size", "key", "id").mapInArrow(
        _packed, "block long, size int, low binary, high binary, labels binary, ids binary, row_labels binary, "
                 "rows binary, asks binary"))


# Anchors travel in the groups in which their blocks hold them: one row with all ids, labels and vectors,
# and for each anchor the lowest and highest score that still matters.

GROUP = "hand long, size int, anchors binary, own binary, vectors binary, least binary, most binary"
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    at = np.arange(len(score))
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return at[np.lexsort((ids[at], -score[at]))][:k]


def _anchors(batches: Iterator[pa.RecordBatch], positives: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each block. Their own block already shows which score a positive must reach."""
    for batch in batches:
        for row in pa.Table.from_batches([batch]).to_pylist():
            ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "row_labels"))
            x = np.frombuffer(row["rows"], np.int64).reshape(len(ids), -1)
            asks = np.flatnonzero(np.frombuffer(row["asks"], np.uint8))
            least = np.full(len(asks), LOWEST)
            for start in range(0, len(asks), SLICE):
                for i, score in enumerate(products(x[asks[start:start + SLICE]], x), start):
                    score = score[(labels == labels[asks[i]]) & (ids != ids[asks[i]])]
                    if len(score) >= positives:
                        least[i] = np.partition(score, -positives)[-positives]
            if len(asks):
                yield pa.RecordBatch.from_pylist([{
                    "hand": row["block"], "size": row["size"], "anchors": ids[asks].tobytes(),
                    "own": labels[asks].tobytes(), "vectors": x[asks].tobytes(), "least": least.tobytes(),
                    "most": np.full(len(asks), HIGHEST).tobytes()}], GROUP_SCHEMA)


GROUP_SCHEMA = pa.schema([("hand", pa.int64()), ("size", pa.int32()), *[
    (name, pa.binary()) for name in ("anchors", "own", "vectors", "least", "most")]])


def _needed(batches: Iterator[pa.RecordBatch], zones: list, other_label: bool) -> Iterator[pa.RecordBatch]:
    """(hand, block, at): which anchors of a group have to read which blocks.

    For an anchor's value a and a dimension from l to h, a row adds at least the smaller and at most
    the larger of a l and a h to the score. The sums over all dimensions bound every score of a block.
    """
    for batch in batches:
        found = []
        for group in batch.to_pylist():
            own, least, most = (np.frombuffer(group[c], np.int64) for c in ("own", "least", "most"))
            x = np.frombuffer(group["vectors"], np.int64).reshape(len(own), -1)
            fitting = [zone for zone in zones if zone["size"] == group["size"]]
            low, high = (np.array([np.frombuffer(zone[c], np.int64) for zone in fitting]).reshape(len(fitting), -1)
                         for c in ("low", "high"))
            above, below = np.maximum(x, 0), np.minimum(x, 0)
            top = products(above, high) + products(below, low) if fitting else None
            bottom = products(above, low) + products(below, high) if fitting else None
            for i, zone in enumerate(fitting):
                labels = np.frombuffer(zone["labels"], np.int64)
                held = (len(labels) > 1) | (labels[0] != own) if other_label else np.isin(own, labels)
                at = np.flatnonzero(held & (top[:, i] >= least) & (bottom[:, i] <= most))
                if len(at):
                    found.append({"hand": group["hand"], "block": zone["block"], "at": at.astype(np.int32).tobytes()})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("hand", pa.int64()), ("block", pa.int64()), ("at", pa.binary())]))


def _to_read(groups: DataFrame, blocks: DataFrame, other_label: bool) -> DataFrame:
    """Every group of anchors beside each block that it has to read.

    Zone maps reach the tasks in passes of about ``MAPS``, so their size is bounded.
    """
    zones = blocks.select("block", "size", "low", "high", "labels")
    passes, needed = zones.count() // MAPS + 1, None
    for number in range(passes):
        part = [row.asDict() for row in zones.where(F.pmod(F.xxhash64("block"), F.lit(passes)) == number).collect()]
        found = groups.select(*[c.split()[0] for c in GROUP.split(", ")]).mapInArrow(
            partial(_needed, zones=part, other_label=other_label), "hand long, block long, at binary")
        needed = found if needed is None else needed.union(found)
    return needed.join(groups, "hand").join(blocks.select("block", "ids", "row_labels", "rows"), "block")


def _scored(group: dict) -> Iterator[tuple[int, np.ndarray]]:
    """(place in the group, scores of the block's rows) for each anchor that reads the block."""
    at = np.frombuffer(group["at"], np.int32)
    x = np.frombuffer(group["vectors"], np.int64).reshape(-1, group["size"])
    rows = np.frombuffer(group["rows"], np.int64).reshape(-1, group["size"])
    for start in range(0, len(at), SLICE):
        yield from zip(at[start:start + SLICE].tolist(), products(x[at[start:start + SLICE]], rows), strict=True)


def _positives(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of the anchor's own label in one block."""
    for batch in batches:
        found = [np.zeros((4, 0), np.int64)]
        for group in batch.to_pylist():
            anchors, own, ids, labels = (np.frombuffer(group[c], np.int64) for c in ("anchors", "own", "ids", "row_labels"))
            for i, score in _scored(group):
                others = np.flatnonzero((labels == own[i]) & (ids != anchors[i]))
                best = others[_best(score[others], ids[others], k)]
                found.append(np.stack([np.full(len(best), group["hand"]), np.full(len(best), anchors[i]), ids[best], score[best]]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                         ["hand", "anchor_id", "positive_id", "positive_score"])


def _windows(batches: Iterator[pa.RecordBatch], low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Groups whose anchors look for scores from ``low`` to ``high`` percent of those of their positives."""
    for batch in batches:
        groups = batch.to_pylist()
        for group in groups:
            anchors = np.frombuffer(group["anchors"], np.int64)
            ends = {anchor: (HIGHEST, LOWEST) for anchor in anchors.tolist()}
            for p in group["positives"]:
                least, most = ends[p["anchor_id"]]
                ends[p["anchor_id"]] = (min(least, -(-low * p["positive_score"] // 100)), max(most, high * p["positive_score"] // 100))
            group["least"], group["most"] = (np.array(c, np.int64).tobytes() for c in zip(*(ends[a] for a in anchors.tolist()), strict=True))
        yield pa.RecordBatch.from_pylist(groups, batch.schema)


def _negatives(batches: Iterator[pa.RecordBatch], k: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The best rows of another label in one block, for each window of an anchor."""
    for batch in batches:
        found = [np.zeros((5, 0), np.int64)]
        for group in batch.to_pylist():
            anchors, own, ids, labels = (np.frombuffer(group[c], np.int64) for c in ("anchors", "own", "ids", "row_labels"))
            positives = {}
            for p in group["positives"]:
                positives.setdefault(p["anchor_id"], []).append((p["positive_id"], p["positive_score"]))
            for i, score in _scored(group):
                for positive, reference in positives.get(int(anchors[i]), ()):
                    inside = np.flatnonzero((labels != own[i]) & (score * 100 >= low * reference) & (score * 100 <= high * reference))
                    best = inside[_best(score[inside], ids[inside], k)]
                    same = [np.full(len(best), value) for value in (anchors[i], positive, reference)]
                    found.append(np.stack([*same, ids[best], score[best]]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                         ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become floor(scale x); a score is the inner product of such vectors. An anchor's
    positives are the ``positives`` rows of its label that score highest. For each, the ``negatives``
    highest rows of other labels are returned whose score lies within ``window``, in percent of the
    positive's. Higher scores come first, ties by smaller id. Nothing is sampled: blocks that are not
    read cannot hold a row that counts.

    Rows with a null id, label or vector, or a null or non-finite component, take no part; vectors
    meet those of their own length; rows repeated as a whole count once. Anchors without positives,
    or without rows in the window, and an empty table give no rows. Scaled values must fit a long,
    as must their products.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(finite).distinct()
    blocks = store_blocks(cut(rows), scale)

    groups = cut(blocks.mapInArrow(partial(_anchors, positives=positives), GROUP))
    near = _to_read(groups, blocks, other_label=False).mapInArrow(
        partial(_positives, k=positives), "hand long, anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    of_hand = near.groupBy("hand").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))
    groups = groups.join(of_hand, "hand")
    groups = cut(groups.mapInArrow(partial(_windows, low=window[0], high=window[1]), groups.schema))

    found = _to_read(groups, blocks, other_label=True).mapInArrow(
        partial(_negatives, k=negatives, low=window[0], high=window[1]),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
