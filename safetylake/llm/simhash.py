"""SimHash near copies: fingerprints, and groups of fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut
from safetylake.llm.graph import connected_components
from safetylake.llm.words import schema_of, texts

BLOCK = 1 << 14  # shingles whose bits are counted at once
LARGEST_CELL = 50_000  # fingerprints compared with each other in one task
PAIRS = np.uint64(0x5555_5555_5555_5555)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is 1 if it is set in over half of the XXH64 hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count, ones = len(words) - n + 1, np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, count)].tolist(), ends[at + n - 1:at + n - 1 + BLOCK].tolist(),
                    strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], text: str, keep: list[str],
                  shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(text))], np.uint64)
        yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(prints.view(np.int64))],
                                         [*keep, "_fingerprint"])


def add_fingerprints(docs: DataFrame, text: str, keep: list[str], shingle_words: int) -> DataFrame:
    """The columns ``keep`` of every row and ``_fingerprint``, a long."""
    return docs.mapInArrow(partial(_fingerprints, text=text, keep=keep, shingle_words=shingle_words),
                           schema_of(docs.select(*keep), "_fingerprint long"))


def _cells(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Grid cells of each fingerprint's 32 segment counts (of two bits each, so 0 to 2).

    Two fingerprints ``max_bits`` apart differ by at most that in the Manhattan distance of
    their counts. Cut into ``max_bits`` + 3 pieces, the counts then agree wholly in three, so
    the pair shares the cell of those three.
    """
    pieces = max_bits + 3
    masks = []
    for chosen in combinations(range(pieces), 3):
        bits = sum(0b11 << 2 * s for s in range(32) if s * pieces // 32 in chosen)
        masks.append(np.uint64(bits))
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        counts = (prints & PAIRS) + (prints >> np.uint64(1) & PAIRS)
        for i, mask in enumerate(masks):
            cell = ((counts & mask) + np.uint64(i)) * np.uint64(0x9E37_79B9_7F4A_7C15)
            cell ^= cell >> np.uint64(29)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.view(np.int64)), pa.array(np.bitwise_count(prints).astype(np.int32)),
                 pa.array(prints.view(np.int64))], ["cell", "ones", "fingerprint"])


def _forest(cell: np.ndarray, ones: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect all fingerprints of a cell that are near each other, not every pair.

    Rows are sorted by cell and number of ones. That number's difference bounds the bit distance
    from below, so each row meets only followers within ``max_bits``; what remains is verified.
    """
    root, at, found = np.arange(len(cell)), np.arange(len(cell)), []
    for step in range(1, len(cell)):
        at = at[at + step < len(cell)]
        at = at[(cell[at] == cell[at + step]) & (ones[at + step] - ones[at] <= max_bits)]
        if not len(at):
            break
        a = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a = a[root[a] != root[a + step]]
        if len(a):
            found.append((prints[a], prints[a + step]))
            ends = root[a], root[a + step]
            np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
            while (root != (root := root[root])).any():
                pass
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Read cells in order; the last cell of a batch waits for the next one."""
    rest = [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64)]
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = [np.concatenate([a, b.view(a.dtype)]) for a, b in zip(rest, new, strict=True)]
        last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        yield _forest(*[r[:last] for r in rows], max_bits)
        rest = [r[last:] for r in rows]
    yield _forest(*rest, max_bits)


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect whatever distinct fingerprints are ``max_bits`` or fewer apart.

    A cell with more than ``LARGEST_CELL`` fingerprints is dealt into parts, and every two parts
    are compared in a task of their own.
    """
    cells = prints.mapInArrow(partial(_cells, max_bits=max_bits), "cell long, ones int, fingerprint long")
    large = cut(cells.groupBy("cell").count().where(F.col("count") > LARGEST_CELL)
                .select("cell", F.ceil(F.col("count") * 2 / LARGEST_CELL).cast("int").alias("parts")))
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        cells = (cells.join(large, "cell", "left").withColumn("own", F.coalesce(own, F.lit(0)))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
                 .select(F.when(F.col("parts").isNull(), F.col("cell")).otherwise(
                     F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"),
                     "ones", "fingerprint"))
    return (cells.repartition("cell").sortWithinPartitions("cell", "ones")
            .mapInArrow(partial(_links, max_bits=max_bits), "a long, b long").distinct())


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(_fingerprint, _group, component_id) for the distinct fingerprints of (doc_id, _fingerprint)."""
    distinct = cut(prints.groupBy("_fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(near_fingerprints(distinct.select("_fingerprint"), max_bits))
    labels = (distinct.join(parts, F.col("_fingerprint") == F.col("node"), "left")
              .select("_fingerprint", "first", F.coalesce("component", "_fingerprint").alias("_group")))
    smallest = labels.groupBy("_group").agg(F.min("first").alias("component_id"))
    return labels.drop("first").join(smallest, "_group")


def group_near_copies(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is 16 hex digits, ``component_id`` the smallest doc_id that can be reached
    over documents whose fingerprints differ in ``max_bits`` bits or fewer, itself included.
    Texts without words, null ones too, have fingerprint zero and are linked like any other. A
    component whose ids are all null has a null component_id. Repeated rows stay. An empty table
    gives no rows.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = cut(add_fingerprints(named, "text", ["doc_id"], shingle_words))
    return (rows.join(_groups(rows, max_bits), "_fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Of rows that repeat this id, or where all ids of a group are null, any one stays.
    """
    rows = add_fingerprints(docs, text, docs.columns, shingle_words)
    prints = cut(add_fingerprints(docs, text, [doc_id], shingle_words).withColumnRenamed(doc_id, "doc_id"))
    groups = _groups(prints, max_bits).select("_fingerprint", "_group", F.col("component_id").alias("_first"))
    return (rows.join(groups, "_fingerprint").where(F.col(doc_id).eqNullSafe(F.col("_first")))
            .dropDuplicates(["_group"]).select(*docs.columns))
