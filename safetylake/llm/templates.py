"""Benchmark questions in a corpus, also with other numbers, names or units, by templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import product
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut
from safetylake.llm.words import as_bytes, texts

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl dl l gal s sec min h hr mph kmh kph "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet inch inches "
         "gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon gallons "
         "dollar dollars cent cents euro euros degree degrees percent")
KINDS = {"number": 1, "unit": 2, "name": 3}
EDGES = punctuation + "£€¿¡«»“”„‘’…"  # what may stand around a word without being part of it
NUMBER = re.compile("[0-9][0-9.,:/]*$")
FILTER_BITS = 24  # the window filter is 2 MB, however many windows there are
MOST_KNOWN = 200_000  # words a task remembers the code of


def bare(raw: bytes) -> str:
    return raw.decode(errors="ignore").strip(EDGES)


class Codes(dict):
    """Code of a raw word: its hash with the low four bits free for what the word is.

    Bits 0 and 1 hold the placeholder kind, bit 2 is set when the word starts with a capital
    and goes on in lower case, bit 3 when it ends a sentence.
    """

    units = frozenset(UNITS.split())

    def __missing__(self, raw: bytes) -> int:
        if len(self) > MOST_KNOWN:
            self.clear()
        word = bare(raw)
        folded = word.casefold()
        kind = KINDS["number"] if NUMBER.match(word) else KINDS["unit"] if folded in self.units else 0
        capital = word[:1].isupper() and not word.isupper()
        ends = raw.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?", b":")
        code = xxhash.xxh64_intdigest(folded) & ~15 | kind | capital << 2 | ends << 3
        self[raw] = code
        return code


NAMES = ("all", "inside", "none")  # which capitalised words a reading takes for names


def canonical(words: list[bytes], codes: Codes, readings: tuple[str, ...] = NAMES) -> list[tuple[np.ndarray, np.ndarray]]:
    """(code, kind) of each word, in each reading; numbers, units and names of one kind share a code.

    A capitalised word inside a sentence is a name. One that begins a sentence may be a name or not,
    so it is read both ways. Texts in capitals or in lower case show no names; reading ``none`` is for them.
    """
    raw = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    begins = np.concatenate([[True], (raw[:-1] & np.uint64(8)) > 0])[:len(raw)]
    found = []
    for reading in readings:
        kind = (raw & np.uint64(3)).astype(np.int8)
        if reading != "none":
            capital = ((raw & np.uint64(4)) > 0) & (kind == 0)
            kind[capital if reading == "all" else capital & ~begins] = KINDS["name"]
        found.append((np.where(kind > 0, kind.astype(np.uint64), raw >> np.uint64(4) << np.uint64(4)), kind))
    return found


def windows(code: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` codes."""
    total = np.full(max(len(code) - width + 1, 0), width, np.uint64)
    for i in range(width):
        total = (total + code[i:i + len(total)]) * np.uint64(0x9E37_79B9_7F4A_7C15)
        total ^= total >> np.uint64(31)
    return total


def _matches(batches: Iterator[pa.RecordBatch], width: int, shorter: list[int],
             known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(id, key, reading, hash, at, total, slots) of windows; ``slots`` are the words behind placeholders.

    With ``known``, a bit for each hash prefix, only windows that may be in the benchmark are
    passed on, and windows of the widths in ``shorter`` too. Without it, texts are benchmark
    items: all windows are passed on, and an item below ``width`` words is one window. Documents are
    read with and without the names that begin sentences, items also with all names as ordinary words.
    Windows with fewer than two ordinary words say too little and are left out.
    """
    codes = Codes()
    for batch in batches:
        out = [[] for _ in range(7)]
        for number, key, text in zip(batch.column("id"), batch.column("key"), texts(batch.column("text")), strict=True):
            words = text.split()
            readings = canonical(words, codes, NAMES if known is None else NAMES[:2])
            widths = [width, *shorter] if known is not None else [min(width, max(len(words), 1))]
            for (reading, (code, kind)), w in product(enumerate(readings), widths):
                hashes = windows(code, w)
                if known is not None:
                    place = hashes >> np.uint64(64 - FILTER_BITS)
                    at = np.flatnonzero(known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                    if reading:  # what reads the same was passed on before
                        differs = np.concatenate([[0], np.cumsum(kind != readings[0][1])])
                        at = at[differs[at + w] > differs[at]]
                else:
                    at = np.arange(len(hashes))
                plain = np.concatenate([[0], np.cumsum(kind == 0)])
                at = at[plain[at + w] - plain[at] >= min(2, w)]
                for i in at.tolist():
                    slots = [bare(words[i + j]).casefold() for j in np.flatnonzero(kind[i:i + w])]
                    for column, value in zip(out, (number.as_py(), key.as_py(), reading, int(hashes[i].view(np.int64)), i, len(at), slots),
                                             strict=True):
                        column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(),
                                                  pa.list_(pa.string())), strict=True)],
            ["id", "key", "reading", "hash", "at", "total", "slots"])


def _row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart that share an id or have none; rows alike in both are one document."""
    return F.xxhash64(F.col(doc_id).cast("long"), as_bytes(text))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, similarity: float = 0.8,
                         doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, coverage) for every document that holds a benchmark item.

    Numbers, units and names become typed placeholders. Runs of ``width`` such words are joined
    between corpus and benchmark by hash, and an item is found where at least ``similarity`` of
    its runs occur in the document. Runs in the same relative place must fill the slots
    consistently: one value in the item always stands for one value in the document and the
    reverse, or that place does not count. So a question asked with other numbers is found, and
    text that only looks like it is not. Texts in capitals or in lower case do not show their
    names; there an item is found with the names it has.

    Corpus windows first pass a filter of fixed size that holds a bit for each benchmark
    window's hash prefix, so only likely matches are shuffled. Null and empty texts hold
    nothing. Rows with a null or repeated doc_id are documents of their own unless their texts are
    equal too. Items without ordinary words, or below two words, are not looked for.
    """
    found = _find(docs, benchmark, width, similarity, doc_id, item_id, text)
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "coverage")


def _find(docs: DataFrame, benchmark: DataFrame, width: int, similarity: float, doc_id: str, item_id: str,
          text: str) -> DataFrame:
    """(key, doc, item, coverage): what ``find_benchmark_items`` returns, with the key of each row."""
    schema = "id long, key long, reading int, hash long, at int, total int, slots array<string>"
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.lit(0).cast("long").alias("key"),
                             as_bytes(text).alias("text")).distinct()
    items = cut(items.where(F.size(F.split(F.trim(F.col("text").cast("string")), r"\s+")) > 1)
                .mapInArrow(partial(_matches, width=width, shorter=[], known=None), schema)).drop("key")
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bits = (items.groupBy(F.shiftright(place, 6).alias("i"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int)))").alias("b")))
    known = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in bits.collect():
        known[row["i"]] = row["b"]
    sizes = benchmark.select(F.size(F.split(F.trim(F.col(text)), r"\s+")).alias("n")).where(F.col("n").between(2, width - 1))
    shorter = sorted(r["n"] for r in sizes.distinct().collect())

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), _row_key(doc_id, text).alias("key"), as_bytes(text).alias("text"))
    seen = rows.mapInArrow(partial(_matches, width=width, shorter=shorter, known=known.view(np.uint64)), schema)
    met = (seen.select("key", F.col("id").alias("doc"), "hash", F.col("at").alias("there"), F.col("slots").alias("values"))
           .join(items.withColumnRenamed("id", "item"), "hash").withColumn("shift", F.col("there") - F.col("at")))
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("slots").alias("a"), F.col("values").alias("b")))))
    places = (met.groupBy("key", "doc", "item", "reading", "shift")
              .agg(pairs.alias("pairs"), F.collect_set("at").alias("found"), F.max("total").alias("total")))
    one_to_one = ((F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"]))) == F.size("pairs"))
                  & (F.size(F.array_distinct(F.transform("pairs", lambda p: p["b"]))) == F.size("pairs")))
    found = F.size(F.array_distinct(F.flatten(F.collect_set("found"))))
    return (places.where(one_to_one).groupBy("key", "doc", "item", "reading").agg((found / F.max("total")).alias("coverage"))
            .where(F.col("coverage") >= similarity).groupBy("key", "doc", "item").agg(F.max("coverage").alias("coverage")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, similarity: float = 0.8,
                      doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item (see ``find_benchmark_items``)."""
    found = _find(docs, benchmark, width, similarity, doc_id, item_id, text)
    found = found.select(F.col("key").alias("_found")).distinct()
    return docs.join(found, _row_key(doc_id, text) == F.col("_found"), "left_anti")
