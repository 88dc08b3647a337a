"""Ranked lexical search over an index whose documents are grouped by length.

The index holds blocks of some megabytes of text, each with its own posting lists, ordered by the
documents' length and, within it, by falling frequency (tf). Documents of a block whose lengths give
the same normaliser m form a stratum. The highest tf that a term has in a stratum bounds what it adds
to any score there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safetylake.llm.frames import cut, stored
from safetylake.llm.words import as_bytes, texts

# Terms consist of ASCII letters and digits and all characters beyond ASCII.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_BYTES = 16 << 20  # text in one block; a longer text is a block of its own
NULL_ID = np.iinfo(np.int64).max  # stands for a null doc_id while documents are ordered
MOST_TERMS = 500_000  # (item, term) pairs that one pass over the index looks for
INDEX = ("block long, term binary, documents long, occurrences long, place array<int>, tf array<int>, "
         "doc_id array<long>")


def terms_of(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    return Counter(text.translate(TERMS).split())


# Index

def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _block(number: int, ids: list[int | None], bags: list[Counter]) -> Iterator[pa.RecordBatch]:
    """One row for the documents of a block, the term null and tf their lengths, and one for each term."""
    length = np.array([bag.total() for bag in bags], np.int32)
    yield pa.RecordBatch.from_pylist([{
        "block": number, "term": None, "documents": int(np.count_nonzero(length)), "occurrences": int(length.sum()),
        "place": None, "tf": length.tolist(), "doc_id": ids}], INDEX_SCHEMA)
    coded = pa.array([term for bag in bags for term in bag], pa.binary()).dictionary_encode()
    term = coded.indices.to_numpy()
    tf = np.fromiter((n for bag in bags for n in bag.values()), np.int32, len(term))
    place = np.repeat(np.arange(len(bags), dtype=np.int32), [len(bag) for bag in bags])
    order = np.lexsort((place, -tf, length[place], term))
    sizes = np.bincount(term, minlength=len(coded.dictionary))
    total = np.bincount(term, tf, len(sizes)).astype(np.int64)
    n = len(sizes)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, number)), coded.dictionary, pa.array(sizes), pa.array(total), _lists(place[order], sizes),
         _lists(tf[order], sizes), pa.nulls(n, pa.list_(pa.int64()))], schema=INDEX_SCHEMA)


INDEX_SCHEMA = pa.schema([("block", pa.int64()), ("term", pa.binary()), ("documents", pa.int64()),
                          ("occurrences", pa.int64()), ("place", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32())),
                          ("doc_id", pa.list_(pa.int64()))])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, ids, bags, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
            if bags and size + len(text) > BLOCK_BYTES:
                yield from _block(number, ids, bags)
                number, ids, bags, size = number + 1, [], [], 0
            ids.append(doc_id)
            bags.append(terms_of(text))
            size += len(text)
    if bags:
        yield from _block(number, ids, bags)


def build_index(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """An index of all terms of every whole text, stored as Parquet in the shared folder.

    Each task indexes the texts it reads, so nothing is shuffled and a frequent term is spread over
    all blocks. Null texts have no terms. Repeated rows and null ids are documents of their own.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), as_bytes(text).alias("text"))
    return stored(rows.mapInArrow(_blocks, INDEX))


# Search

class Wanted:
    """The items one pass looks for: for each its terms' numbers and weights, and its best documents so far."""

    def __init__(self, rows: list):
        self.number = {term: i for i, term in enumerate({bytes(r["term"]) for r in rows})}
        items = {}
        for r in rows:
            items.setdefault(r["item_id"], []).append((self.number[bytes(r["term"])], r["weight"]))
        self.terms = {item: np.array(sorted(pairs), np.int64).T for item, pairs in items.items()}


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Strata:
    """Posting lists of one block, cut into runs of equal term, normaliser m and tf."""

    def __init__(self, block: pa.Table, wanted: Wanted, documents: int, occurrences: int):
        listed = block.column("term").is_valid()
        own = block.filter(pc.invert(listed))
        length = own.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
        self.doc_id = own.column("doc_id").combine_chunks().flatten()
        normaliser = 50 + 50 * length * documents // occurrences
        m, stratum = np.unique(normaliser, return_inverse=True)
        self.sizes = np.bincount(stratum)

        rows = block.filter(listed)
        number = np.array([wanted.number[t] for t in rows.column("term").to_pylist()], np.int64)
        lists = rows.column("place").combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self.place, tf = lists.flatten().to_numpy(), rows.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
        row, at = np.repeat(np.arange(len(sizes)), sizes), stratum[self.place]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (np.diff(row) != 0) | (np.diff(at) != 0) | (np.diff(tf) != 0)
        edges = np.flatnonzero(new)
        self.start, self.length = edges[:-1], np.diff(edges)
        self.stratum, tf = at[self.start], tf[self.start]
        self.impact = 1_000_000_000 * tf // (1000 * tf + 20 * m[self.stratum])  # once for each tf of a stratum
        self.first = np.ones(len(tf), bool)  # a term's first run in its stratum
        self.first[1:] = (np.diff(row[self.start]) != 0) | (np.diff(self.stratum) != 0)
        # Several lengths may share a stratum, so the highest tf can stand in any of a term's runs there.
        self.highest = np.zeros_like(self.impact)
        if len(tf):
            self.highest[self.first] = np.maximum.reduceat(self.impact, np.flatnonzero(self.first))
        runs = np.bincount(row[self.start], minlength=len(sizes))
        self.runs = np.zeros((2, len(wanted.number)), np.int64)  # where each wanted term's runs begin, and their number
        self.runs[:, number] = np.cumsum(runs) - runs, runs

    def _scores(self, run: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Of every document; sums of whole numbers below 2**53, so exact."""
        at = _expand(self.start[run], self.length[run])
        return np.bincount(self.place[at], np.repeat(gain, self.length[run]), len(self.doc_id))

    def search(self, terms: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(place, score) of documents that may be among the best ``k``, given that ``least`` is needed.

        The strata with the highest bounds are visited first, until they hold ``k`` documents. The
        others are visited if their bound reaches the k-th best score that was found.
        """
        begin, count = self.runs[:, terms[0]]
        run, weight = _expand(begin, count), np.repeat(terms[1], count)
        if not len(run):
            return np.zeros(0, np.int64), np.zeros(0)
        gain, top = self.impact[run] * weight, self.first[run]
        bound = np.bincount(self.stratum[run[top]], self.highest[run[top]] * weight[top], len(self.sizes))
        order = np.argsort(-bound)
        early = np.zeros(len(bound), bool)
        early[order[:np.searchsorted(np.cumsum(self.sizes[order]), k) + 1]] = True
        score = 0
        for visit in (early, ~early):
            here = (visit & (bound >= max(least, 1)))[self.stratum[run]]
            score = score + self._scores(run[here], gain[here])
            if np.count_nonzero(score) >= k:
                least = max(least, np.partition(score, -k)[-k])
        found = np.flatnonzero(score >= max(least, 1))
        return found, score[found]


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches ordered by block."""
    held = []
    for batch in batches:
        number = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(number)]
        for start, end in zip(edges, edges[1:]):
            if held and end > start and held[-1].column("block")[0].as_py() != number[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _best(batches: Iterator[pa.RecordBatch], wanted: Wanted, k: int, documents: int,
          occurrences: int) -> Iterator[pa.RecordBatch]:
    """Each item's ``k`` best documents among the blocks of one task."""
    best = {item: (np.zeros(0), np.zeros(0, np.int64)) for item in wanted.terms}
    for block in _by_block(batches):
        strata = Strata(block, wanted, documents, occurrences)
        ids = strata.doc_id.fill_null(NULL_ID).to_numpy()
        for item, terms in wanted.terms.items():
            score, doc_id = best[item]
            place, new = strata.search(terms, k, score[k - 1] if len(score) == k else 0)
            if len(place):
                score, doc_id = np.concatenate([score, new]), np.concatenate([doc_id, ids[place]])
                order = np.lexsort((doc_id, -score))[:k]
                best[item] = score[order], doc_id[order]
    if best:
        score, doc_id = map(np.concatenate, zip(*best.values(), strict=True))
        item = [item for item, (scores, _) in best.items() for _ in scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(doc_id, mask=doc_id == NULL_ID), pa.array(score.astype(np.int64))],
            ["item_id", "doc_id", "score"])


def search(index: DataFrame, items: DataFrame, *, k: int = 50, item_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that rank highest for each item.

    A term weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))), for N documents with terms of which df
    hold it. A document of n terms has the normaliser m = 50 + 50 n N div L, where L counts the terms
    of all. Its score is the sum of w ((10^9 tf) div (1000 tf + 20 m)) over the item's distinct terms;
    only scores above 0 are ranked, ties by ascending doc_id, null last.

    Rows that share an item_id are one item. Items without terms, or whose terms occur nowhere, have
    no rows. Items are looked for in passes of at most ``MOST_TERMS`` terms, whose size is thus
    bounded in every task; each task reads its blocks in turn and returns ``k`` rows for each item.
    """
    whole = index.where("term is null").agg(F.sum("documents"), F.sum("occurrences")).first()
    documents, occurrences = whole[0] or 0, whole[1] or 1
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), as_bytes(text).alias("text"))
    asked = cut(asked.mapInArrow(_item_terms, "item_id long, term binary").distinct())
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.sum("documents") + 1)))
    passes = asked.count() // MOST_TERMS + 1
    found = None
    for number in range(passes):
        terms = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        postings = index.join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")
        wanted = Wanted(terms.join(postings.groupBy("term").agg(weight.alias("weight")), "term").collect())
        blocks = postings.unionByName(index.where("term is null")).repartition("block").sortWithinPartitions("block")
        rows = blocks.mapInArrow(partial(_best, wanted=wanted, k=k, documents=documents, occurrences=occurrences),
                                 "item_id long, doc_id long, score long")
        found = rows if found is None else found.union(rows)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(item, term) for item, text in zip(batch.column("item_id").to_pylist(), texts(batch.column("text")),
                                                    strict=True) for term in terms_of(text)]
        item, term = zip(*pairs, strict=True) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(term, pa.binary())], ["item_id", "term"])


# What a search over whole tables returns, for documents (doc_id, text) and benchmark (item_id, text).
RANKED_SEARCH_SQL = r"""
with words as (
  select 'd' as kind, doc_id as id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term from documents
  union all
  select 'b', item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) from benchmark
), tf as (select id, term, count(*) as tf from words where kind = 'd' group by all),
sizes as (select id, sum(tf)::bigint as n from tf group by id),
totals as (select count(*) as docs, sum(n)::bigint as terms from sizes),
weights as (
  select term, floor(1000 * ln((2 * docs + 2)::double / (2 * count(*) + 1)))::bigint as w
  from tf, totals group by term, docs
), scores as (
  select q.id as item_id, tf.id as doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::bigint as score
  from (select distinct id, term from words where kind = 'b') q
  join tf using (term) join weights using (term) join sizes on sizes.id = tf.id, totals
  group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 50
"""
