"""Log probability of texts by prediction by partial matching over byte contexts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut, stored
from safetylake.llm.words import as_bytes, remainder, texts

ORDER = 5  # longest context in bytes; with the symbol it fills six bytes of a long
BLOCK_BYTES = 24 << 20  # text that one task reads at once
PIECE = 1 << 20  # symbols whose grams a task holds at once
TASK_GRAMS = 100_000  # grams whose code lengths one task works out at once
RESTART = (30.0, 300.0, 3000.0)  # words from which a text's own dictionary weighs half
LANGUAGES = 8  # dictionaries: one for each of the largest languages but the last, which all others share


# The trie: a text is read as its words with one blank between them, and contexts reach back over
# blanks to the text's start. The end of a text is the empty word, a blank after a blank.

def line_of(text: bytes) -> bytes:
    """The text's words in order, A-Z in lower case, each with a blank after it."""
    return b" ".join([*text.lower().split(), b""])


def grams(lines: list[bytes], first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(gram, line) for every symbol of every line: its longest context, then the symbol.

    Every line gets a blank before and after it. The top two bytes of a gram hold the context's
    length, the others its bytes. ``first`` and ``last`` bound the symbols, counted over all lines.
    """
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 2)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(ends[-1], ends[-1] if last is None else last)
    one, end = np.searchsorted(ends, first, "right"), np.searchsorted(starts, last)  # lines with such symbols
    near = bytes(7) + b"".join([b" %b " % x for x in lines[one:end]])
    line = np.repeat(np.arange(len(lines)), np.maximum(np.minimum(ends, last) - np.maximum(starts, first), 0))
    place = np.minimum(np.arange(first, last) - starts[line], ORDER)
    # The eight bytes that end with each symbol, as one number.
    code = np.ndarray(last - first, ">i8", near, first - starts[one], (1,)).astype(np.int64)
    code &= (1 << 8 * (place + 1)) - 1
    code |= place << 48
    inner = place > 0
    return code[inner], line[inner]


def _pieces(lines: list[bytes]) -> list[tuple[int, int]]:
    size = sum(map(len, lines)) + 2 * len(lines)
    return [(first, first + PIECE) for first in range(0, size, PIECE)]


def words_of(running: bytes) -> pa.Array:
    """The words of a running text, each with the blank after it, so an end is a lone blank."""
    ends = np.flatnonzero(np.frombuffer(running, np.uint8) == 32) + 1
    cuts = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, cuts, pa.py_buffer(running)])


def word_codes(lines: list[bytes]) -> pa.DictionaryArray:
    """The words of all lines in order, as ``words_of`` cuts them."""
    return words_of(b" ".join([*lines, b""])).dictionary_encode()


def shorten(gram: np.ndarray) -> np.ndarray:
    """The same symbol after a context that is one byte shorter."""
    order = gram >> 48
    return (gram & (1 << 8 * order) - 1) | order - 1 << 48


class Level:
    """Counts of the grams of one context length, and of the contexts they follow."""

    def __init__(self, gram: np.ndarray, n: np.ndarray, shorter: Level | None):
        self.gram, at = np.unique(gram, return_inverse=True)
        self.n = np.bincount(at, n, len(self.gram))
        self.context, at = np.unique(self.gram >> 8, return_inverse=True)
        self.total = np.bincount(at, self.n, len(self.context))
        self.kinds = np.bincount(at, minlength=len(self.context))
        below = shorter.count(shorten(self.gram)) if shorter else np.zeros(len(self.gram))
        self.known = np.bincount(at, below, len(self.context))  # counts of these symbols one level down

    def count(self, gram: np.ndarray) -> np.ndarray:
        return self._find(self.gram, self.n, gram)

    def around(self, gram: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(self._find(self.context, x, gram >> 8) for x in (self.total, self.kinds, self.known))

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0.0)


def code_lengths(gram: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's symbol after its context.

    ``gram`` and ``n`` hold all longest grams for some last two bytes of the context, unseen ones
    with n 0, and ``pairs`` the counts of every byte after every other: all that longer contexts
    do not tell. The longest context is tried first. A symbol seen n times there, in N symbols of
    D kinds, has probability (n - 1/2) / N, which leaves D / 2N for escaping to the context without
    its first byte. There the symbols that the longer context knew are excluded: their counts
    and their number are taken from N and D. After the empty context all bytes are equally likely.
    """
    before, symbol = np.nonzero(pairs)
    tables = [Level(symbol, pairs[before, symbol], None)]
    tables.append(Level(1 << 48 | before << 8 | symbol, pairs[before, symbol], tables[0]))
    seen, counts = gram[n > 0], n[n > 0]
    levels = {}
    for order in range(ORDER, 1, -1):
        here = seen >> 48 == order
        levels[order] = seen[here], counts[here]
        seen = np.concatenate([shorten(seen[here]), seen[~here]])
        counts = np.concatenate([counts[here], counts[~here]])
    tables += [Level(*levels[order], None) for order in range(2, ORDER + 1)]
    for order in range(2, ORDER + 1):
        tables[order] = Level(*levels[order], tables[order - 1])

    cost, at = np.zeros(len(gram)), gram.copy()
    todo, out_n, out_kinds = np.ones(len(gram), bool), np.zeros(len(gram)), np.zeros(len(gram))
    for order in range(ORDER, -1, -1):
        i = np.flatnonzero(todo & (at >> 48 == order))
        count, (total, kinds, known) = tables[order].count(at[i]), tables[order].around(at[i])
        n_left, kinds_left = total - out_n[i], kinds - out_kinds[i]
        usable = (total > 0) & (n_left > 0) & (kinds_left > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.log10(np.where(count > 0, count - 0.5, kinds_left / 2) / n_left)
        cost[i] += np.where(usable, step, 0)
        todo[i] = ~(usable & (count > 0))
        out_n[i], out_kinds[i] = known, kinds
        if order:
            at[i] = shorten(at[i])
    return cost - np.where(todo, np.log10(np.maximum(257 - out_kinds, 1)), 0)


def _costs_with(pairs: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """``code_lengths`` over the rows of one context ending."""
    def costs(rows: pa.Table) -> pa.Table:
        cost = code_lengths(rows.column("gram").to_numpy(), rows.column("n").to_numpy(), pairs)
        return pa.table({"gram": rows.column("gram"), "cost": pa.array(cost, pa.float32())})

    return costs


def dictionary_costs(n: np.ndarray, cost: np.ndarray, tokens: np.ndarray, kinds: np.ndarray,
                     beside: float = 0) -> np.ndarray:
    """log10 probability of words (rows) by the dictionary of each language (columns).

    A dictionary is the longest context of all, a whole word. Escapes are estimated as in the trie:
    a word seen n times, in N words of D kinds, has (n - 1/2) / N, and D / 2N is left for the trie.
    ``beside`` adds so many times the trie's own probability.
    """
    n, tokens, kinds = n.T, tokens[:, None], kinds[:, None]  # numpy is quickest along rows
    total = np.maximum(tokens, 1)
    of_trie = np.where(tokens > 0, kinds / 2 / total, 1.0) + beside
    least = np.maximum(cost, -290.0)  # the trie's probabilities below are too small for a double
    seen = np.maximum(n - 0.5, 0) / total + of_trie * np.exp(np.log(10) * least)
    return (np.log(seen) / np.log(10) + (n == 0) * (cost - least)).T


# Texts: dealt into blocks of bounded size, each of which gets the grams and words it needs.

FACTS = pa.schema([("block", pa.int64()), ("gram", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])


def _read_block(block: pa.Table) -> pa.Table:
    """The distinct longest grams and the distinct words of a block, with their number in training texts."""
    lines = [], []
    for text, held_out in zip(texts(block.column("text")), block.column("held_out").to_pylist(), strict=True):
        lines[held_out].append(line_of(text))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for held_out in (0, 1):
        for first, last in _pieces(lines[held_out]):
            gram, n = np.unique(grams(lines[held_out], first, last)[0], return_counts=True)
            found.append((gram, n * (1 - held_out)))
    gram, n = map(np.concatenate, zip(*found, strict=True))
    gram, at = np.unique(gram, return_inverse=True)
    n = np.bincount(at, n, len(gram)).astype(np.int64)
    words = word_codes([*lines[0], *lines[1]])
    training = sum(line.count(b" ") + 1 for line in lines[0])
    word, times = words.dictionary, np.bincount(words.indices.to_numpy()[:training], minlength=len(words.dictionary))
    number = lambda size: pa.array(np.full(size, block.column("block")[0].as_py(), np.int64))
    return pa.concat_tables([
        pa.table([number(len(gram)), pa.array(gram), pa.nulls(len(gram), pa.binary()), pa.array(n)], schema=FACTS),
        pa.table([number(len(word)), pa.nulls(len(word), pa.int64()), word.cast(pa.binary()), pa.array(times)],
                 schema=FACTS)])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (block, gram or word, values) as a few rows for each block, with the bytes of all its keys and values.

    Blocks need most of the corpus's common words and contexts, which would take one row each.
    """
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= PIECE:
            yield _packed(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size:
        yield _packed(pa.Table.from_batches(waiting))


def _packed(rows: pa.Table) -> pa.RecordBatch:
    block, key, *values = (column.combine_chunks() for column in rows.columns)
    order = np.argsort(block.to_numpy(), kind="stable")
    part, starts = np.unique(block.to_numpy()[order], return_index=True)
    cuts = [*starts, len(order)]
    pieces = lambda x: [x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    key = key.take(pa.array(order))
    keys = (pieces(key.to_numpy()) if key.type == pa.int64() else
            pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), key), b"").cast(pa.binary()))
    values = np.stack([x.to_numpy() for x in values], axis=1)[order]
    return pa.RecordBatch.from_arrays([pa.array(part), pa.array(keys, pa.binary()), pa.array(pieces(values), pa.binary())],
                                      ["part", "keys", "values"])


def text_score(n: np.ndarray, word: np.ndarray, cost: np.ndarray, tokens: np.ndarray, kinds: np.ndarray) -> float:
    """log10 probability of a text from its words' costs in the running text, in order.

    ``n`` holds each word's number in training texts of every language, ``word`` numbers equal
    words alike. A word is foretold half by the contexts before it and half by a dictionary, the
    one that suits the text best, which the text pays for naming.

    Each text also keeps a dictionary of its own. After i words, the next is drawn from it with
    probability i / (i + r), so a word that was seen c times has probability (c + r p) / (i + r). r
    is not known beforehand; a text's probability is the mean over the values in ``RESTART``.
    """
    both = dictionary_costs(n, cost, tokens, kinds, beside=1)
    log_p = both[:, both.sum(axis=0).argmax()] * np.log(10) - np.log(2)
    order, i = np.argsort(word, kind="stable"), np.arange(len(word))
    starts = np.concatenate([[True], np.diff(word[order]) != 0])
    seen = np.empty(len(word))
    seen[order] = i - np.maximum.accumulate(np.where(starts, i, 0))
    again = seen > 0
    seen, p, new = seen[again], np.exp(log_p[again]), log_p[~again]
    scores = [np.log(seen + r * p).sum() + new.sum() + len(new) * np.log(r) - np.log(i + r).sum() for r in RESTART]
    return (np.logaddexp.reduce(scores) - np.log(len(RESTART) * len(tokens))) / np.log(10)


def _unpack(rows: pa.Table) -> tuple[bytes, bytes]:
    return b"".join(rows.column("keys").to_pylist()), b"".join(rows.column("values").to_pylist())


def _score_block(block: pa.Table, facts: pa.Table, tokens: np.ndarray, kinds: np.ndarray, distinct: int) -> pa.Table:
    """Cost every symbol of the block's texts after its context, then every text."""
    of_words = facts.column("of_words")
    known, gram_costs = _unpack(facts.filter(pc.invert(of_words)))
    words, counts = _unpack(facts.filter(of_words))
    gram, symbol_cost = pd.Index(np.frombuffer(known, np.int64)), np.frombuffer(gram_costs, np.float32)
    # One row for each language, as ``dictionary_costs`` reads them.
    by_language = np.frombuffer(counts, np.int64).reshape(-1, len(tokens)).T.astype(float, "C")
    times = by_language.sum(axis=0)
    base_cost = np.log10((times + 0.5) / (tokens.sum() + 0.5 * (distinct + 1)))
    lines = [line_of(text) for text in texts(block.column("text"))]
    sizes = [line.count(b" ") + 1 for line in lines]
    cost, at = np.zeros(sum(sizes) + 1), 0
    for first, last in _pieces(lines):
        asked = grams(lines, first, last)[0]
        ends = (asked & 255) == 32  # a blank ends each word
        word = np.cumsum(ends) - ends
        found = np.bincount(word, symbol_cost[gram.get_indexer(asked)])
        cost[at:at + len(found)] += found
        at += np.count_nonzero(ends)
    codes = word_codes(lines)
    place = pc.index_in(codes.dictionary, words_of(words)).to_numpy()
    all_words, rows, at = place[codes.indices.to_numpy()], [], 0
    for size in sizes:
        word = all_words[at:at + size]
        rows.append((size, np.count_nonzero(times[word]), base_cost[word].sum(),
                     text_score(by_language[:, word].T, word, cost[at:at + size], tokens, kinds)))
        at += size
    n_tokens, n_known, base, score = zip(*rows, strict=True) if rows else ([], [], [], [])
    return pa.table({"doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
                     "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                     "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64())})


def _languages(rows: DataFrame) -> tuple[Column, list[int]]:
    """The number of each row's language, and how many blocks the texts of each number fill."""
    sizes = cut(rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")))
    largest = (sizes.where("lang is not null").orderBy(F.desc("bytes"), "lang").limit(LANGUAGES - 1).collect())
    others = (sizes.agg(F.sum("bytes")).first()[0] or 0) - sum(r["bytes"] for r in largest)
    names = F.array(*[F.lit(r["lang"]) for r in largest]).cast("array<string>")
    number = F.coalesce(F.array_position(names, F.col("lang")), F.lit(0)).cast("int")
    return number, [size // BLOCK_BYTES + 1 for size in (others, *[r["bytes"] for r in largest])]


def score_texts(docs: DataFrame, *, folds: int = 5, held_out: int = 1, doc_id: str = "doc_id",
                text: str = "text", lang: str = "lang") -> DataFrame:
    """Log10 probability of every whole text under a byte-context model of the others.

    Texts are read with A-Z in lower case, as words between blanks and one end. The model learns
    from all texts whose id is not in the fold ``held_out``: a trie of the contexts of up to
    ``ORDER`` bytes before every symbol of the running text, across blanks, with escapes and symbol
    exclusion, so a text's score depends on which words follow each other. Beside it stand
    dictionaries of the languages of the training texts. Each text is scored with the one that
    suits it best, whatever its own ``lang`` says, and with a dictionary of its own that grows as
    it is read (see ``text_score``).

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score (smoothed unigram log10 probability) and score. Null and empty
    texts consist of the end alone. Rows with null or repeated ids count one by one. An empty
    table gives no rows; without training texts all bytes are equally likely. Null and rare
    languages share a dictionary.

    Words and contexts are counted in Spark. What a task needs of these tables, which grow with
    the corpus, is joined to its block of texts by key, so none is sent to every task.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), as_bytes(text).alias("text"),
                       (remainder(F.col(doc_id), folds) == held_out).alias("held_out"),
                       F.col(lang).cast("string").alias("lang"))
    # Texts of one language share most of their words and contexts, so a block of them needs fewer.
    number, blocks = _languages(rows)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.element_at(F.array(*map(F.lit, blocks)), number + 1))
    rows = rows.select("doc_id", "text", "held_out", (part * len(blocks) + number).cast("long").alias("block"))
    read = stored(rows.groupBy("block").applyInArrow(_read_block, "block long, gram long, word binary, n long"))
    needed, found = read.where("gram is not null"), read.where("word is not null")
    of_language = [F.sum(F.when(F.col("block") % len(blocks) == i, F.col("n")).otherwise(0)) for i in range(len(blocks))]
    words = stored(found.groupBy("word").agg(F.array(*of_language).alias("n")))
    counts = [F.col("n")[i] for i in range(len(blocks))]
    size = words.agg(F.count_if(F.exists("n", lambda n: n > 0)).alias("distinct"),
                     F.array(*[F.coalesce(F.sum(n), F.lit(0)) for n in counts]).alias("tokens"),
                     F.array(*[F.count_if(n > 0) for n in counts]).alias("kinds")).first()
    tokens, kinds = np.array(size["tokens"], np.int64), np.array(size["kinds"], np.int64)
    trie = stored(needed.groupBy("gram").agg(F.sum("n").alias("n")))
    pairs = np.zeros((256, 256), np.int64)  # the last context byte and the symbol: 65,536 at most
    for row in trie.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]
    # Contexts that end in the same two bytes need nothing of the others but these pairs.
    ending = F.when(F.shiftright("gram", 48) > 1, F.shiftright("gram", 8).bitwiseAND(0xFFFF)).otherwise(-1)
    costs = (trie.groupBy(F.pmod(F.xxhash64(ending), F.lit(trie.count() // TASK_GRAMS + 1)))
             .applyInArrow(_costs_with(pairs), "gram long, cost float"))
    packed = "part long, keys binary, values binary"
    of_grams = needed.select("block", "gram").join(costs, "gram").select("block", "gram", "cost").mapInArrow(_pack, packed)
    of_words = (found.select("block", "word").join(words, "word")
                .select("block", "word", *[n.alias(f"n{i}") for i, n in enumerate(counts)]).mapInArrow(_pack, packed))
    facts = of_grams.withColumn("of_words", F.lit(False)).unionByName(of_words.withColumn("of_words", F.lit(True)))
    scored = (rows.groupBy("block").cogroup(facts.groupBy("part"))
              .applyInArrow(partial(_score_block, tokens=tokens, kinds=kinds, distinct=size["distinct"]),
                            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
                         "base_score", "score")
