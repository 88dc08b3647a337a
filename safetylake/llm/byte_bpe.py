"""Token ids of texts by byte-level BPE, and the texts' bytes from their ids."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.llm.words import schema_of, texts

# How texts are split before merging; each match is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STEP = 1 << 18  # characters after which a long text is divided at the next safe place
# No match of SPLIT goes from a visible character to a blank one, so a text may be divided there.
SAFE = re.compile(f"(?<=[^{BLANK}])(?=[{BLANK}])")
LONG_BLANK = re.compile(f"[{BLANK}]{{{STEP},}}")


def read_ranks(path: str) -> bytes:
    """A rank file: one line for each token, its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding that splits texts, and one that takes a whole text as one match."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ids, special_tokens={})
                 for name, pattern in (("split", SPLIT), ("whole", r"(?s).+")))


def divide(text: str) -> Iterator[tuple[str, bool]]:
    """(part, is one match) of a text; encoded one by one, the parts give the text's ids.

    A run of blanks before a visible character is a match without its last blank. Very long runs
    are set apart, as looking ahead from each of their characters exhausts the library's stack.
    """
    at = 0
    for run in [*LONG_BLANK.finditer(text), None] if len(text) > STEP else [None]:
        end = run.start() if run else len(text)
        while end - at > STEP and (safe := SAFE.search(text, at + STEP, end)):
            yield text[at:safe.start()], False
            at = safe.start()
        yield text[at:end], False
        if run:
            at = run.end() - (run.end() < len(text))
            yield text[end:at], True


def encode(text: str, ranks: bytes) -> np.ndarray:
    """The ids of one text, without special tokens."""
    split, whole = encodings(ranks)
    ids = [(whole if one else split).encode_to_numpy(part) for part, one in divide(text) if part]
    return np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)


def _encoded(batches: Iterator[pa.RecordBatch], at: int, ranks: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [encode(text.decode(), ranks) for text in texts(batch.column(at))]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "made"])


def _decoded(batches: Iterator[pa.RecordBatch], at: int, ranks: bytes) -> Iterator[pa.RecordBatch]:
    decode = encodings(ranks)[0].decode_bytes
    for batch in batches:
        raw = (decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in batch.column(at))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], [*batch.schema.names, "made"])


def _with(rows: DataFrame, function: Callable, source: str, name: str, kind: str, ranks: bytes) -> DataFrame:
    """``rows`` and the column ``name`` that ``function`` makes of the column ``source``."""
    rows = rows.drop(name)
    plain = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    function = partial(function, at=rows.columns.index(source), ranks=ranks)
    return plain.mapInArrow(function, schema_of(plain, f"made {kind}")).toDF(*rows.columns, name)


def encode_texts(docs: DataFrame, ranks: bytes, *, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of each whole text.

    ``ranks`` is the content of a rank file (see ``read_ranks``), which has a fixed size. Long texts
    are divided where no match can reach across, so neither a very long text nor a very long run of
    blanks exceeds what the library can take, and the ids stay the same. Null and empty texts have
    no ids. A column already named ``ids`` is replaced. All rows stay, repeated ones too; an empty
    table gives an empty one.
    """
    return _with(docs, _encoded, text, ids, "array<int>", ranks)


def decode_ids(tokens: DataFrame, ranks: bytes, *, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``tokens`` with a column ``decoded``: the bytes that the ids of each row stand for.

    They are bytes, not text, since ids cut from a longer list may begin or end within a character.
    Null ids give null, an empty list no bytes, and an unknown id an error. A column already named
    ``decoded`` is replaced.
    """
    return _with(tokens, _decoded, ids, decoded, "binary", ranks)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, batch.column("ids")), pa.int64()),
                                          pa.array(digests, pa.string()), batch.column("decoded_sha256")],
                                         ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(docs: DataFrame, ranks: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): shows that encoding and decoding lose nothing.

    Digests are lower-case hex: of the ids as little-endian unsigned 32-bit integers, and of the
    bytes decoded from them, which equals the digest of the text. Null texts count as empty.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = encode_texts(rows, ranks, ids="ids").select("doc_id", "ids")
    rows = decode_ids(rows, ranks, ids="ids").select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return rows.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
