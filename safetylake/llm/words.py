"""Reading texts in Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text column, null as empty.

    ``bytes.split()`` breaks at exactly space and 0x09-0x0D, and ``bytes.lower()`` changes A-Z
    only, so words are cut alike in every language.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text, F.lit("")).cast("binary")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The column's values as bytes, null as empty, one at a time so that none is held twice."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def schema_of(df: DataFrame, more: str) -> str:
    """The columns of ``df`` and ``more``, as a schema for a function over its batches."""
    return ", ".join([*(f"`{name}` {kind}" for name, kind in df.dtypes), more])


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts
