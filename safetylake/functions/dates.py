"""Date parsing by an ordered list of layouts.

The rule is one ``coalesce`` of strict ``try_to_date`` calls, one per layout, so the first
layout that reads the whole text as a real calendar date wins (2023-02-30 never matches).
Spark's parser matches month names in any case and needs four year digits.

Each layout is tried only when the text has one of its shapes: the text's shape (digits as
9, letters as a) is computed once by ``translate`` and looked up in each layout's small set
of shapes. This also keeps month and day to one or two digits, which Spark's parser alone
would not, and it matters for speed: a failed parse signals with an exception, so without
the guard a date in the tenth layout would pay for nine failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import BLANK_DATE_TOKENS, DATE_LAYOUTS
from .text import col_of, strip

_DIGIT_WIDTHS = {"yyyy": ["9999"], "MM": ["99"], "dd": ["99"], "HH": ["99"], "mm": ["99"],
                 "ss": ["99"], "M": ["9", "99"], "d": ["9", "99"]}
_TOKENS = ["yyyy", "MMMM", "MMM", "MM", "dd", "HH", "mm", "ss", "M", "d"]
# English month names are 3 to 9 letters long.
_NAME_WIDTHS = {"MMM": ["aaa"], "MMMM": ["a" * n for n in range(3, 10)]}


def shape_of(c: Column) -> Column:
    """The text with every digit written 9 and every ASCII letter a (2023-Jan-05 -> 9999-aaa-99)."""
    return F.translate(c, "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "9" * 10 + "a" * 52)


def layout_shapes(layout: str) -> list[str]:
    """Every shape of text a layout can read: M and d one or two digits, yyyy four."""
    shapes, i = [""], 0
    while i < len(layout):
        for tok in _TOKENS:
            if layout.startswith(tok, i):
                opts = _DIGIT_WIDTHS.get(tok) or _NAME_WIDTHS[tok]
                i += len(tok)
                break
        else:
            ch = layout[i]
            opts = ["a" if ch.isascii() and ch.isalpha() else "9" if ch.isdigit() else ch]
            i += 1
        shapes = [s + o for s in shapes for o in opts]
    return shapes


def _spark_pattern(layout: str) -> str:
    return layout.replace("T", "'T'")


def parse_date(c: str | Column, layouts: list[str] | None = None) -> Column:
    """Parse raw date text: trimmed; blank tokens are null; the first layout that reads the
    whole text as a real calendar date wins; anything else is null."""
    s = strip(c)
    blank = col_of(c).isNull() | F.lower(s).isin(*BLANK_DATE_TOKENS)
    shape = shape_of(s)
    parsed = F.coalesce(*[F.when(shape.isin(*layout_shapes(lay)),
                                 F.try_to_date(s, _spark_pattern(lay)))
                          for lay in (layouts or DATE_LAYOUTS)])
    return F.when(~blank, parsed)


def iso_text(c: str | Column, parsed: Column | None = None) -> Column:
    """The parsed date as yyyy-MM-dd, else the trimmed original text."""
    p = parse_date(c) if parsed is None else parsed
    return F.coalesce(F.date_format(p, "yyyy-MM-dd"), strip(c))
