"""Text clean-up expressions shared by every cleaning job.

Python's notion of white space (str.isspace) is Unicode-wide, while Spark's trim only removes
the ASCII space. These helpers use a Unicode-aware pattern so no-break spaces and tabs are
treated like spaces, and everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separator controls that Python also counts as space.
_WS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = rf"(?U){_WS}+"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def squash(c: str | Column) -> Column:
    """Remove every white space character."""
    return F.regexp_replace(col_of(c), _WS_RUN, "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def norm_code(c: str | Column) -> Column:
    """Identifier form: no white space at all, upper case, empty as null."""
    return empty_to_null(F.upper(squash(c)))


def norm_upper(c: str | Column) -> Column:
    """Vocabulary form: trimmed, upper case, empty as null."""
    return empty_to_null(F.upper(strip(c)))


def norm_trim(c: str | Column) -> Column:
    """Trimmed text, empty as null."""
    return empty_to_null(strip(c))


def fold_header(c: str | Column) -> Column:
    """Header folding: lower case with everything but letters and digits removed."""
    return F.regexp_replace(F.lower(col_of(c)), r"(?U)[^\p{L}\p{Nd}]", "")


def is_blank_token(c: str | Column, tokens: list[str]) -> Column:
    """True when the trimmed text is null or one of the given tokens, compared in lower case."""
    t = F.lower(strip(c))
    return col_of(c).isNull() | t.isin(*tokens)


def python_float_text(v: str | Column) -> Column:
    """A double written as Python's repr writes it (12.0, -0.5, 1e-05, 1.5e+16).

    Used where a message quotes a parsed number, so the text is the one a reader of the
    source system would recognise.
    """
    v = col_of(v)
    plain = F.regexp_replace(v.cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    java = v.cast("string")  # e.g. 1.0E-5, 1.5E16
    mant = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?)([0-9]+)$", 1)
    mant = F.regexp_replace(mant, r"\.0$", "")
    sign = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?)([0-9]+)$", 2)
    exp = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?)([0-9]+)$", 3)
    sci = F.concat(mant, F.lit("e"), F.when(sign == "-", F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(exp, 2, "0"))
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v == 0, F.when(java.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
            .when((a >= 1e-4) & (a < 1e16), plain)
            .otherwise(sci))
