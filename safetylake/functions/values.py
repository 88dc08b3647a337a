"""Numbers, vocabularies, units and pseudonyms as built-in column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from .text import col_of, norm_upper, strip

# Finite decimal or exponent notation only: no NaN, inf, hex, 1d/1f suffixes or thousands commas.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: str | Column) -> Column:
    """Trim, drop one leading <, > or ~, and read finite decimal or exponent text; else null."""
    s = F.regexp_replace(strip(c), r"^[<>~]", "")
    v = F.when(s.rlike(_NUMBER), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def literal_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def recode(c: str | Column, codes: dict[str, str], keep_other: bool) -> Column:
    """Look the trimmed upper-cased text up in a vocabulary; other text is kept or nulled."""
    u = norm_upper(c)
    hit = F.try_element_at(literal_map(codes), u)
    return F.coalesce(hit, u) if keep_other else hit


def recode_arm(c: str | Column, arm_rules=None) -> Column:
    """Ordered substring rules on the trimmed upper-cased arm; other text passes through."""
    u = norm_upper(c)
    out = None
    for target, needles in arm_rules or rules.ARM_RULES:
        cond = None
        for n in needles:
            cond = u.contains(n) if cond is None else (cond | u.contains(n))
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return out.otherwise(u)


def unit_key(c: str | Column) -> Column:
    """Trimmed, upper-cased unit with both upper-case mu forms folded to the micro sign."""
    return F.translate(F.upper(strip(c)), "Μμ", "µµ")


def unit_rule_table(spark, standard_units=None, conversions=None) -> DataFrame:
    """The unit catalogue as a small table: (test, unit key, factor, divide, standard unit).

    Its size is fixed by the catalogue (about a hundred rows), never by the data, so joins
    to it are always broadcast.
    """
    std = standard_units or rules.STANDARD_UNITS
    conv = conversions or rules.UNIT_CONVERSIONS
    rows = [(test, key, float(factor), op == "divide", std[test])
            for test, units in conv.items() for key, (factor, op) in units.items()]
    return spark.createDataFrame(
        rows, "_r_test string, _r_unit string, _r_factor double, _r_divide boolean, _r_std string")


def attach_unit_rules(df: DataFrame, test_code: Column, raw_unit: Column, standard_units=None,
                      conversions=None) -> DataFrame:
    """Add the matching conversion rule (or nulls) and whether the test has a standard unit."""
    std = standard_units or rules.STANDARD_UNITS
    rules_df = F.broadcast(unit_rule_table(df.sparkSession, standard_units, conversions))
    keyed = df.withColumn("_u_test", test_code).withColumn("_u_key", unit_key(raw_unit))
    j = keyed.join(rules_df, (keyed["_u_test"] == rules_df["_r_test"])
                   & (keyed["_u_key"] == rules_df["_r_unit"]), "left")
    return j.withColumn("_r_known_test", F.col("_u_test").isin(*std.keys())).drop(
        "_r_test", "_r_unit", "_u_test")


def standardize_unit(raw_unit: Column, values: list[Column]) -> dict[str, Column]:
    """Convert values of a known test to its standard unit, rounded half-even to 4 places.

    Needs the columns of ``attach_unit_rules``. Returns the converted values, the unit to
    store and an ``unknown`` flag: no unit -> kept, '' and flagged; unknown test -> kept, not
    flagged; known test with an unknown unit -> kept and flagged; else converted.
    """
    raw = F.coalesce(strip(raw_unit), F.lit(""))
    no_unit = F.coalesce(F.col("_u_key"), F.lit("")) == ""
    convert = ~no_unit & F.col("_r_factor").isNotNull()
    out = []
    for v in values:
        conv_v = F.when(F.col("_r_divide"), v / F.col("_r_factor")).otherwise(v * F.col("_r_factor"))
        out.append(F.bround(F.when(convert, conv_v).otherwise(v), 4))
    unit = F.when(convert, F.col("_r_std")).otherwise(raw)
    unknown = no_unit | (F.col("_r_known_test") & F.col("_r_factor").isNull())
    return {"values": out, "unit": unit, "unknown": unknown, "given_unit": raw}


def _hmac_pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(c: str | Column, secret: str) -> Column:
    """HMAC-SHA256 (RFC 2104) of the text's UTF-8 bytes, as 64 lower-case hex characters.

    Built from sha2 and binary concatenation so it runs inside whole-stage code generation.
    The pads are plan literals; keep event logs private and set
    spark.sql.redaction.string.regex to hide them from explain output.
    """
    if not secret:
        raise ValueError("a non-empty pseudonymisation secret is required")
    ipad, opad = _hmac_pads(secret)
    inner = F.sha2(F.concat(F.lit(ipad), F.encode(col_of(c), "UTF-8")), 256)
    return F.sha2(F.concat(F.lit(opad), F.unhex(inner)), 256)


def short_pseudonym(c: str | Column) -> Column:
    """First 16 hex characters of the unkeyed SHA-256 of the text's UTF-8 bytes."""
    return F.substring(F.sha2(F.encode(col_of(c), "UTF-8"), 256), 1, 16)
