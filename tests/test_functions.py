import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from safetylake.functions.dates import iso_text, parse_date
from safetylake.functions.text import norm_code, python_float_text
from safetylake.functions.values import (attach_unit_rules, hmac_sha256_hex, parse_number, recode,
                                         recode_arm, short_pseudonym, standardize_unit)
from safetylake import rules


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_date_layouts_in_order(spark):
    cases = {
        "2024-01-15": dt.date(2024, 1, 15), "2024-1-5": dt.date(2024, 1, 5),
        "02-03-2024": dt.date(2024, 3, 2),      # d-M-yyyy before M-d-yyyy
        "02/03/2024": dt.date(2024, 2, 3),      # M/d/yyyy before d/M/yyyy
        "24/01/1984": dt.date(1984, 1, 24),     # only d/M/yyyy reads it
        "2023-02-30": None, "20240105": dt.date(2024, 1, 5), "01-Apr-2021": dt.date(2021, 4, 1),
        "1-april-2021": dt.date(2021, 4, 1), "Jan 16 2023": dt.date(2023, 1, 16),
        "01 Dec 2023": dt.date(2023, 12, 1), "July 05, 2020": dt.date(2020, 7, 5),
        "May 01, 2020": dt.date(2020, 5, 1), "01.10.2020": dt.date(2020, 10, 1),
        "2020.10.01": dt.date(2020, 10, 1), "1940-09-16T08:53:00": dt.date(1940, 9, 16),
        "1940-09-16T25:53:00": None, " 1942-11-02 ": dt.date(1942, 11, 2), "2024": None,
        "2024-001-05": None, "nan": None, "NaT": None, "N/A": None, "": None, None: None,
        "UNK-UNK-2020": None, "2024-13-40": None,
    }
    df = one_col(spark, list(cases)).select("v", parse_date("v").alias("d"))
    got = {r.v: r.d for r in df.collect()}
    assert got == cases


def test_iso_text_keeps_unreadable_text(spark):
    df = one_col(spark, ["15/02/2023", " junk ", None]).select(iso_text("v").alias("t"))
    assert [r.t for r in df.collect()] == ["2023-02-15", "junk", None]


def test_numbers(spark):
    cases = {"<5": 5.0, "~1.2": 1.2, ">500": 500.0, "<=5": None, "1,200": None, "NAN": None,
             "inf": None, "1d": None, " 12.5 ": 12.5, "-3": -3.0, "1e3": 1000.0, "1e999": None,
             "": None, None: None}
    df = one_col(spark, list(cases)).select("v", parse_number("v").alias("x"))
    assert {r.v: r.x for r in df.collect()} == cases


def test_identifiers_lose_all_white_space(spark):
    df = one_col(spark, ["hx -0001 ", "\t", None, " ab c "]).select(norm_code("v").alias("x"))
    assert [r.x for r in df.collect()] == ["HX-0001", None, None, "ABC"]


def test_vocabularies(spark):
    df = one_col(spark, ["Grade 5", "Grade IV", " mild ", "", None]).select(
        recode("v", rules.SEVERITY_CODES, keep_other=True).alias("x"))
    assert [r.x for r in df.collect()] == ["SEVERE", "GRADE IV", "MILD", None, None]
    df = one_col(spark, ["Placebo 200", "Follow-up", "Drug B", "pbo"]).select(recode_arm("v").alias("x"))
    assert [r.x for r in df.collect()] == ["BLUMETINIB 200MG QD", "BLUMETINIB 100MG QD", "DRUG B",
                                          "PLACEBO"]
    df = one_col(spark, ["yes", "?", "0"]).select(
        recode("v", rules.SERIOUS_CODES, keep_other=False).alias("x"))
    assert [r.x for r in df.collect()] == ["Y", None, "N"]


def test_unit_conversion(spark):
    rows = [("CREAT", "88.4", "µmol/L"), ("CREAT", "88.4", "μmol/L"), ("ALT", "2", "µkat/L"),
            ("GLUC", "5", "mmol/L"), ("ALT", "120", "mg/dL"), ("HGB", "12.5", None),
            ("LDH", "200", "U/L"), ("RBC", "4500000", "cells/uL")]
    df = spark.createDataFrame(rows, "t string, v string, u string")
    df = attach_unit_rules(df, F.col("t"), F.col("u"))
    u = standardize_unit(F.col("u"), [parse_number("v")])
    got = [(r.x, r.unit, r.unknown) for r in df.select(
        u["values"][0].alias("x"), u["unit"].alias("unit"), u["unknown"].alias("unknown")).collect()]
    assert got == [(1.0, "mg/dL", False), (1.0, "mg/dL", False), (120.0, "U/L", False),
                   (90.0, "mg/dL", False), (120.0, "mg/dL", True), (12.5, "", True),
                   (200.0, "U/L", False), (4.5, "x10^12/L", False)]


def test_hmac_matches_python(spark):
    secret = "test-key"
    ids = ["P001", "HX-00000000", "Ü-42"]
    df = one_col(spark, ids).select(hmac_sha256_hex("v", secret).alias("h"))
    want = [hmac.new(secret.encode(), i.encode(), "sha256").hexdigest() for i in ids]
    assert [r.h for r in df.collect()] == want
    assert want[0] == "d6991bbbe8554b0a2edc1afe4a552b3a532f9a4bcc5949e31cfcbfc96ea002be"
    long_key = "k" * 100
    df = one_col(spark, ids).select(hmac_sha256_hex("v", long_key).alias("h"))
    assert [r.h for r in df.collect()] == [
        hmac.new(long_key.encode(), i.encode(), "sha256").hexdigest() for i in ids]


def test_short_pseudonym(spark):
    df = one_col(spark, ["P001"]).select(short_pseudonym("v").alias("p"))
    assert df.first().p == "df1e40051eff4bcf" == hashlib.sha256(b"P001").hexdigest()[:16]


def test_float_text_like_python(spark):
    vals = [-12.0, -0.5, -1e-05, -123456789.0, -1.5e16, -0.0001, -3.14159]
    df = one_col(spark, vals, "double").select(python_float_text("v").alias("t"))
    assert [r.t for r in df.collect()] == [repr(v) for v in vals]
