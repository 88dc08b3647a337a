"""Jobs that work from the raw source payload kept beside each bronze row.

The alternative loader rebuilds columns from the payload by exact key rather than from the
mapped bronze columns. ``json_tuple`` extracts all wanted keys in one parse per row; JSON
null and an absent key both come back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.dates import iso_text, parse_date
from ..functions.text import strip
from ..functions.values import literal_map, short_pseudonym

_FINITE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def payload_fields(df: DataFrame, keys: list[str], payload: str = "raw_data") -> DataFrame:
    """Add one column per exact payload key (prefixed ``p_``)."""
    return df.select("*", F.json_tuple(F.col(payload), *keys).alias(*[f"p_{k}" for k in keys]))


def _empty_if_missing(c: Column) -> Column:
    return F.coalesce(strip(c), F.lit(""))


def extract_payload_fields(ae_rows: DataFrame) -> DataFrame:
    """AE columns rebuilt from the payload; rows without a subject id are skipped."""
    keys = ["subject_id", "ae_id", "pt_code", "pt_name", "severity", "related", "serious",
            "ae_start_dt"]
    p = payload_fields(ae_rows.select("row_id", "study_id", "raw_data"), keys)
    out = p.select(
        "row_id", "study_id",
        F.upper(_empty_if_missing(F.col("p_subject_id"))).alias("subject_id"),
        _empty_if_missing(F.col("p_ae_id")).alias("ae_id"),
        F.upper(_empty_if_missing(F.col("p_pt_code"))).alias("pt_code"),
        _empty_if_missing(F.col("p_pt_name")).alias("pt_name"),
        _empty_if_missing(F.col("p_severity")).alias("severity"),
        _empty_if_missing(F.col("p_related")).alias("related"),
        _empty_if_missing(F.col("p_serious")).alias("serious"),
        F.col("p_ae_start_dt").alias("ae_start_dt"))
    return out.where(F.col("subject_id") != "")


def _ceil_number(c: Column) -> Column:
    s = strip(c)
    v = F.when(s.rlike(_FINITE), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), F.ceil(v)).cast("long")


def subject_payload_ids(subject_rows: DataFrame) -> DataFrame:
    """Distinct (study, id) of the subject payloads, trimmed and upper-cased."""
    p = payload_fields(subject_rows.select("study_id", "raw_data"), ["subject_id"])
    return (p.select("study_id", F.upper(strip("p_subject_id")).alias("id"))
            .where(F.col("id").isNotNull() & (F.col("id") != "")).distinct())


def clean_labs_from_payload(lab_rows: DataFrame, subject_rows: DataFrame) -> DataFrame:
    """Alternative lab cleaning: visit number, enzyme units, integer ceilings, 3 x ULN flag and
    an unkeyed short pseudonym for subjects known from the subject payloads."""
    keys = ["subject_id", "visitno", "testcode", "resultvalue", "units", "reflow", "refhigh",
            "resultdate"]
    p = payload_fields(lab_rows.select("row_id", "study_id", "raw_data"), keys)
    p = p.select("row_id", "study_id",
                 F.upper(_empty_if_missing(F.col("p_subject_id"))).alias("id"),
                 F.upper(_empty_if_missing(F.col("p_testcode"))).alias("test_code"),
                 F.regexp_extract("p_visitno", r"([0-9]+)", 1).alias("_visit_digits"),
                 F.upper(_empty_if_missing(F.col("p_units"))).alias("_unit"),
                 "p_resultvalue", "p_reflow", "p_refhigh", F.col("p_resultdate").alias("result_date"))
    p = p.where((F.col("id") != "") & (F.col("test_code") != ""))
    factor = F.try_element_at(literal_map(rules.ENZYME_UNIT_FACTORS), F.col("_unit"))
    s = strip("p_resultvalue")
    raw_v = F.when(s.rlike(_FINITE), s.try_cast("double"))
    value = F.when(factor.isNotNull(), raw_v * factor).otherwise(raw_v)
    value = F.when(F.abs(value) < F.lit(float("inf")), F.ceil(value)).cast("long")
    known = subject_payload_ids(subject_rows).withColumn("_known", F.lit(True))
    j = p.join(known, ["study_id", "id"], "left")
    out = j.select(
        "row_id", "study_id",
        F.when(F.col("_known"), short_pseudonym("id")).alias("subject_pseudonym"),
        F.when(F.col("_visit_digits") != "", F.col("_visit_digits").try_cast("int"))
        .alias("visit_number"),
        "test_code", value.alias("result_value"),
        _ceil_number(F.col("p_reflow")).alias("ref_low"),
        _ceil_number(F.col("p_refhigh")).alias("ref_high"),
        F.when(factor.isNotNull(), F.lit("U/L")).otherwise(F.col("_unit")).alias("units"),
        "result_date")
    hi = F.col("ref_high")
    v = F.col("result_value")
    flag = F.when(v.isNull() | hi.isNull() | (v == 0) | (hi == 0), F.lit(False)).otherwise(v > 3 * hi)
    return out.withColumn("above_uln_3x", flag)


def subjects_by_short_pseudonym(subject_rows: DataFrame) -> DataFrame:
    """Subjects keyed by an unkeyed short pseudonym; the last row by row id wins."""
    keys = ["subject_id", "site_id", "sex", "arm", "dob", "start_date"]
    p = payload_fields(subject_rows.select("row_id", "study_id", "raw_data"), keys)
    p = p.select("row_id", "study_id",
                 F.upper(_empty_if_missing(F.col("p_subject_id"))).alias("id"),
                 F.upper(_empty_if_missing(F.col("p_site_id"))).alias("site_id"),
                 F.upper(_empty_if_missing(F.col("p_sex"))).alias("sex"),
                 F.upper(_empty_if_missing(F.col("p_arm"))).alias("arm"),
                 F.col("p_dob").alias("dob"), F.col("p_start_date").alias("start_date"))
    p = p.where(F.col("id") != "").withColumn("subject_pseudonym", short_pseudonym("id"))
    # max_by aggregates with a partial (map-side) step, so a much-repeated subject is
    # collapsed before the shuffle.
    last = p.groupBy("study_id", "subject_pseudonym").agg(F.max_by(
        F.struct("site_id", "sex", "arm", "dob", "start_date"), F.col("row_id")).alias("v"))
    return last.select("study_id", "subject_pseudonym", "v.site_id", "v.sex", "v.arm", "v.dob",
                       "v.start_date")


def normalize_bronze_dates(subject_rows: DataFrame, lab_rows: DataFrame,
                           ae_rows: DataFrame) -> DataFrame:
    """Every raw bronze date parsed by the ordered layouts, with its ISO text."""
    def one(df: DataFrame, table: str, column: str) -> DataFrame:
        d = parse_date(column)
        return df.select(F.lit(table).alias("table_name"), "row_id",
                         F.lit(column).alias("column_name"), F.col(column).alias("raw_value"),
                         d.alias("parsed"), iso_text(column, d).alias("iso_text"))
    parts = [one(subject_rows, "subject_rows", "dob"), one(subject_rows, "subject_rows", "start_date"),
             one(lab_rows, "lab_rows", "resultdate"), one(ae_rows, "ae_rows", "ae_start_date")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_above_uln(silver_labs: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Any test above ``multiple`` x its upper limit; false when a value or limit is missing."""
    hi = F.col("ref_high")
    v = F.col("result_value")
    flag = F.when(v.isNull() | hi.isNull() | (hi == 0), F.lit(False)).otherwise(v > F.lit(multiple) * hi)
    return silver_labs.select("study_id", "subject_hash_id", "visit_no", "test_code", "result_date",
                              F.coalesce(flag, F.lit(False)).alias("above_uln"))
