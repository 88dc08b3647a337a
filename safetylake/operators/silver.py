"""Bronze to silver: clean, validate, deduplicate and pseudonymise the three entities.

Each entity is annotated once: every bronze row gets its cleaned values, the first failed
check (reject) and any warnings, and whether it survived deduplication. The silver table,
the issue log and the list of silently dropped repeats are projections of that one frame,
so the three can never disagree.

Order of checks (a reject ends a row's checks, a warning does not):

* subjects: no id -> reject; repeat of an earlier id -> dropped; then one reject issue per
  null site, sex, birth date, start date or arm.
* labs: no id -> reject; blank visit -> numbered; no test -> reject; no or negative value ->
  reject; unknown unit -> warn; no date -> reject; repeat key -> dropped.
* AEs: no id -> reject; no term -> reject; no onset -> reject; unknown severity or
  seriousness -> warn; repeat (subject, AE id) -> dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.dates import parse_date
from ..functions.text import is_blank_token, norm_code, norm_trim, norm_upper, python_float_text, strip
from ..functions.values import (attach_unit_rules, hmac_sha256_hex, parse_number, recode, recode_arm,
                               standardize_unit)
from .dedup import dropped_repeats, flag_first, running_count

ISSUE_COLUMNS = ["source_table", "row_id", "study_id", "subject_id", "column_name", "raw_value",
                 "reason", "action"]

_ISSUE = "struct<column_name:string,raw_value:string,reason:string,action:string>"


def _issue(column: str, raw: Column, reason: Column | str, action: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"),
                    F.coalesce(raw, F.lit("")).alias("raw_value"),
                    (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"),
                    F.lit(action).alias("action"))


def _issues_array(*items: tuple[Column, Column]) -> Column:
    """Array of the issues whose condition holds, in check order."""
    return F.filter(F.array(*[F.when(cond, iss) for cond, iss in items]), lambda x: x.isNotNull())


def _explode_issues(annotated: DataFrame, source: str) -> DataFrame:
    return (annotated.select("row_id", "study_id", "_id", F.explode("_issues").alias("i"))
            .select(F.lit(source).alias("source_table"), "row_id", "study_id",
                    F.coalesce("_id", F.lit("")).alias("subject_id"),
                    "i.column_name", "i.raw_value", "i.reason", "i.action"))


# --------------------------------------------------------------------------- subjects


def clean_subjects(rows: DataFrame) -> DataFrame:
    """Subject rows with their cleaned fields; each row by itself."""
    return rows.select(
        "*",
        norm_code("site_id").alias("_site"),
        recode("sex", rules.SEX_CODES, keep_other=False).alias("_sex"),
        parse_date("dob").alias("_dob"),
        recode_arm("arm").alias("_arm"),
        parse_date("start_date").alias("_start"),
    )


def annotate_subjects(bronze: DataFrame) -> DataFrame:
    b = bronze.select("row_id", "study_id", "file_id", "subject_id", "site_id", "sex", "dob", "arm",
                      "start_date", norm_code("subject_id").alias("_id"))
    with_id = flag_first(b.where(F.col("_id").isNotNull()), ["study_id", "_id"], skew_safe=True,
                         nullable=[])
    a = clean_subjects(with_id)
    checks = [(F.col("is_first") & F.col(c).isNull(),
               _issue(field, F.col(field), rules.REASON_SUBJECT_FIELDS[field], "reject"))
              for field, c in [("site_id", "_site"), ("sex", "_sex"), ("dob", "_dob"),
                               ("start_date", "_start"), ("arm", "_arm")]]
    a = a.withColumn("_issues", _issues_array(*checks))
    a = a.withColumn("_passed", F.col("is_first") & (F.size("_issues") == 0))
    no_id = (b.where(F.col("_id").isNull())
             .withColumn("is_first", F.lit(False)).withColumn("_passed", F.lit(False))
             .withColumn("_issues", F.array(_issue("subject_id", F.col("subject_id"),
                                                   rules.REASON_NO_SUBJECT, "reject"))))
    return a.unionByName(no_id, allowMissingColumns=True)


def silver_subjects(bronze: DataFrame, secret: str, annotated: DataFrame | None = None,
                    carry: Sequence[str] = ()) -> DataFrame:
    """One row per (study, subject): the first row of each id, if its fields are all valid.

    ``carry`` names further columns of the annotated rows to keep, here and in the tables below.
    """
    a = annotated if annotated is not None else annotate_subjects(bronze)
    return a.where("_passed").select(
        "study_id",
        hmac_sha256_hex("_id", secret).alias("subject_hash_id"),
        F.col("_id").alias("subject_id_raw"),
        F.col("_site").alias("site_id"),
        F.col("_sex").alias("sex"),
        F.col("_dob").alias("dob"),
        F.col("_arm").alias("arm"),
        F.col("_start").alias("start_date"),
        F.floor(F.datediff("_start", "_dob") / F.lit(365)).cast("int").alias("age_at_start"),
        *carry,
    )


# --------------------------------------------------------------------------- labs


def check_labs(bronze: DataFrame, standard_units=None, conversions=None) -> DataFrame:
    """Every bronze lab row with its cleaned values, validity and issues (no deduplication)."""
    b = bronze.select("row_id", "study_id", "file_id", "subject_id", "visitno", "testcode", "resultvalue",
                      "units", "reflow", "refhigh", "resultdate",
                      norm_code("subject_id").alias("_id"))
    with_id = b.where(F.col("_id").isNotNull()).withColumn(
        "_blank_visit", is_blank_token("visitno", rules.BLANK_VISIT_TOKENS))
    # Blank visits are numbered by a running count of the subject's blank rows in scan order.
    filled = running_count(with_id.where("_blank_visit"), ["study_id", "_id"], "row_id",
                           "_visit_n").withColumn("_visit", F.col("_visit_n").cast("string"))
    given = with_id.where(~F.col("_blank_visit")).withColumn("_visit", strip("visitno"))
    v = clean_results(filled.drop("_visit_n").unionByName(given), standard_units, conversions)
    no_id = b.where(F.col("_id").isNull()).withColumn("_valid", F.lit(False)).withColumn(
        "_issues", F.array(_issue("subject_id", F.col("subject_id"), rules.REASON_NO_SUBJECT,
                                  "reject")))
    return v.unionByName(no_id, allowMissingColumns=True)


def clean_results(v: DataFrame, standard_units=None, conversions=None) -> DataFrame:
    """Lab rows that have a subject id, with cleaned values, validity and issues; each row by itself."""
    value = parse_number("resultvalue")
    v = attach_unit_rules(v, norm_code("testcode"), F.col("units"), standard_units, conversions)
    unit = standardize_unit(F.col("units"), [value, parse_number("reflow"), parse_number("refhigh")])
    v = v.select("*", norm_code("testcode").alias("_test"), value.alias("_raw_value"),
                 unit["values"][0].alias("_value"), unit["values"][1].alias("_ref_low"),
                 unit["values"][2].alias("_ref_high"), unit["unit"].alias("_units"),
                 unit["unknown"].alias("_unit_unknown"), unit["given_unit"].alias("_given_unit"),
                 parse_date("resultdate").alias("_date"))
    no_test = F.col("_test").isNull()
    no_value = ~no_test & F.col("_raw_value").isNull()
    negative = ~no_test & ~no_value & (F.col("_raw_value") < 0)
    value_ok = ~no_test & ~no_value & ~negative
    unit_warn = value_ok & F.col("_unit_unknown")
    no_date = value_ok & F.col("_date").isNull()
    v = v.withColumn("_issues", _issues_array(
        (no_test, _issue("testcode", F.col("testcode"), rules.REASON_NO_TEST, "reject")),
        (no_value, _issue("resultvalue", F.col("resultvalue"), rules.REASON_NO_VALUE, "reject")),
        (negative, _issue("resultvalue", F.col("resultvalue"),
                          F.format_string(rules.REASON_NEGATIVE_VALUE.replace("{}", "%s"),
                                          python_float_text("_raw_value")), "reject")),
        (unit_warn, _issue("units", F.col("_given_unit"),
                           F.format_string(rules.REASON_UNKNOWN_UNIT.replace("{}", "%s"),
                                           F.col("_given_unit"), F.col("_test")), "warn")),
        (no_date, _issue("resultdate", F.col("resultdate"), rules.REASON_NO_RESULT_DATE,
                         "reject")),
    ))
    return v.withColumn("_valid", value_ok & F.col("_date").isNotNull())


def annotate_labs(bronze: DataFrame, standard_units=None, conversions=None,
                  checked: DataFrame | None = None, keep_bucket: bool = False) -> DataFrame:
    """Checked lab rows plus deduplication: ``is_first`` and ``_passed`` (goes to silver).

    ``keep_bucket``: see ``flag_first``.
    """
    v = checked if checked is not None else check_labs(bronze, standard_units, conversions)
    # Lab keys include visit, test and date, so even a hot subject spreads over many keys:
    # a window is the cheaper keep-first here.
    v = flag_first(v, ["study_id", "_id", "_visit", "_test", "_date"], skew_safe=False,
                   eligible="_valid", keep_bucket=keep_bucket)
    return v.withColumn("_passed", F.col("_valid") & F.col("is_first"))


def silver_labs(bronze: DataFrame, secret: str, annotated: DataFrame | None = None,
                carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned lab results, one per (study, subject, visit, test, date)."""
    a = annotated if annotated is not None else annotate_labs(bronze)
    status = (F.when(F.col("_ref_low").isNotNull() & (F.col("_value") < F.col("_ref_low")), "LOW")
              .when(F.col("_ref_high").isNotNull() & (F.col("_value") > F.col("_ref_high")), "HIGH")
              .otherwise("NORMAL"))
    return a.where("_passed").select(
        "study_id",
        hmac_sha256_hex("_id", secret).alias("subject_hash_id"),
        F.col("_id").alias("subject_id"),
        F.col("_visit").alias("visit_no"),
        F.col("_test").alias("test_code"),
        F.col("_value").alias("result_value"),
        F.col("_ref_low").alias("ref_low"),
        F.col("_ref_high").alias("ref_high"),
        F.col("_units").alias("units"),
        F.col("_date").alias("result_date"),
        status.alias("result_status"),
        (status != "NORMAL").alias("abnormal_flag"),
        (~F.col("_unit_unknown")).alias("unit_validation_flag"),
        F.when(F.col("_unit_unknown"), "UNIT_UNKNOWN").otherwise("VALID").alias("data_quality_flag"),
        *carry,
    )


# --------------------------------------------------------------------------- adverse events


def check_aes(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every bronze AE row with its cleaned values, validity and issues (no deduplication).

    ``carry`` names further bronze columns to keep.
    """
    b = bronze.select("row_id", "study_id", "file_id", "subject_id", "ae_id", "pt_code", "pt_name",
                      "severity", "related", "serious", "ae_start_date", *carry,
                      norm_code("subject_id").alias("_id"))
    a = b.where(F.col("_id").isNotNull()).select(
        "*",
        norm_trim("ae_id").alias("_ae_id"),
        norm_code("pt_code").alias("_pt_code"),
        norm_upper("pt_name").alias("_pt_name"),
        recode("severity", rules.SEVERITY_CODES, keep_other=True).alias("_severity"),
        recode("related", rules.RELATED_CODES, keep_other=True).alias("_related"),
        recode("serious", rules.SERIOUS_CODES, keep_other=False).alias("_serious"),
        parse_date("ae_start_date").alias("_date"),
    )
    no_term = F.col("_pt_code").isNull() & F.col("_pt_name").isNull()
    no_date = ~no_term & F.col("_date").isNull()
    valid = ~no_term & ~no_date
    raw_pt = F.concat(F.coalesce("pt_code", F.lit("")), F.lit("/"), F.coalesce("pt_name", F.lit("")))
    a = a.withColumn("_valid", valid).withColumn("_issues", _issues_array(
        (no_term, _issue("pt_name/pt_code", raw_pt, rules.REASON_NO_TERM, "reject")),
        (no_date, _issue("ae_start_date", F.col("ae_start_date"), rules.REASON_NO_ONSET, "reject")),
        (valid & F.col("_severity").isNull(),
         _issue("severity", F.col("severity"),
                F.format_string(rules.REASON_BAD_SEVERITY.replace("{}", "%s"),
                                F.coalesce("severity", F.lit(""))), "warn")),
        (valid & F.col("_serious").isNull(),
         _issue("serious", F.col("serious"),
                F.format_string(rules.REASON_BAD_SERIOUS.replace("{}", "%s"),
                                F.coalesce("serious", F.lit(""))), "warn")),
    ))
    no_id = b.where(F.col("_id").isNull()).withColumn("_valid", F.lit(False)).withColumn(
        "_issues", F.array(_issue("subject_id", F.col("subject_id"), rules.REASON_NO_SUBJECT,
                                  "reject")))
    return a.unionByName(no_id, allowMissingColumns=True)


def annotate_aes(bronze: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Checked AE rows plus deduplication: ``is_first`` and ``_passed`` (goes to silver)."""
    a = checked if checked is not None else check_aes(bronze)
    # Null AE ids of one subject compare equal, so a subject's id-less AEs form one key:
    # use the skew-safe keep-first.
    a = flag_first(a, ["study_id", "_id", "_ae_id"], skew_safe=True, eligible="_valid",
                   nullable=["_ae_id"])
    return a.withColumn("_passed", F.col("_valid") & F.col("is_first"))


def silver_aes(bronze: DataFrame, secret: str, annotated: DataFrame | None = None,
               carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned adverse events, one per (study, subject, AE id)."""
    a = annotated if annotated is not None else annotate_aes(bronze)
    return a.where("_passed").select(
        "study_id",
        hmac_sha256_hex("_id", secret).alias("subject_hash_id"),
        F.col("_id").alias("subject_id"),
        F.col("_ae_id").alias("ae_id"),
        F.col("_pt_code").alias("pt_code"),
        F.col("_pt_name").alias("pt_name"),
        F.col("_severity").alias("severity"),
        F.col("_related").alias("related"),
        F.col("_serious").alias("serious_flag"),
        F.col("_date").alias("ae_start_date"),
        F.lit("VALID").alias("data_quality_flag"),
        *carry,
    )


# --------------------------------------------------------------------------- issues, repeats


def quality_issues(subjects_annotated: DataFrame, labs_annotated: DataFrame,
                   aes_annotated: DataFrame) -> DataFrame:
    """One row per failed check of any bronze row, with reject or warn action.

    Lab and AE issues do not depend on deduplication, so the checked frames
    (``check_labs``, ``check_aes``) serve as well as the annotated ones and spare the
    deduplication shuffle; subject issues need the annotated frame (only first rows are
    checked further).
    """
    return (_explode_issues(subjects_annotated, "subjects")
            .unionByName(_explode_issues(labs_annotated, "labs"))
            .unionByName(_explode_issues(aes_annotated, "aes")))


def duplicate_rows(subjects_annotated: DataFrame, labs_annotated: DataFrame,
                   aes_annotated: DataFrame) -> DataFrame:
    """Bronze rows dropped silently as repeats, each with the row id kept instead."""
    def dups(a: DataFrame, keys: list[str], eligible: str, source: str,
             nullable: list[str] | None = None) -> DataFrame:
        return (dropped_repeats(a.where(F.col("_id").isNotNull()), keys, eligible=eligible,
                                nullable=nullable or [])
                .select(F.lit(source).alias("source_table"), "row_id", "study_id",
                        "kept_row_id"))
    subjects = subjects_annotated.withColumn("_has_id", F.col("_id").isNotNull())
    return (dups(subjects, ["study_id", "_id"], "_has_id", "subjects")
            .unionByName(dups(labs_annotated, ["study_id", "_id", "_visit", "_test", "_date"],
                              "_valid", "labs"))
            .unionByName(dups(aes_annotated, ["study_id", "_id", "_ae_id"], "_valid", "aes",
                              nullable=["_ae_id"])))


def lab_unit_conversions(labs_annotated: DataFrame) -> DataFrame:
    """How each (study, test, given unit) was handled by unit standardization.

    Counts the lab rows that reached the unit step (they have an id, a test and a usable
    value): ``converted`` to the test's standard unit (including the standard unit itself),
    ``kept`` because the test has no catalogue entry, or ``flagged`` as missing or unknown.
    An audit of the unit catalogue: a frequent flagged unit is a candidate for a new rule.
    """
    reached = labs_annotated.where(F.col("_test").isNotNull() & F.col("_raw_value").isNotNull()
                                   & (F.col("_raw_value") >= 0))
    outcome = (F.when(F.col("_unit_unknown"), "flagged")
               .when(F.col("_r_factor").isNotNull(), "converted").otherwise("kept"))
    return (reached.groupBy("study_id", F.col("_test").alias("test_code"),
                            F.col("_given_unit").alias("given_unit"),
                            F.col("_units").alias("stored_unit"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
