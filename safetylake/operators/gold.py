"""Silver to gold, the site summary and rule-based site predictions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.values import literal_map
from .joins import attach_dimension

SUBJECT_KEY = ["study_id", "subject_hash_id"]


def gold_subjects(silver_subjects: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Analysis-ready subjects: no raw id or birth date; age group and enrolment calendar.

    ``carry`` names further silver columns to keep, here and in the tables below.
    """
    age = F.col("age_at_start")
    return silver_subjects.select(
        "study_id", "subject_hash_id", "site_id", "sex", "age_at_start",
        F.when(age < 30, "YOUNG").when(age <= 50, "MIDDLE").otherwise("SENIOR").alias("age_group"),
        "arm", "start_date",
        F.year("start_date").alias("study_year"),
        F.month("start_date").alias("study_month"),
        *carry,
    )


def flagged_labs(silver_labs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Lab rows with ULN ratio, ALT > 3 x ULN flag and safety signal: all that lab metrics need."""
    hi = F.col("ref_high")
    raw_ratio = F.when(hi > 0, F.col("result_value") / hi)
    flag = (F.col("test_code") == "ALT") & F.coalesce(raw_ratio > 3, F.lit(False))
    flag = F.coalesce(flag, F.lit(False))
    return silver_labs.select(
        *SUBJECT_KEY, "visit_no", "test_code", "result_value", "ref_low", "ref_high",
        "result_status", "result_date", "units",
        F.round(raw_ratio, 4).alias("uln_ratio"),
        flag.alias("alt_3x_uln_flag"),
        F.when(flag, "ALT_CRITICAL").when(F.col("result_status") == "HIGH", "LAB_HIGH")
        .otherwise("NORMAL").alias("safety_signal"),
        *carry,
    )


def gold_labs(silver_labs: DataFrame, silver_subjects: DataFrame,
              carry: Sequence[str] = ()) -> DataFrame:
    """``flagged_labs`` and the study day, the only column that needs the subjects."""
    starts = silver_subjects.select(*SUBJECT_KEY, F.col("start_date").alias("_start"))
    labs = flagged_labs(silver_labs, carry)
    return (attach_dimension(labs, starts, SUBJECT_KEY, "left")
            .select(*labs.columns, F.datediff("result_date", "_start").alias("study_day")))


def gold_aes(silver_aes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """AEs with a severity score and a seriousness/severity signal."""
    serious = F.col("serious_flag") == "Y"
    severe = F.col("severity") == "SEVERE"
    return silver_aes.select(
        *SUBJECT_KEY, "ae_id", "pt_code", "pt_name", "severity", "related", "serious_flag",
        "ae_start_date",
        F.try_element_at(literal_map(rules.SEVERITY_SCORES), F.col("severity"))
        .cast("int").alias("severity_score"),
        F.when(serious & severe, "SERIOUS_SEVERE").when(serious, "SERIOUS")
        .when(severe, "SEVERE_AE").otherwise("NORMAL").alias("safety_signal"),
        *carry,
    )


def per_subject_facts(gold_labs_df: DataFrame, gold_aes_df: DataFrame) -> DataFrame:
    """Lab and AE counts per subject, aggregated before any join with subjects.

    Aggregating first means a subject with very many rows is collapsed by the partial
    aggregate on the map side, and the later join is one row per subject on each side.
    """
    labs = gold_labs_df.groupBy(*SUBJECT_KEY).agg(
        F.count(F.lit(1)).alias("n_labs"),
        F.count_if(F.col("safety_signal") != "NORMAL").alias("n_lab_signals"))
    aes = gold_aes_df.groupBy(*SUBJECT_KEY).agg(
        F.count(F.lit(1)).alias("n_aes"),
        F.count_if(F.col("serious_flag") == "Y").alias("n_serious"),
        F.count_if(F.col("safety_signal") != "NORMAL").alias("n_ae_signals"))
    return labs.join(aes, SUBJECT_KEY, "full")


def subject_activity(gold_subjects_df: DataFrame, gold_labs_df: DataFrame,
                     gold_aes_df: DataFrame) -> DataFrame:
    """Per gold subject: its lab and AE counts, 0 when none; facts of unknown subjects vanish."""
    facts = per_subject_facts(gold_labs_df, gold_aes_df)
    j = gold_subjects_df.select(*SUBJECT_KEY, "site_id").join(facts, SUBJECT_KEY, "left")
    return j.select(*SUBJECT_KEY, "site_id",
                    F.coalesce("n_labs", F.lit(0)).cast("long").alias("n_labs"),
                    F.coalesce("n_aes", F.lit(0)).cast("long").alias("n_aes"),
                    F.coalesce("n_serious", F.lit(0)).cast("long").alias("n_serious"),
                    F.coalesce("n_lab_signals", F.lit(0)).cast("long").alias("n_lab_signals"),
                    F.coalesce("n_ae_signals", F.lit(0)).cast("long").alias("n_ae_signals"))


def site_summary(gold_subjects_df: DataFrame, gold_labs_df: DataFrame,
                 gold_aes_df: DataFrame) -> DataFrame:
    """Per (study, site) of gold subjects: subjects, labs, AEs, serious AEs and AE signals."""
    return summarize_sites(subject_activity(gold_subjects_df, gold_labs_df, gold_aes_df))


def summarize_sites(activity: DataFrame) -> DataFrame:
    """``site_summary`` from the activity of each subject."""
    return activity.groupBy("study_id", "site_id").agg(
        F.count(F.lit(1)).alias("total_subjects"),
        F.sum("n_labs").cast("long").alias("total_lab_tests"),
        F.sum("n_aes").cast("long").alias("total_adverse_events"),
        F.sum("n_serious").cast("long").alias("total_serious_events"),
        F.sum("n_ae_signals").cast("long").alias("total_ae_signal_count"),
    )


def risk_tier(serious, signals):
    return (F.when((serious > 5) | (signals > 3), "High")
            .when((serious > 2) | (signals > 1), "Medium").otherwise("Low"))


def site_predictions(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Rule-based tier, next-period figures and monitoring action per site."""
    subj = F.coalesce("total_subjects", F.lit(0))
    labs = F.coalesce("total_lab_tests", F.lit(0))
    aes = F.coalesce("total_adverse_events", F.lit(0))
    serious = F.coalesce("total_serious_events", F.lit(0))
    signals = F.coalesce("total_ae_signal_count", F.lit(0))
    tier = risk_tier(serious, signals)
    return summary.select(
        "study_id", "site_id",
        F.lit(as_of).cast("date").alias("prediction_date"),
        F.floor(aes.cast("double") * F.lit(1.1)).cast("int").alias("predicted_total_ae"),
        serious.cast("int").alias("predicted_total_serious_events"),
        signals.cast("int").alias("predicted_total_ae_signal_count"),
        F.greatest(F.lit(1), F.floor(subj / F.lit(10))).cast("int").alias("predicted_new_subjects"),
        F.bround(labs.cast("double") / F.greatest(subj, F.lit(1)), 2)
        .alias("predicted_avg_lab_ratio"),
        tier.alias("predicted_risk_group"),
        F.try_element_at(literal_map(rules.MONITORING_ACTIONS), tier).alias("monitoring_action"),
    )
