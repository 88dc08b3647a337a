"""The study safety report as one nested record per study.

Every section is a per-study DataFrame; they are joined on the study and packed into
structs. Per-site and per-entity lists are gathered with ``collect_list`` per study: their
length is bounded by the number of sites or entities, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import history, metrics
from .layers import Layers


def _nest(df: DataFrame, name: str) -> DataFrame:
    cols = [c for c in df.columns if c != "study_id"]
    return df.select("study_id", F.struct(*cols).alias(name))


def _listed(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c != "study_id"]
    return df.groupBy("study_id").agg(
        F.sort_array(F.collect_list(F.struct(*order, *[c for c in cols if c not in order])))
        .alias(name))


def safety_report(layers: Layers, manifest: DataFrame) -> DataFrame:
    gs, gl, ga, studies = layers.gold_subjects, layers.flagged_labs, layers.gold_aes, layers.studies
    liver = metrics.liver_flag_subjects(gl, studies)
    aes = metrics.ae_summary(ga, studies)
    issues = layers.quality_issues.groupBy("study_id").agg(
        F.count_if(F.col("action") == "reject").alias("rejected_rows_issues"),
        F.count_if(F.col("action") == "warn").alias("warnings"))
    sections = [
        _nest(metrics.study_overview(gs, studies), "overview"),
        _nest(metrics.demographics(gs, studies), "demographics"),
        _listed(metrics.enrollment_by_site(gs), "enrollment", ["site_label"]),
        _nest(metrics.lab_summary(gl, studies), "labs"),
        _listed(metrics.top_lab_tests(gl, 10), "top_lab_tests", ["rank"]),
        _nest(liver, "liver_flags"),
        _nest(aes, "adverse_events"),
        _listed(metrics.site_safety_report(gs, gl, ga, layers.subject_activity), "sites",
                ["site_id"]),
        _nest(metrics.study_risk(liver, aes, gs, studies), "risk"),
        _listed(history.ingest_summary(manifest).where(F.col("file_type").isNotNull()),
                "uploads", ["file_type"]),
        _nest(issues, "data_quality"),
    ]
    out = studies.select("study_id")
    for s in sections:
        out = out.join(s, "study_id", "left")
    return out
