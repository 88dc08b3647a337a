"""Cohort filters and searches.

Filters keep all columns of their input, so every metric also works on filtered tables.

Filters are optional and ANDed; an empty value means "no filter" and adds nothing to the
plan, so Catalyst sees only the predicates that apply and pushes them to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .gold import SUBJECT_KEY


def _given(v) -> bool:
    return v is not None and v != ""


def _date_range(c: str, date_from, date_to) -> Column:
    cond = F.lit(True)
    if _given(date_from):
        cond = cond & (F.col(c) >= F.lit(date_from).cast("date"))
    if _given(date_to):
        cond = cond & (F.col(c) <= F.lit(date_to).cast("date"))
    return cond


def _cohort(gs: DataFrame, site_id, arm) -> DataFrame:
    cond = F.lit(True)
    if _given(site_id):
        cond = cond & (F.col("site_id") == site_id)
    if _given(arm):
        cond = cond & (F.col("arm") == arm)
    return gs.where(cond).select(*SUBJECT_KEY)


def filter_subjects(gs: DataFrame, site_id=None, arm=None, date_from: dt.date | str | None = None,
                    date_to: dt.date | str | None = None) -> DataFrame:
    cond = _date_range("start_date", date_from, date_to)
    if _given(site_id):
        cond = cond & (F.col("site_id") == site_id)
    if _given(arm):
        cond = cond & (F.col("arm") == arm)
    return gs.where(cond)


def restrict_to_cohort(facts: DataFrame, gs: DataFrame, site_id=None, arm=None) -> DataFrame:
    """Semi join to the subjects of a site or arm; without either, facts pass unchanged
    (including facts of unknown subjects)."""
    if not (_given(site_id) or _given(arm)):
        return facts
    return facts.join(_cohort(gs, site_id, arm), SUBJECT_KEY, "left_semi")


def filter_aes(ga: DataFrame, gs: DataFrame, severity=None, site_id=None, arm=None,
               date_from=None, date_to=None) -> DataFrame:
    cond = _date_range("ae_start_date", date_from, date_to)
    if _given(severity):
        cond = cond & (F.col("severity") == severity)
    return restrict_to_cohort(ga.where(cond), gs, site_id, arm)


def filter_labs(gl: DataFrame, gs: DataFrame, test_code=None, site_id=None, arm=None,
                date_from=None, date_to=None) -> DataFrame:
    cond = _date_range("result_date", date_from, date_to)
    if _given(test_code):
        cond = cond & (F.col("test_code") == test_code)
    return restrict_to_cohort(gl.where(cond), gs, site_id, arm)


def search_issues(issues: DataFrame, text=None, source_table=None, action=None) -> DataFrame:
    """Case-insensitive substring search over subject, column, raw value and reason, plus
    exact filters on source and action."""
    cond = F.lit(True)
    if _given(text):
        needle = F.lower(F.lit(text))
        hit = F.lit(False)
        for c in ["subject_id", "column_name", "raw_value", "reason"]:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = cond & hit
    if _given(source_table):
        cond = cond & (F.col("source_table") == source_table)
    if _given(action):
        cond = cond & (F.col("action") == action)
    return issues.where(cond).select("source_table", "row_id", "column_name", "reason")


def search_history(files: DataFrame, predictions: DataFrame, text=None, file_type=None,
                   site_id=None, risk_group=None) -> DataFrame:
    """Uploaded files by name and stored predictions by site, in one list.

    ``text`` is a substring in any case. ``file_type`` filters files alone; ``site_id`` (exact) and
    ``risk_group`` (any case) filter predictions alone.
    """
    def matches(c: str) -> Column:
        return F.lower(c).contains(F.lower(F.lit(text))) if _given(text) else F.lit(True)

    files = files.where(matches("original_filename"))
    if _given(file_type):
        files = files.where(F.col("file_type") == file_type)
    predictions = predictions.where(matches("site_id"))
    if _given(site_id):
        predictions = predictions.where(F.col("site_id") == site_id)
    if _given(risk_group):
        predictions = predictions.where(F.lower("predicted_risk_group") == F.lower(F.lit(risk_group)))
    return (files.select(F.lit("files").alias("source"), F.col("file_id").alias("record_id"), "study_id",
                         F.col("original_filename").alias("name"))
            .union(predictions.select(F.lit("predictions"), "forecast_id", "study_id", "site_id")))
