"""Reading tables record by record: pages of a table or of the issue log, and a subject's results over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.values import literal_map
from .dedup import number_rows


def natural_order(subject_id: str) -> list[Column]:
    """Sort keys for ids by the number that ends them, whatever its length: P-9 before P-10."""
    digits = F.regexp_replace(F.regexp_extract(subject_id, r"[0-9]+\z", 0), "^0+", "")
    digits = F.coalesce(digits, F.lit(""))
    return [F.length(digits), digits]


def preview_table(rows: DataFrame, columns: list[str], order: list[Column], page_size: int = 100) -> DataFrame:
    """Every row of a table with its position and page within the study.

    ``rows`` holds ``study_id``, ``row_id`` (the bronze row behind the record) and ``columns``, which
    are returned as a map from name to text.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    text = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
    keys = [k.alias(f"_o{i}") for i, k in enumerate(order)]
    shown = rows.select("study_id", "row_id", text.alias("row"), *keys)
    numbered = number_rows(shown, ["study_id"], [F.col(f"_o{i}") for i in range(len(order))])
    page = F.floor((F.col("position") - 1) / page_size) + 1
    return numbered.select("study_id", "position", page.cast("long").alias("page"), "row_id", "row")


def subject_lab_timeline(gl: DataFrame, subject_hash_id: str | None = None) -> DataFrame:
    """Each subject's results of each test in order of date, then visit (as text)."""
    if subject_hash_id:
        gl = gl.where(F.col("subject_hash_id") == subject_hash_id)
    rows = gl.select("study_id", "subject_hash_id", "test_code", "study_day", "result_date", "visit_no",
                     "result_value", "units", "ref_high", "uln_ratio", "safety_signal")
    numbered = number_rows(rows, ["study_id", "subject_hash_id", "test_code"],
                           [F.col("result_date"), F.col("visit_no")])
    return numbered.select("study_id", "subject_hash_id", "test_code", F.col("position").cast("int"),
                           *rows.columns[3:])


def list_issues(issues: DataFrame, bronze: dict[str, DataFrame], uploads: DataFrame,
                page_size: int = 100) -> DataFrame:
    """The issue log as data managers read it: ordered, labelled and paged within each study.

    Every issue comes with its source file and the source record it was found in. ``bronze`` maps
    subjects, labs and aes to their bronze rows. Issues are numbered before they are joined with
    the records, which are long, so only positions are sorted.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one issue")
    order = [F.col(c) for c in ("source_table", "subject_id", "row_id", "column_name")]
    numbered = number_rows(issues, ["study_id"], order)
    records = None
    for source, rows in bronze.items():
        part = rows.select(F.lit(source).alias("source_table"), "row_id", "file_id", F.col("raw_data").alias("row_data"))
        records = part if records is None else records.unionByName(part)
    names = uploads.select("file_id", F.col("original_filename").alias("file_name"))
    shown = lambda c: F.when(F.col(c) == "", "\u2014").otherwise(F.col(c)).alias(c)
    page = F.floor((F.col("position") - 1) / page_size) + 1
    return (numbered.join(records, ["source_table", "row_id"], "left").join(names, "file_id", "left")
            .select("study_id", "position", page.cast("long").alias("page"),
                    F.try_element_at(literal_map(rules.SOURCE_LABELS), F.col("source_table")).alias("source"), "row_id",
                    shown("subject_id"), "column_name", shown("raw_value"), "reason", "action", "file_name", "row_data"))
