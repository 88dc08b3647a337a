"""CSV exports of the gold layer and of the issue log.

Exports are complete (no row cap), every value is quoted, embedded quotes are doubled and
nulls are empty. Gold tables are written one folder per table and study (``study_id=N``), in
parallel by Spark's partitioned writer; the issue log is one ordered CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.values import literal_map

CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "",
               "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) if c != "study_id" else F.col(c)
                       for c in df.columns])


def export_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Write each table as quoted CSV under ``path/<table>/study_id=<id>/``."""
    for name, df in tables.items():
        (_as_text(df).write.mode("errorifexists").options(**CSV_OPTIONS)
         .partitionBy("study_id").csv(f"{path}/{name}"))


def read_back_tables(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Rows read back from exported CSV: table name, study and the row as a text map."""
    out = None
    for name in names:
        df = (spark.read.options(header="true", quote='"', escape='"', multiLine="true")
              .csv(f"{path}/{name}"))
        cols = [c for c in df.columns if c != "study_id"]
        row = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                                F.array(*[F.col(f"`{c}`").cast("string") for c in cols]))
        part = df.select(F.lit(name).alias("table_name"),
                         F.col("study_id").cast("int").alias("study_id"), row.alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def export_issues(issues: DataFrame, path: str, single_file: bool = True) -> None:
    """The issue log as CSV ordered by source and subject, with source labels.

    The global sort is a range-partitioned shuffle over many tasks. With ``single_file`` its ranges
    are stored (``checkpoint``, which needs a checkpoint folder), and one task only writes them out
    one after the other, as a download needs; without it each range is written by its own task, and
    the part files in name order are the log in order. The log is stored before the sort too, since
    the sort reads its input twice, first to choose the ranges.
    """
    labelled = issues.select(
        "source_table",
        F.try_element_at(literal_map(rules.SOURCE_LABELS), F.col("source_table")).alias("source_label"),
        "row_id", "study_id", "subject_id", "column_name", "raw_value", "reason", "action")
    rows = _as_text(labelled)
    if single_file:
        rows = rows.checkpoint()
    ordered = rows.orderBy("source_table", "subject_id")
    if single_file:
        ordered = ordered.checkpoint().coalesce(1)
    ordered.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_back_issues(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.options(header="true", quote='"', escape='"', multiLine="true").csv(path)
    return df.select("source_table", "source_label", F.col("row_id").cast("long"),
                     F.col("study_id").cast("int"), "subject_id", "column_name", "raw_value",
                     "reason", "action")
