"""What cleaning did to the bronze rows: per file, per site, and to dropped corrections.

All audits read the annotated rows of ``operators.silver``, from which the silver tables and the
issue log are made too, so their counts agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm_code
from .dedup import match_keys, renamed_keys

# Bronze column -> its cleaned value, per source.
CLEANED = {
    "subjects": {"site_id": "_site", "sex": "_sex", "dob": "_dob", "arm": "_arm", "start_date": "_start"},
    "labs": {"resultvalue": "_value", "units": "_units", "reflow": "_ref_low", "refhigh": "_ref_high"},
    "aes": {"pt_code": "_pt_code", "pt_name": "_pt_name", "severity": "_severity", "related": "_related",
            "serious": "_serious", "ae_start_date": "_date"},
}
KEYS = {"subjects": ["study_id", "_id"], "labs": ["study_id", "_id", "_visit", "_test", "_date"],
        "aes": ["study_id", "_id", "_ae_id"]}


def _has(action: str) -> Column:
    return F.exists("_issues", lambda i: i["action"] == action)


def dropped_corrections(subjects: DataFrame, labs: DataFrame, aes: DataFrame) -> DataFrame:
    """Fields in which a row dropped as a repeat differs, once cleaned, from the row kept.

    Each is a possible correction that deduplication lost. ``kept_rejected`` tells that the kept row
    was rejected itself, so that nothing of the record remains.

    Lab results are compared within a window over their fine-grained keys. If ``labs`` has the column
    ``_bucket`` (see ``flag_first``), that takes no shuffle beyond the one of deduplication.
    """
    out = None
    for source, rows in [("subjects", subjects), ("labs", labs), ("aes", aes)]:
        keys, fields = KEYS[source], CLEANED[source]
        kept_columns = [F.col("row_id").alias("kept_row_id"), _has("reject").alias("kept_rejected"),
                        F.struct(*fields, *fields.values()).alias("kept")]
        repeated = (~F.col("is_first") & F.col("_id").isNotNull()
                    & (F.lit(True) if source == "subjects" else F.col("_valid")))
        changes = [F.when(~F.col(cleaned).eqNullSafe(F.col(f"kept.{cleaned}")),
                          F.struct(F.lit(name).alias("column_name"), F.col(f"kept.{name}").alias("kept_value"),
                                   F.col(name).alias("dropped_value")))
                   for name, cleaned in fields.items()]
        if source == "labs":
            same_key = Window.partitionBy(*keys, *[c for c in rows.columns if c == "_bucket"])
            kept = F.collect_list(F.when(F.col("is_first"), F.struct(*kept_columns))).over(same_key)
            keyed = rows.where(F.col("study_id").isNotNull() & F.col("_id").isNotNull())
            pairs = keyed.withColumn("_kept", kept).where(repeated).select("*", F.inline("_kept"))
        else:
            repeats, kept = rows.where(repeated), renamed_keys(rows.where("is_first"), keys, kept_columns)
            pairs = repeats.join(kept, match_keys(repeats, kept, keys, nullable=["_ae_id"]))
        found = (pairs.select("row_id", "study_id", "kept_row_id", "kept_rejected",
                              F.explode(F.array_compact(F.array(*changes))).alias("c"))
                 .select(F.lit(source).alias("source_table"), "row_id", "c.column_name", "study_id",
                         "kept_row_id", "c.kept_value", "c.dropped_value", "kept_rejected"))
        out = found if out is None else out.unionByName(found)
    return out


def upload_outcomes(files: DataFrame, subjects: DataFrame, labs: DataFrame, aes: DataFrame) -> DataFrame:
    """Per uploaded file: its bronze rows by outcome, compared with the manifest's record count.

    A row is kept, rejected, or dropped as a repeat. Files missing from the manifest are listed too.
    """
    rows = None
    for annotated in (subjects, labs, aes):
        part = annotated.select("file_id", F.col("_passed").alias("kept"), _has("reject").alias("rejected"),
                                _has("warn").alias("warned"))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("kept").alias("n_kept"),
        F.count_if("rejected").alias("n_rejected"),
        F.count_if(~F.col("kept") & ~F.col("rejected")).alias("n_repeated"),
        F.count_if("warned").alias("n_warned"))
    names = [c for c in counts.columns if c != "file_id"]
    joined = files.select("file_id", "study_id", "file_type", "record_count").join(counts, "file_id", "full")
    return (joined.fillna(0, names)
            .withColumn("counts_match", F.coalesce(F.col("record_count") == F.col("n_rows"), F.lit(False))))


def site_data_quality(subjects: DataFrame, labs: DataFrame, aes: DataFrame) -> DataFrame:
    """Rejected and warned bronze rows per site and check, with each site's total and quality rank.

    A lab or AE row belongs to the site that its subject's first row names; rows without a known
    site are counted under null. Rows are counted per subject before the join with subjects.
    Totals have no source and column; rank 1 has the smallest share of rejected, then warned rows.
    """
    whole_row = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                 _has("reject").alias("rejected"), _has("warn").alias("warned")))
    per_check = F.transform("_issues", lambda i: F.struct(
        i["column_name"].alias("column_name"), (i["action"] == "reject").alias("rejected"),
        (i["action"] == "warn").alias("warned")))

    def counted(rows: DataFrame, source: str, *keys: str | Column) -> DataFrame:
        checks = rows.select("study_id", *keys, F.explode(F.concat(whole_row, per_check)).alias("c"))
        names = [c for c in checks.columns if c != "c"]
        return (checks.groupBy(*names, F.lit(source).alias("source_table"), "c.column_name")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("c.rejected").alias("n_rejected"),
                     F.count_if("c.warned").alias("n_warned")))

    site = norm_code("site_id").alias("site_id")
    sites = subjects.where("is_first").select("study_id", "_id", site)
    facts = counted(labs, "labs", "_id").unionByName(counted(aes, "aes", "_id"))
    counts = (facts.join(sites, ["study_id", "_id"], "left").drop("_id")
              .unionByName(counted(subjects, "subjects", site))
              .groupBy("study_id", "site_id", "source_table", "column_name")
              .agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_rejected", "n_warned")]))
    # A check is compared with all rows of its source; the rows' own counts then add up to totals.
    is_total = F.col("column_name").isNull()
    of_source = F.max(F.when(is_total, F.col("n_rows"))).over(
        Window.partitionBy("study_id", "site_id", "source_table"))
    table = (counts.withColumn("n_rows", of_source)
             .withColumn("source_table", F.when(~is_total, F.col("source_table")))
             .groupBy("study_id", "site_id", "source_table", "column_name")
             .agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_rejected", "n_warned")]))
    ranked = is_total & F.col("site_id").isNotNull()
    rank = F.rank().over(Window.partitionBy("study_id", ranked).orderBy(
        F.col("n_rejected") / F.col("n_rows"), F.col("n_warned") / F.col("n_rows")))
    return table.withColumn("quality_rank", F.when(ranked, rank))
