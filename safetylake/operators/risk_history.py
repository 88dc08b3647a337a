"""Site totals and risk tiers as they stood at each past month end.

A month's snapshot holds the bronze rows loaded by its end, cleaned as if no later row existed.
Snapshots are never built. Rows that one key keeps one after the other are found once, each with
the months in which it is kept; where they begin and end, a site's totals change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import gold, silver

TOTALS = ["total_subjects", "total_adverse_events", "total_serious_events", "total_ae_signal_count"]


def load_month(loaded_at: str = "loaded_at") -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.floor(F.unix_micros(loaded_at) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def kept_rows(rows: DataFrame, keys: list[str], values: list[str], eligible: Column) -> DataFrame:
    """(keys, values, since, until): the rows that each key keeps, and from which month to before which.

    In every month the eligible row with the smallest ``row_id`` so far is kept; ``until`` is null
    for the last. Each month's smallest is found by an aggregate, so a key holds at most one row a
    month when its months are put in order.
    """
    first = F.min(F.when(eligible, F.struct("row_id", *values)))
    by_month = rows.groupBy(*keys, "_month").agg(first.alias("_first")).where("_first is not null")
    months = Window.partitionBy(*keys).orderBy("_month")
    before = F.min("_first.row_id").over(months.rowsBetween(Window.unboundedPreceding, -1))
    return (by_month.withColumn("_before", before)
            .where(F.col("_before").isNull() | (F.col("_first.row_id") < F.col("_before")))
            .select(*keys, "_first.*", F.col("_month").alias("since"), F.lead("_month").over(months).alias("until")))


def _changes(kept: DataFrame) -> DataFrame:
    """Each row's totals added in the month it begins and taken off in the month it ends."""
    at = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
                           F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("at")
    return (kept.select("study_id", "site_id", *TOTALS, at).where("at.month is not null")
            .select("study_id", "site_id", "at.month", *[(F.col(t) * F.col("at.sign")).alias(t) for t in TOTALS]))


def site_risk_history(subject_rows: DataFrame, ae_rows: DataFrame) -> DataFrame:
    """Every site's totals and risk tier at the end of each month in which its study loaded rows.

    ``previous_risk_group`` is the tier at the study's preceding such month, null where the site had no
    subject then. A site has a row for every month in which it has subjects, also without news.
    A subject's events are counted by month before they meet the subject, so a subject
    with very many events is no larger than any other in the join.
    """
    month = load_month().alias("_month")
    subjects = silver.clean_subjects(subject_rows.select("*", month, silver.norm_code("subject_id").alias("_id")))
    complete = F.lit(True)
    for column in ("_site", "_sex", "_dob", "_start", "_arm"):
        complete = complete & F.col(column).isNotNull()
    subjects = (kept_rows(subjects.withColumn("_complete", complete), ["study_id", "_id"], ["_site", "_complete"],
                          F.col("_id").isNotNull())
                .where("_complete").withColumnRenamed("_site", "site_id"))

    carry = ["row_id", "_id", "_month"]
    checked = silver.check_aes(ae_rows.select("*", month), ["_month"]).withColumn("_passed", F.lit(True))
    events = gold.gold_aes(silver.silver_aes(None, "unread", checked, [*carry, "_valid"]), [*carry, "_valid"])
    events = (events.withColumn("serious", (F.coalesce("serious_flag", F.lit("")) == "Y").cast("int"))
              .withColumn("signal", (F.col("safety_signal") != "NORMAL").cast("int")))
    events = kept_rows(events, ["study_id", "_id", "ae_id"], ["serious", "signal"], F.col("_valid"))
    events = events.groupBy("study_id", "_id", "since", "until").agg(
        F.count(F.lit(1)).alias(TOTALS[1]), F.sum("serious").alias(TOTALS[2]), F.sum("signal").alias(TOTALS[3]))

    s, e = subjects.alias("s"), events.alias("e")
    together = (s.join(e, ["study_id", "_id"])
                .select("study_id", "site_id", F.lit(0).alias(TOTALS[0]), *TOTALS[1:],
                        F.greatest("s.since", "e.since").alias("since"), F.least("s.until", "e.until").alias("until"))
                .where("until is null or since < until"))
    alone = subjects.select("study_id", "site_id", F.lit(1).alias(TOTALS[0]), *[F.lit(0).alias(t) for t in TOTALS[1:]],
                            "since", "until")
    changes = (_changes(alone.unionByName(together)).groupBy("study_id", "site_id", "month")
               .agg(*[F.sum(t).alias(t) for t in TOTALS]))

    months = (subject_rows.select("study_id", month).union(ae_rows.select("study_id", month)).distinct()
              .withColumnRenamed("_month", "month"))
    sites = changes.groupBy("study_id", "site_id").agg(F.min("month").alias("_opened"))
    in_order = Window.partitionBy("study_id", "site_id").orderBy("month")
    tier = gold.risk_tier(F.col(TOTALS[2]), F.col(TOTALS[3]))
    return (sites.join(months, "study_id").where("month >= _opened").join(changes, ["study_id", "site_id", "month"], "left")
            .select("study_id", "site_id", "month",
                    *[F.coalesce(F.sum(t).over(in_order), F.lit(0)).cast("long").alias(t) for t in TOTALS])
            .withColumn("predicted_risk_group", F.when(F.col(TOTALS[0]) > 0, tier))
            .withColumn("previous_risk_group", F.lag("predicted_risk_group").over(in_order))
            .where(F.col(TOTALS[0]) > 0))
