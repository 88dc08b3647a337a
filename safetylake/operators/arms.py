"""Treatment arms side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import cohort, metrics
from .gold import SUBJECT_KEY


def ae_incidence_by_arm(gs: DataFrame, ga: DataFrame) -> DataFrame:
    """Per arm and adverse-event term: subjects affected, their share of the arm, and events.

    Events are counted per subject before the join with subjects.
    """
    per_subject = ga.groupBy(*SUBJECT_KEY, F.coalesce("pt_name", "pt_code").alias("term")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("serious_flag") == "Y", F.lit(False))).alias("serious"))
    arms = gs.groupBy("study_id", "arm").agg(F.count(F.lit(1)).alias("n_arm_subjects"))
    counts = (per_subject.join(gs.select(*SUBJECT_KEY, "arm"), SUBJECT_KEY)
              .groupBy("study_id", "arm", "term")
              .agg(F.count(F.lit(1)).alias("n_subjects"), F.count_if("serious").alias("n_serious_subjects"),
                   F.sum("n").alias("n_events")))
    return counts.join(arms, ["study_id", "arm"]).select(
        "study_id", "arm", "term", "n_subjects", "n_serious_subjects", "n_events", "n_arm_subjects",
        (F.lit(100.0) * F.col("n_subjects") / F.col("n_arm_subjects")).alias("subject_pct"))


def arm_dashboard(gs: DataFrame, gl: DataFrame, ga: DataFrame, site_id=None, severity=None,
                  test_code=None, date_from=None, date_to=None) -> DataFrame:
    """Totals and charts of every arm of every study, under optional filters, as one long table.

    The pair of study and arm takes the place of the study id, so each metric counts per arm. Facts
    are joined to their subject's arm once and stored (``checkpoint``), as all charts read them.
    """
    pair = F.struct("study_id", "arm")
    arm_of = gs.select(*SUBJECT_KEY, "arm")

    def with_arm(facts: DataFrame) -> DataFrame:
        return facts.join(arm_of, SUBJECT_KEY).withColumn("study_id", pair).drop("arm").checkpoint()

    everyone = gs.withColumn("study_id", pair).checkpoint()
    all_labs = with_arm(gl.select(*SUBJECT_KEY, "visit_no", "test_code", "result_value", "result_date",
                                  "uln_ratio", "alt_3x_uln_flag", "safety_signal"))
    all_aes = with_arm(ga.select(*SUBJECT_KEY, "pt_name", "pt_code", "severity", "serious_flag", "ae_start_date"))
    subjects = cohort.filter_subjects(everyone, site_id, None, date_from, date_to)
    labs = cohort.filter_labs(all_labs, everyone, test_code, site_id, None, date_from, date_to)
    aes = cohort.filter_aes(all_aes, everyone, severity, site_id, None, date_from, date_to)
    groups = everyone.select("study_id").distinct()
    test = test_code or "ALT"

    charts = [
        ("enrollment_by_site", metrics.enrollment_by_site(subjects), "site_label", "n_subjects"),
        ("sex_distribution", metrics.sex_distribution(subjects), "sex_label", "n_subjects"),
        ("age_histogram", metrics.age_histogram(subjects), "bin", "n_subjects"),
        ("aes_by_severity", metrics.aes_by_severity(aes), "severity_label", "n_aes"),
        ("aes_by_site", metrics.aes_by_site(aes, everyone), "site_id", "n_aes"),
        ("ae_timeline", metrics.ae_timeline(aes), "month", "n_aes"),
        ("serious_split", metrics.serious_split(aes), "category", "n_aes"),
        ("top_ae_terms", metrics.top_ae_terms(aes), "term", "n_aes"),
        ("lab_mean_by_visit", metrics.lab_mean_by_visit(labs, test), "visit_no", "mean_value"),
        ("lab_mean_by_month", metrics.lab_mean_by_month(labs, test), "month", "mean_value"),
        ("lab_signals_by_test", metrics.lab_signals_by_test(labs), "test_code", "n_signals"),
        ("lab_signals_by_site", metrics.lab_signals_by_site(labs, everyone), "site_id", "n_signals"),
    ]
    for name, totals in [("cohort_overview", metrics.cohort_overview(subjects, labs, aes, groups)),
                         ("liver_flag_rows", metrics.liver_flag_rows(labs, groups, all_labs))]:
        counts = [c for c in totals.columns if c != "study_id"]
        charts.append((name, totals.unpivot("study_id", counts, "label", "value"), "label", "value"))
    out = None
    for name, chart, label, value in charts:
        rows = chart.select("study_id.study_id", "study_id.arm", F.lit(name).alias("chart"),
                            F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def lab_shift_table(gs: DataFrame, gl: DataFrame) -> DataFrame:
    """Per arm and test: how many subjects moved from each baseline status to each later one.

    The baseline is the last result up to the start of treatment, MISSING without one. Later results
    count as LOW or HIGH if any of them is, perhaps as both, and as NORMAL if all are. Results are
    reduced to one row for each subject and test before the join with subjects.
    """
    status, later = F.col("result_status"), F.col("study_day") > 0
    ever = lambda which: F.max(F.when(later, status == which))
    per_test = gl.where("study_day is not null").groupBy(*SUBJECT_KEY, "test_code").agg(
        F.max_by(F.when(~later, status), F.when(~later, F.struct("result_date", "visit_no"))).alias("baseline"),
        ever("LOW").alias("low"), ever("HIGH").alias("high")).where("low is not null")
    after = F.array_compact(F.array(F.when(F.col("low"), "LOW"), F.when(F.col("high"), "HIGH"),
                                    F.when(~F.col("low") & ~F.col("high"), "NORMAL")))
    tested = per_test.join(gs.select(*SUBJECT_KEY, "arm"), SUBJECT_KEY)
    place = ["study_id", "arm", "test_code"]
    shifts = tested.select(*place, F.coalesce("baseline", F.lit("MISSING")).alias("baseline_status"),
                           F.explode(after).alias("after_status"))
    counts = shifts.groupBy(*shifts.columns).agg(F.count("*").alias("n_subjects"))
    return (counts.join(tested.groupBy(*place).agg(F.count("*").alias("n_tested")), place)
            .withColumn("subject_pct", F.lit(100.0) * F.col("n_subjects") / F.col("n_tested")))


def time_to_serious_ae(gs: DataFrame, gl: DataFrame, ga: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per arm of staying free of serious adverse events, at each event day.

    Subjects without such an event are observed until their last lab result or adverse event. What
    the curve needs of an arm is one row for each day, whatever its number of subjects.
    """
    last_lab = gl.where("study_day >= 0").groupBy(*SUBJECT_KEY).agg(F.max("study_day").alias("lab_day"))
    day = F.datediff("ae_start_date", "start_date")
    ae_days = (ga.groupBy(*SUBJECT_KEY, "ae_start_date").agg(F.max(F.coalesce(F.col("serious_flag") == "Y", F.lit(False))).alias("serious"))
               .join(gs.select(*SUBJECT_KEY, "start_date"), SUBJECT_KEY).withColumn("day", day).where("day >= 0")
               .groupBy(*SUBJECT_KEY).agg(F.min(F.when(F.col("serious"), F.col("day"))).alias("event_day"),
                                          F.max("day").alias("ae_day")))
    ends = gs.join(last_lab, SUBJECT_KEY, "left").join(ae_days, SUBJECT_KEY, "left").select(
        "study_id", "arm", F.col("event_day").isNotNull().alias("event"),
        F.coalesce("event_day", F.greatest("lab_day", "ae_day"), F.lit(0)).alias("day"))
    days = ends.groupBy("study_id", "arm", "day").agg(F.count("*").alias("n"), F.count_if("event").alias("n_events"))
    arm = Window.partitionBy("study_id", "arm")
    at_risk = F.sum("n").over(arm.orderBy(F.desc("day")))
    free = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(arm.orderBy("day"))
    return (days.withColumn("n_at_risk", at_risk).where("n_events > 0").withColumn("event_free", free)
            .select("study_id", "arm", "day", "n_at_risk", "n_events", "event_free"))


# Both stated as DuckDB SQL over the stored tables as views; tests compare the jobs with them.
LAB_SHIFT_TABLE_SQL = f"""{metrics.ALL_GOLD}, days AS (
  SELECT l.*, s.arm, date_diff('day', s.start_date, l.result_date) AS study_day
  FROM gold_labs l JOIN gold_subjects s USING (study_id, id)),
baselines AS (
  SELECT study_id, id, test_code, result_status AS baseline FROM days WHERE study_day <= 0
  QUALIFY row_number() OVER (PARTITION BY study_id, id, test_code ORDER BY result_date DESC, visit_no DESC) = 1),
afters AS (
  SELECT study_id, arm, id, test_code, unnest(CASE WHEN bool_and(result_status = 'NORMAL') THEN ['NORMAL']
         ELSE list(DISTINCT result_status) FILTER (WHERE result_status <> 'NORMAL') END) AS after_status
  FROM days WHERE study_day > 0 GROUP BY study_id, arm, id, test_code),
tested AS (SELECT study_id, arm, test_code, count(DISTINCT id) AS n_tested FROM afters GROUP BY ALL)
SELECT study_id, arm, test_code, coalesce(baseline, 'MISSING') AS baseline_status, after_status,
       count(*) AS n_subjects, n_tested, 100.0::DOUBLE * count(*) / n_tested AS subject_pct
FROM afters LEFT JOIN baselines USING (study_id, id, test_code) JOIN tested USING (study_id, arm, test_code)
GROUP BY study_id, arm, test_code, baseline, after_status, n_tested"""

TIME_TO_SERIOUS_AE_SQL = f"""{metrics.ALL_GOLD}, seen AS (
  SELECT study_id, id, result_date AS day, false AS serious FROM gold_labs
  UNION ALL SELECT study_id, id, ae_start_date, coalesce(serious_flag = 'Y', false) FROM gold_aes),
ends AS (
  SELECT s.study_id, s.arm, s.id, min(date_diff('day', s.start_date, day)) FILTER (WHERE serious) AS event_day,
         coalesce(max(date_diff('day', s.start_date, day)), 0) AS last_day
  FROM gold_subjects s LEFT JOIN seen ON seen.study_id = s.study_id AND seen.id = s.id AND day >= s.start_date
  GROUP BY ALL),
events AS (SELECT study_id, arm, event_day AS day, count(*) AS n_events FROM ends WHERE event_day IS NOT NULL GROUP BY ALL),
risks AS (
  SELECT e.study_id, e.arm, e.day, n_events, count(*) AS n_at_risk
  FROM events e JOIN ends x ON x.study_id = e.study_id AND x.arm = e.arm AND coalesce(x.event_day, x.last_day) >= e.day
  GROUP BY ALL)
SELECT study_id, arm, day::INT AS day, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY study_id, arm ORDER BY day) AS event_free
FROM risks"""
