"""Audits, arm comparisons, paging and landed files up to site risk, on rows made up for the tests."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from safetylake import jobs
from safetylake.operators import arms, audit, browse, cohort, metrics, silver
from safetylake.operators.dedup import number_rows
from safetylake.plans.layers import Layers

from helpers import aes, labs, studies, subjects

AS_OF = dt.date(2026, 9, 30)


def subject(row_id, sid, site="S1", sex="M", dob="1990-01-01", arm="Drug A", start="2024-01-01", file=1):
    return (row_id, 1, file, sid, site, sex, dob, arm, start)


def lab(row_id, sid, visit="1", test="ALT", value="10", units="U/L", hi="40", date="2024-01-10", file=2):
    return (row_id, 1, file, sid, visit, test, value, units, None, hi, date)


def ae(row_id, sid, ae_id, name="NAUSEA", severity="MILD", serious="N", date="2024-02-01", file=3):
    return (row_id, 1, file, sid, ae_id, None, name, severity, "Y", serious, date)


@pytest.fixture(scope="module")
def study(spark):
    """Three subjects in two arms, with a repeat, rejected rows and an AE of an unknown subject."""
    bronze = {
        "subject_rows": subjects(spark, [
            subject(1, "P-9"), subject(2, "P-10", site="S2"), subject(3, "P-11", arm="Placebo"),
            subject(4, "p-9 ", site="s 7", dob="01-JAN-1990"), subject(5, "P-12", sex="?", site="S2")]),
        "lab_rows": labs(spark, [
            lab(1, "P-9", value="200"), lab(2, "P-9", value="210"), lab(3, "P-9", test="TBILI", value="9",
                                                                     units="mg/dL", hi="1"),
            lab(4, "P-10", visit="10"), lab(5, "P-10", visit="2"), lab(6, "P-11", value="-1"),
            lab(7, "P-12", value=None), lab(8, "P-10", visit="1", date="2024-01-02")]),
        "ae_rows": aes(spark, [
            ae(1, "P-9", "1", serious="Y"), ae(2, "P-9", "2"), ae(3, "P-10", "1", name="RASH"),
            ae(4, "P-11", "1"), ae(5, "X-1", "1"), ae(6, "P-9", "3", name=None, file=9)]),
        "studies": studies(spark, [1]),
    }
    return Layers(spark, None, "test-key", AS_OF, bronze)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_incidence_counts_a_subject_once_per_term(study):
    got = rows(arms.ae_incidence_by_arm(study.gold_subjects, study.gold_aes), "arm", "term", "n_subjects",
               "n_serious_subjects", "n_events", "n_arm_subjects", "subject_pct")
    assert got == {("DRUG A", "NAUSEA", 1, 1, 2, 2, 50.0), ("DRUG A", "RASH", 1, 0, 1, 2, 50.0),
                   ("PLACEBO", "NAUSEA", 1, 0, 1, 1, 100.0)}


def test_dashboard_counts_per_arm_under_filters(study):
    def charts(**filters):
        board = arms.arm_dashboard(study.gold_subjects, study.flagged_labs, study.gold_aes, **filters)
        return {(r.arm, r.chart, r.label): r.value for r in board.collect()}

    whole = charts()
    assert whole["DRUG A", "cohort_overview", "n_subjects"] == 2
    assert whole["PLACEBO", "cohort_overview", "n_labs"] == 0
    assert whole["DRUG A", "aes_by_site", "S1"] == 2 and whole["DRUG A", "top_ae_terms", "RASH"] == 1
    assert whole["DRUG A", "lab_mean_by_visit", "1"] == 105.0
    assert whole["DRUG A", "liver_flag_rows", "hys_law_rows"] == 1
    alt = charts(test_code="ALT", site_id="S1", severity="SEVERE")
    assert alt["DRUG A", "cohort_overview", "n_aes"] == 0 and alt["DRUG A", "cohort_overview", "n_labs"] == 1
    assert alt["DRUG A", "liver_flag_rows", "tbili_rows"] == 0
    assert alt["DRUG A", "liver_flag_rows", "hys_law_rows"] == 1, "bilirubin counts although filtered out"
    assert alt["PLACEBO", "cohort_overview", "n_subjects"] == 1 and alt["PLACEBO", "cohort_overview", "n_aes"] == 0


def test_metrics_take_filtered_tables(study):
    serious = cohort.filter_aes(study.gold_aes, study.gold_subjects, arm="DRUG A", site_id="S1")
    assert rows(metrics.serious_split(serious), "category", "n_aes") == {("Serious", 1), ("Non-Serious", 1)}
    late = cohort.filter_subjects(study.gold_subjects, date_from="2024-01-02")
    assert metrics.enrollment_by_site(late).isEmpty()
    alt = cohort.filter_labs(study.flagged_labs, study.gold_subjects, "TBILI", date_to="2024-01-10")
    assert rows(metrics.lab_signals_by_test(alt), "test_code", "n_labs") == {("TBILI", 1)}


def test_corrections_lost_to_deduplication(study):
    got = rows(audit.dropped_corrections(study.subjects_annotated, study.labs_annotated, study.aes_annotated),
               "source_table", "row_id", "column_name", "kept_row_id", "kept_value", "dropped_value",
               "kept_rejected")
    assert got == {("subjects", 4, "site_id", 1, "S1", "s 7", False),
                   ("labs", 2, "resultvalue", 1, "200", "210", False)}


def test_corrections_with_repeated_row_ids_and_without_a_study(spark):
    no_study = [(row[0], None, *row[2:]) for row in (lab(5, "P-9", value="1"), lab(6, "P-9", value="2"))]
    bronze = {"subject_rows": subjects(spark, []), "ae_rows": aes(spark, []), "lab_rows": labs(spark, [
        lab(1, "P-9", value="200"), lab(1, "P-9", value="200"), lab(2, "P-9", value="210"), lab(3, "P-9", value=None),
        *no_study])}
    ly = Layers(spark, None, "test-key", AS_OF, bronze)
    for keep_bucket in (False, True):
        annotated = silver.annotate_labs(None, checked=ly.labs_checked, keep_bucket=keep_bucket)
        found = audit.dropped_corrections(ly.subjects_annotated, annotated, ly.aes_annotated)
        got = found.select("row_id", "kept_row_id", "kept_value", "dropped_value").collect()
        assert [tuple(row) for row in got] == [(2, 1, "200", "210")] * 2, "one for each row with the kept id"


def test_every_row_of_a_file_has_one_outcome(spark, study):
    files = spark.createDataFrame([(1, 1, "subjects", 5), (2, 1, "labs", 9), (4, 1, "aes", 0)],
                                  "file_id long, study_id int, file_type string, record_count int")
    got = rows(audit.upload_outcomes(files, study.subjects_annotated, study.labs_annotated, study.aes_annotated),
               "file_id", "record_count", "n_rows", "n_kept", "n_rejected", "n_repeated", "n_warned", "counts_match")
    assert got == {(1, 5, 5, 3, 1, 1, 0, True), (2, 9, 8, 5, 2, 1, 0, False), (3, None, 5, 5, 0, 0, 0, False),
                   (4, 0, 0, 0, 0, 0, 0, True), (9, None, 1, 0, 1, 0, 0, False)}


def test_site_quality_ranks_sites_by_rejected_share(study):
    got = rows(audit.site_data_quality(study.subjects_annotated, study.labs_checked, study.aes_checked),
               "site_id", "source_table", "column_name", "n_rows", "n_rejected", "n_warned", "quality_rank")
    # S1 has P-9 and P-11, S2 has P-10 and P-12; S7 only the repeat of P-9; X-1 has no site.
    assert got == {
        ("S1", None, None, 10, 2, 0, 2), ("S1", "labs", "resultvalue", 4, 1, 0, None),
        ("S1", "aes", "pt_name/pt_code", 4, 1, 0, None),
        ("S2", None, None, 7, 2, 0, 3), ("S2", "labs", "resultvalue", 4, 1, 0, None),
        ("S2", "subjects", "sex", 2, 1, 0, None),
        ("S7", None, None, 1, 0, 0, 1), (None, None, None, 1, 0, 0, None)}


def test_timeline_orders_by_date_then_visit_text(study):
    line = browse.subject_lab_timeline(study.gold_labs)
    ten = line.join(study.silver_subjects.where("subject_id_raw = 'P-10'").select("subject_hash_id"), "subject_hash_id")
    assert rows(ten, "position", "visit_no", "study_day") == {(1, "1", 1), (2, "10", 9), (3, "2", 9)}


def test_preview_pages_follow_the_number_in_the_id(study):
    got = browse.preview_table(study.records("gold_subjects"), ["site_id", "arm"],
                               [*browse.natural_order("_id"), F.col("row_id")], page_size=2)
    assert [(r.position, r.page, r.row_id, r.row["site_id"]) for r in got.orderBy("position").collect()] == [
        (1, 1, 1, "S1"), (2, 1, 2, "S2"), (3, 2, 3, "S1")]


def test_numbering_across_tasks_has_no_gaps(spark):
    many = spark.range(5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), "id")
    got = number_rows(many, ["k"], [F.desc("id")]).toPandas().sort_values("id", ascending=False)
    for _, part in got.groupby("k"):
        assert list(part["position"]) == list(range(1, len(part) + 1))
    assert number_rows(many.where("id < 0"), [], [F.col("id")]).isEmpty()


def test_search_takes_no_character_as_wildcard(spark):
    files = spark.createDataFrame([(1, 1, "labs", "A_01.csv"), (2, 1, "aes", "ab01.csv")],
                                  "file_id long, study_id int, file_type string, original_filename string")
    stored = spark.createDataFrame([(7, 1, "SITEA_0", "HIGH"), (8, 1, "SITE2", "Low")],
                                   "forecast_id long, study_id int, site_id string, predicted_risk_group string")
    assert rows(cohort.search_history(files, stored, "a_0"), "source", "record_id") == {("files", 1), ("predictions", 7)}
    assert rows(cohort.search_history(files, stored, "", file_type="aes", risk_group="high"), "record_id") == {(2,), (7,)}


def test_landed_files_reach_site_risk(spark, scratch):
    """A landed file adds a site; its repeat of a stored subject loses to the stored row."""
    stored = f"{scratch}/stored"
    subjects(spark, [subject(10, "P1")]).write.parquet(f"{stored}/subject_rows.parquet")
    labs(spark, []).write.parquet(f"{stored}/lab_rows.parquet")
    aes(spark, [ae(20, "P1", "1")]).write.parquet(f"{stored}/ae_rows.parquet")
    spark.createDataFrame([], "study_id int, file_hash string").write.parquet(f"{stored}/upload_files.parquet")
    people = "SubjectID,Site,Sex,DOB,Arm,Start Date\nP1,S9,F,1980-01-01,Drug A,2024-01-01\nP2,S2,F,1980-01-01,Drug A,2024-01-01\n"
    events = "SubjectID,AEID,Preferred Term,Severity,Serious,Event Start Date\n" + "".join(
        f"P2,{i},RASH,SEVERE,Y,2024-03-01\n" for i in range(6))
    at = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(1, 1, "subjects", "a.csv", people, at), (2, 1, "aes", "b.csv", events, at)],
                          "landing_id long, study_id int, entity string, file_name string, content string, "
                          "arrived_at timestamp").write.parquet(f"{stored}/landing_files.parquet")
    want = {("S1", 1, 1, 0, "Low"), ("S2", 1, 6, 6, "High")}
    columns = ["site_id", "total_subjects", "total_adverse_events", "total_serious_events", "predicted_risk_group"]
    written = None
    for _ in range(2):  # the second run finds nothing new and writes nothing
        assert rows(jobs.refresh_from_landing(spark, stored, f"{scratch}/out"), *columns) == want
        files = sorted(map(str, pathlib.Path(scratch, "out").rglob("*.parquet")))
        assert written in (None, files)
        written = files
