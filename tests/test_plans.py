"""Plan checks: no row-at-a-time Python, no Cartesian products, pruned and pushed-down scans."""

import re

import pytest

from safetylake import jobs

READ_ONLY_JOBS = [
    "silver_subjects", "silver_labs", "silver_aes", "quality_issues", "silver_duplicate_rows",
    "gold_subjects", "gold_labs", "gold_aes", "subject_activity", "normalize_bronze_dates",
    "flag_above_uln", "extract_payload_fields", "clean_labs_from_payload", "subjects_by_short_pseudonym",
    "filter_subjects", "filter_aes", "filter_labs", "search_issues", "enrollment_by_site",
    "age_histogram", "aes_by_site", "ae_timeline", "lab_mean_by_visit", "lab_signals_by_site",
    "liver_flag_rows", "cohort_overview", "headline_metrics", "filter_values", "study_overview",
    "demographics", "lab_summary", "liver_flag_subjects", "hys_law_subjects", "ae_summary",
    "top_ae_terms", "top_sites", "recent_ae_trend", "approx_distinct_subjects_by_test",
    "issue_summary", "file_history", "ingest_summary", "ingest_readiness", "portfolio_metrics",
    "risk_group_summary", "list_predictions", "parse_landing_csv", "validate_landing_files",
    "new_landing_files", "file_manifest",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_rows_or_products(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.approx_distinct_subjects_by_test(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "raw_data" not in scan and "resultvalue" not in scan


def test_study_filter_reaches_the_scan(spark, data_dir):
    from pyspark.sql import functions as F
    df = jobs.silver_labs(spark, f"{data_dir}/sf0.001").where(F.col("study_id") == 3)
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    pushed = [re.search(r"PushedFilters: \[([^\]]*)\]", s).group(1) for s in scans]
    assert len(pushed) >= 3 and all("EqualTo(study_id,3)" in p for p in pushed)


def test_corrections_shuffle_lab_results_once(spark, data_dir):
    plan = plan_text(jobs.dropped_corrections(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_visit#", plan)) == 1
