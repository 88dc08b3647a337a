"""Odd files are read whole, and stored data survives failures and later runs."""

import pytest

from safetylake import jobs
from safetylake.operators import metrics
from safetylake.plans import export
from safetylake.plans import log as logs


def rows_of(spark, pairs):
    return spark.createDataFrame(pairs, "study_id int, v string")


def test_entries_added_while_a_log_is_shortened_are_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "FILES", 2)
    log, other = (logs.AppendLog(spark, scratch + "/log", "n int") for _ in range(2))
    log.append([(1,)])
    log.append([(2,)])
    add = logs.AppendLog._add

    def interrupted(self, generation, entries):
        """The other writer adds its entry to the old generation just before the new one appears."""
        if self is log and generation == 1 and not log.__dict__.get("met"):
            log.met = True
            add(other, 0, [(3,)])
        add(self, generation, entries)

    monkeypatch.setattr(logs.AppendLog, "_add", interrupted)
    log.append([(4,)])
    assert {r.n for r in log.read().collect()} == {1, 2, 3, 4}


def test_mean_of_values_beyond_decimals(spark):
    labs = spark.createDataFrame([(1, "1", "ALT", 1e40), (1, "1", "ALT", 1.0), (1, "2", "ALT", 1.005), (1, "2", "ALT", 1.005)],
                                 "study_id int, visit_no string, test_code string, result_value double")
    means = {r.visit_no: r.mean_value for r in metrics.lab_mean_by_visit(labs).collect()}
    assert means == {"1": 5e39, "2": 1.01}


def test_export_keeps_outer_blanks(spark, scratch):
    issue = spark.createDataFrame([("lab_rows", 1, 1, "S1", "units", "  U/L ", "why", "warn")],
                                  "source_table string, row_id long, study_id int, subject_id string, "
                                  "column_name string, raw_value string, reason string, action string")
    export.export_issues(issue, scratch + "/issues")
    assert export.read_back_issues(spark, scratch + "/issues").first().raw_value == "  U/L "


@pytest.mark.parametrize("job", ["hys_law_subjects", "lab_summary", "top_lab_tests"])
def test_lab_metrics_do_not_read_subjects(spark, data_dir, job):
    plan = getattr(jobs, job)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "arm#" not in plan and "dob#" not in plan


def test_writing_jobs_update_the_tables_they_are_pointed_at(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = jobs.ingest_landing_files(spark, folder, target=scratch).count()
    assert first > 0 and jobs.ingest_landing_files(spark, folder, target=scratch).count() == first
