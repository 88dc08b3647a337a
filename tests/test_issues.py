from safetylake.operators import cohort, metrics

ROWS = [  # made-up issue rows
    ("labs", 1, 1, "P1", "units", "mg/dL", 'Unrecognised unit "mg/dL" for test_code ALT', "warn"),
    ("labs", 2, 1, "P2", "resultvalue", "-3", "Negative result_value (-3.0) is invalid", "reject"),
    ("labs", 3, 1, "P2", "resultvalue", "-4", "Negative result_value (-4.0) is invalid", "reject"),
    ("aes", 4, 2, "", "subject_id", "", "NULL or empty subject_id", "reject"),
]
SCHEMA = ("source_table string, row_id long, study_id int, subject_id string, column_name string, "
          "raw_value string, reason string, action string")


def test_search_is_case_insensitive_and_filters_exactly(spark):
    issues = spark.createDataFrame(ROWS, SCHEMA)
    assert {r.row_id for r in cohort.search_issues(issues, "MG/dl").collect()} == {1}
    assert {r.row_id for r in cohort.search_issues(issues, "negative", action="reject").collect()} == {2, 3}
    assert {r.row_id for r in cohort.search_issues(issues, "", "aes").collect()} == {4}
    assert cohort.search_issues(issues, "result value").count() == 0
    assert cohort.search_issues(issues).count() == 4


def test_issue_summary_has_reason_rows_and_source_totals(spark):
    issues = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.study_id, r.source_table, r.reason): r.n_issues
           for r in metrics.issue_summary(issues).collect()}
    assert got[(1, "labs", None)] == 3 and got[(2, "aes", None)] == 1
    assert got[(1, "labs", "Negative result_value (-3.0) is invalid")] == 1
    assert len(got) == 6
