"""Small bronze tables built by the tests; every value is made up for the test."""

from __future__ import annotations

SUBJECT_COLS = ["row_id", "study_id", "file_id", "subject_id", "site_id", "sex", "dob", "arm",
                "start_date", "raw_data"]
LAB_COLS = ["row_id", "study_id", "file_id", "subject_id", "visitno", "testcode", "resultvalue",
            "units", "reflow", "refhigh", "resultdate", "raw_data"]
AE_COLS = ["row_id", "study_id", "file_id", "subject_id", "ae_id", "pt_code", "pt_name", "severity",
           "related", "serious", "ae_start_date", "raw_data"]


def _df(spark, cols, rows):
    schema = ", ".join(f"{c} {'bigint' if c in ('row_id', 'file_id') else 'int' if c == 'study_id' else 'string'}"
                       for c in cols)
    full = [tuple(r) + (None,) * (len(cols) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def subjects(spark, rows):
    return _df(spark, SUBJECT_COLS, rows)


def labs(spark, rows):
    return _df(spark, LAB_COLS, rows)


def aes(spark, rows):
    return _df(spark, AE_COLS, rows)


def studies(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "study_id int")
