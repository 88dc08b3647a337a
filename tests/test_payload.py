"""Jobs over the raw payloads, stored predictions and layers, worked out by hand on rows made up for the tests."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from safetylake import jobs
from safetylake.operators import forecast, history, metrics, payload

from helpers import aes, labs, studies, subjects


def with_payload(make, spark, fields):
    """Bronze rows whose columns are empty and whose payloads are ``fields``."""
    rows = make(spark, [(i, 1 + (i == 9), 1) for i in range(1, len(fields) + 1)])
    texts = spark.createDataFrame([(i, f if isinstance(f, str) else json.dumps(f)) for i, f in enumerate(fields, 1)],
                                  "row_id long, raw_data string")
    return rows.drop("raw_data").join(texts, "row_id")


def by_row(df):
    return {r.row_id: tuple(r)[2:] for r in df.collect()}


def test_ae_columns_come_from_exact_payload_keys(spark):
    rows = with_payload(aes, spark, [
        {"subject_id": " q-7 ", "ae_id": " x1 ", "pt_code": "ab1 ", "pt_name": " Dry eye", "Severity": "MILD", "serious": "N", "ae_start_dt": " 2021"},
        {"subject_id": " ", "ae_id": "x2"}, {"ae_id": "x3"}, {"subject_id": None}, {"subject_id": "Q8", "severity": None}, "not json"])
    assert by_row(payload.extract_payload_fields(rows)) == {
        1: ("Q-7", "x1", "AB1", "Dry eye", "", "", "N", " 2021"), 5: ("Q8", "", "", "", "", "", "", None)}


def test_labs_from_payload(spark):
    known = with_payload(subjects, spark, [{"subject_id": "q1 "}])
    lab = lambda **f: {"subject_id": "Q1", "testcode": "alt"} | f
    rows = with_payload(labs, spark, [
        lab(visitno="Visit 03b4", resultvalue="0.1201", units=" u/ml", refhigh="39.2", reflow="-1.5", resultdate="5 May"),
        lab(resultvalue="121", units="IU/L", refhigh="40"), lab(resultvalue="1.2e1", units="mg", refhigh="0"),
        lab(resultvalue="<5"), lab(testcode=" "), lab(subject_id="Q2", resultvalue="2.5", units="U/dL", refhigh="8")])
    q1 = hashlib.sha256(b"Q1").hexdigest()[:16]
    assert by_row(payload.clean_labs_from_payload(rows, known)) == {
        1: (q1, 3, "ALT", 121, -1, 40, "U/L", "5 May", True), 2: (q1, None, "ALT", 121, None, 40, "U/L", None, True),
        3: (q1, None, "ALT", 12, None, 0, "MG", None, False), 4: (q1, None, "ALT", None, None, None, "", None, False),
        6: (None, None, "ALT", 25, None, 8, "U/L", None, True)}


def test_last_payload_of_a_subject_wins(spark):
    rows = with_payload(subjects, spark, [{"subject_id": "q1", "sex": "m", "dob": "1990"}, {"subject_id": " Q1", "site_id": "s2", "dob": None}, {"sex": "F"}])
    assert [tuple(r) for r in payload.subjects_by_short_pseudonym(rows).collect()] == [
        (1, hashlib.sha256(b"Q1").hexdigest()[:16], "S2", "", "", None, None)]


def test_burden_of_sites_last_predicted_high(spark):
    day = lambda d: dt.date(2024, 1, d)
    stored = spark.createDataFrame([(1, "A", day(1), "High"), (1, "A", day(2), "Low"), (1, "B", day(1), "HIGH"), (1, "C", day(3), "high")],
                                   "study_id int, site_id string, prediction_date date, predicted_risk_group string")
    summary = spark.createDataFrame([(1, "A", 9), (1, "B", 4)], "study_id int, site_id string, total_adverse_events long")
    assert sorted(map(tuple, history.high_risk_burden(stored, summary).collect())) == [(1, "B", day(1), 4), (1, "C", day(3), 0)]


def test_layers_are_counted_per_study(spark):
    tables = {("bronze", "labs"): studies(spark, [1, 1, 2]), ("gold", "sites"): studies(spark, [2])}
    counts = metrics.layer_counts(studies(spark, [1, 2, 3]), tables)
    assert {tuple(r) for r in counts.collect()} == {
        (1, "bronze", "labs", 2), (2, "bronze", "labs", 1), (3, "bronze", "labs", 0),
        (1, "gold", "sites", 0), (2, "gold", "sites", 1), (3, "gold", "sites", 0)}


def test_layers_of_stored_tables_are_complete_in_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    complete = {r.study_id: tuple(r)[1:] for r in jobs.layer_completeness(spark, folder).collect()}
    with_subjects = {r.study_id for r in jobs.silver_subjects(spark, folder).collect()}
    bronze = {r.study_id for r in spark.read.parquet(f"{folder}/subject_rows.parquet").select("study_id").collect()}
    assert complete == {s: (s in bronze, *(s in with_subjects,) * 3) for s in complete} and len(complete) == 12


def test_site_features_are_scaled_within_their_study(spark):
    row = lambda study, site, x: (study, site, *(x if f == forecast.FEATURES[1] else 3 for f in forecast.FEATURES if f != "forecast_ae"))
    names = [f for f in forecast.FEATURES if f != "forecast_ae"]
    summary = spark.createDataFrame([row(1, "A", 1), row(1, "B", 2), row(1, "C", 6), row(2, "A", 100)],
                                    f"study_id int, site_id string, {', '.join(f'{n} long' for n in names)}")
    predicted = spark.createDataFrame([(1, "A", 4.0), (1, "B", 4.0), (1, "C", 4.0)], "study_id int, site_id string, forecast_ae double")
    scaled = {(r.study_id, r.site_id): [round(v, 6) for v in tuple(r)[2:]] for r in forecast.scale_site_features(summary, predicted).collect()}
    # Mean 3 and deviation sqrt(14/3); all other features are flat.
    assert scaled == {(1, "A"): [0, -0.92582, 0, 0, 0], (1, "B"): [0, -0.46291, 0, 0, 0], (1, "C"): [0, 1.38873, 0, 0, 0], (2, "A"): [0] * 5}
