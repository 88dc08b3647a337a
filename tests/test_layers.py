import datetime as dt

from pyspark.sql import functions as F

from safetylake.operators import forecast, gold, metrics, silver
from safetylake.plans.layers import Layers

from helpers import aes, labs, studies, subjects

SECRET = "test-key"
AS_OF = dt.date(2026, 9, 30)


def layers(spark, subject_rows, lab_rows=None, ae_rows=None, study_ids=(1,)):
    bronze = {"subject_rows": subject_rows,
              "lab_rows": lab_rows if lab_rows is not None else labs(spark, []),
              "ae_rows": ae_rows if ae_rows is not None else aes(spark, []),
              "studies": studies(spark, list(study_ids))}
    return Layers(spark, None, SECRET, AS_OF, bronze)


def subject(row_id, sid, site="S1", sex="M", dob="1990-01-01", arm="Drug A", start="2024-01-01",
            study=1):
    return (row_id, study, 1, sid, site, sex, dob, arm, start)


def test_first_subject_row_wins_even_when_invalid(spark):
    ly = layers(spark, subjects(spark, [
        subject(1, "P1", sex="?"),          # invalid first row hides the valid repeat
        subject(2, "p1 "),
        subject(3, "P2"), subject(4, "P2", site="S9"),
        subject(5, None), subject(6, "  "),
    ]))
    assert ly.silver_subjects.count() == 1
    row = ly.silver_subjects.first()
    assert row.subject_id_raw == "P2" and row.site_id == "S1"
    issues = {(r.row_id, r.column_name, r.action) for r in ly.quality_issues.collect()}
    assert issues == {(1, "sex", "reject"), (5, "subject_id", "reject"), (6, "subject_id", "reject")}
    dups = {(r.row_id, r.kept_row_id) for r in ly.duplicate_rows.collect()}
    assert dups == {(2, 1), (4, 3)}


def test_every_null_field_is_its_own_issue(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1", site=None, sex="x", dob="nan",
                                                arm=None, start="2023-02-30")]))
    cols = sorted(r.column_name for r in ly.quality_issues.collect())
    assert cols == ["arm", "dob", "sex", "site_id", "start_date"]


def test_age_is_floor_of_days_over_365(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1", dob="1994-01-05", start="2024-01-01"),
                                        subject(2, "P2", dob="2024-01-02", start="2024-01-01")]))
    ages = {r.subject_id_raw: r.age_at_start for r in ly.silver_subjects.collect()}
    assert ages == {"P1": 30, "P2": -1}
    groups = {r.age_at_start: r.age_group for r in ly.gold_subjects.collect()}
    assert groups == {30: "MIDDLE", -1: "YOUNG"}


def lab(row_id, sid, visit="1", test="ALT", value="10", units="U/L", lo=None, hi="40",
        date="2024-01-10", study=1):
    return (row_id, study, 1, sid, visit, test, value, units, lo, hi, date)


def test_blank_visits_count_blank_rows_in_scan_order(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1")]), labs(spark, [
        lab(10, "P1", visit=None, date="2024-01-01"),
        lab(11, "P1", visit="7", date="2024-01-02"),
        lab(12, "P1", visit="NULL", test=None),     # rejected later, still uses a number
        lab(13, "P1", visit=" nan ", date="2024-01-04"),
    ]))
    visits = {r.result_date.day: r.visit_no for r in ly.silver_labs.collect()}
    assert visits == {1: "1", 2: "7", 4: "3"}


def test_lab_checks_and_keep_first(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1")]), labs(spark, [
        lab(10, "P1", value="-12"),                          # negative: reject
        lab(11, "P1", value="<5"),                           # valid, same key as 10
        lab(12, "P1", value="6"),                            # repeat of 11: dropped
        lab(13, "P1", units=None, date="2024-01-11"),        # warn, kept
        lab(14, "P1", value="abc", date="2024-01-12"),       # reject
        lab(15, "P1", units="mg/dL", date="bad"),            # warn then reject
    ]))
    kept = {r.result_date.day: (r.result_value, r.data_quality_flag) for r in ly.silver_labs.collect()}
    assert kept == {10: (5.0, "VALID"), 11: (10.0, "UNIT_UNKNOWN")}
    issues = sorted((r.row_id, r.column_name, r.action, r.reason) for r in ly.quality_issues.collect())
    assert issues == [
        (10, "resultvalue", "reject", "Negative result_value (-12.0) is invalid"),
        (13, "units", "warn", 'Unrecognised unit "" for test_code ALT'),
        (14, "resultvalue", "reject", "NULL result_value"),
        (15, "resultdate", "reject", "NULL or unparseable result_date"),
        (15, "units", "warn", 'Unrecognised unit "mg/dL" for test_code ALT'),
    ]
    assert {(r.row_id, r.kept_row_id) for r in ly.duplicate_rows.collect()} == {(12, 11)}


def test_range_status_and_gold_flags(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1", start="2024-01-05")]), labs(spark, [
        lab(10, "P1", value="120", hi="40", date="2024-01-05"),         # ratio 3: not > 3
        lab(11, "P1", value="121", hi="40", date="2024-01-06"),         # flagged
        lab(12, "P1", value="5", lo="5", hi="5", date="2024-01-07"),    # at bounds: NORMAL
        lab(13, "P1", value="5", hi="0", date="2024-01-08"),            # no ratio
        lab(14, "P9", value="5", hi=None, date="2024-01-09"),           # orphan: no study day
    ]))
    g = {r.result_date.day: r for r in ly.gold_labs.collect()}
    assert (g[5].uln_ratio, g[5].alt_3x_uln_flag, g[5].safety_signal, g[5].study_day) == (
        3.0, False, "LAB_HIGH", 0)
    assert (g[6].alt_3x_uln_flag, g[6].safety_signal) == (True, "ALT_CRITICAL")
    assert g[7].result_status == "NORMAL" and g[8].uln_ratio is None and not g[8].alt_3x_uln_flag
    assert g[9].study_day is None
    rows = metrics.liver_flag_rows(ly.gold_labs, ly.studies).first()
    assert rows.alt_rows == 2


def ae(row_id, sid, ae_id="AE1", code=None, name="Headache", sev="mild", rel="Y", ser="N",
       date="2024-02-01", study=1):
    return (row_id, study, 1, sid, ae_id, code, name, sev, rel, ser, date)


def test_ae_checks_and_null_ids_collapse(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1")]), ae_rows=aes(spark, [
        ae(1, "P1", ae_id=None), ae(2, "P1", ae_id="", name="Rash"),       # both id-less: one kept
        ae(3, "P1", ae_id="AE2", name=None),                               # no term: reject
        ae(4, "P1", ae_id="AE3", date="nat"),                              # no onset: reject
        ae(5, "P1", ae_id="AE4", sev="", ser="?"),                         # two warnings
        ae(6, "P1", ae_id="AE4", sev="severe"),                            # repeat: dropped
    ]))
    kept = sorted((r.ae_id or "-", r.severity, r.serious_flag) for r in ly.silver_aes.collect())
    assert kept == [("-", "MILD", "N"), ("AE4", None, None)]
    issues = sorted((r.row_id, r.column_name, r.action) for r in ly.quality_issues.collect())
    assert issues == [(3, "pt_name/pt_code", "reject"), (4, "ae_start_date", "reject"),
                      (5, "serious", "warn"), (5, "severity", "warn")]
    assert {(r.row_id, r.kept_row_id) for r in ly.duplicate_rows.collect()} == {(2, 1), (6, 5)}


def test_rows_are_kept_rejected_or_dropped(spark, data_dir):
    ly = Layers(spark, f"{data_dir}/sf0.001", SECRET, AS_OF)
    for source, bronze, silver_df in [("subjects", "subject_rows", ly.silver_subjects),
                                      ("labs", "lab_rows", ly.silver_labs),
                                      ("aes", "ae_rows", ly.silver_aes)]:
        rejected = (ly.quality_issues.where((F.col("source_table") == source)
                                            & (F.col("action") == "reject"))
                    .select("row_id").distinct().count())
        dropped = ly.duplicate_rows.where(F.col("source_table") == source)
        # subjects dropped as repeats are listed even when the kept row is rejected later
        n_dropped = dropped.count()
        total = ly.bronze(bronze).count()
        assert silver_df.count() + rejected + n_dropped == total, source


def test_site_summary_and_predictions(spark):
    subj = [subject(i, f"P{i}", site="S1") for i in range(1, 4)] + [subject(9, "P9", site="S2")]
    events = [ae(100 + i, "P1", ae_id=f"AE{i}", sev="severe", ser="Y") for i in range(4)]
    events += [ae(200, "P9", ae_id="X", sev="mild", ser="N"), ae(300, "ORPHAN", ae_id="Z")]
    ly = layers(spark, subjects(spark, subj), labs(spark, [lab(50, "P1"), lab(51, "P2")]),
                aes(spark, events))
    s = {r.site_id: r for r in ly.site_summary.collect()}
    assert (s["S1"].total_subjects, s["S1"].total_lab_tests, s["S1"].total_adverse_events,
            s["S1"].total_serious_events, s["S1"].total_ae_signal_count) == (3, 2, 4, 4, 4)
    assert (s["S2"].total_lab_tests, s["S2"].total_adverse_events) == (0, 1)
    p = {r.site_id: r for r in ly.site_predictions.collect()}
    assert (p["S1"].predicted_risk_group, p["S1"].predicted_total_ae,
            p["S1"].predicted_avg_lab_ratio, p["S1"].predicted_new_subjects) == ("High", 4, 0.67, 1)
    assert p["S2"].predicted_risk_group == "Low" and p["S2"].prediction_date == AS_OF


def test_risk_tiers_by_signal_count(spark):
    summary = spark.createDataFrame(
        [(1, f"S{n}", 10, 0, n, 0, n) for n in (1, 2, 3, 4)],
        "study_id int, site_id string, total_subjects long, total_lab_tests long, "
        "total_adverse_events long, total_serious_events long, total_ae_signal_count long")
    tiers = {r.site_id: r.predicted_risk_group for r in gold.site_predictions(summary, AS_OF).collect()}
    assert tiers == {"S1": "Low", "S2": "Medium", "S3": "Medium", "S4": "High"}


def test_hys_law_at_any_dates(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1"), subject(2, "P2")]), labs(spark, [
        lab(1, "P1", test="ALT", value="120", hi="40", date="2023-01-01"),
        lab(2, "P1", test="TBILI", value="2", units="mg/dL", hi="1", date="2024-01-01"),
        lab(3, "P2", test="ALT", value="200", hi="40"),
        lab(4, "P2", test="AST", value="200", hi="40"),
    ]))
    hy = ly.gold_labs.transform(metrics.hys_law_subjects).collect()
    assert len(hy) == 1 and hy[0].max_alt_ratio == 3.0 and hy[0].n_tbili_rows == 1
    ls = metrics.liver_flag_subjects(ly.gold_labs, ly.studies).first()
    assert (ls.alt_subjects, ls.ast_subjects, ls.tbili_subjects, ls.hys_law_subjects,
            ls.total_alerts) == (2, 1, 1, 1, 5)


def test_study_risk_by_serious_rate(spark):
    rows = []
    for study, n_serious in [(1, 1), (2, 2), (3, 3)]:
        rows.append((study, n_serious))
    subj = [subject(study * 100 + i, f"P{i}", study=study) for study in (1, 2, 3) for i in range(20)]
    events = [ae(1000 * study + k, "P0", ae_id=f"A{k}", ser="Y", study=study)
              for study, n in rows for k in range(n)]
    ly = layers(spark, subjects(spark, subj), ae_rows=aes(spark, events), study_ids=(1, 2, 3, 4))
    risk = metrics.study_risk(metrics.liver_flag_subjects(ly.gold_labs, ly.studies),
                              metrics.ae_summary(ly.gold_aes, ly.studies), ly.gold_subjects,
                              ly.studies)
    got = {r.study_id: (r.risk_level, r.risk_label) for r in risk.collect()}
    assert got == {1: ("LOW", "Safe"), 2: ("MODERATE", "Moderate Risk"), 3: ("HIGH", "High Risk"),
                   4: ("LOW", "Safe")}


def test_forecast_examples(spark):
    monthly = spark.createDataFrame(
        [(1, "S1", dt.date(2024, m, 1), v) for m, v in [(1, 10), (2, 20), (3, 30)]]
        + [(1, "S2", dt.date(2024, 1, 1), 5), (1, "S2", dt.date(2024, 2, 1), 7)],
        "study_id int, site_id string, month date, ae_count long")
    summary = spark.createDataFrame([(1, "S1", 60), (1, "S2", 12), (1, "S3", 0)],
                                    "study_id int, site_id string, total_adverse_events long")
    fixed = {r.site_id: (r.n_points, r.forecast_ae)
             for r in forecast.forecast_site_aes(summary, monthly, alpha=0.5).collect()}
    assert fixed == {"S1": (3, 22), "S2": (2, 12), "S3": (0, 0)}
    fitted = {r.site_id: r.alpha for r in forecast.forecast_site_aes(summary, monthly).collect()}
    # A steadily rising series is followed best by the largest smoothing weight.
    assert fitted["S1"] == 1.0 and fitted["S2"] is None


def test_kmeans_on_separated_sites(spark):
    rows = []
    for i in range(4):
        rows.append((1, f"L{i}", -1.0 + 0.01 * i, -1.0, -1.0, 0.0, 0.0))
        rows.append((1, f"M{i}", 0.0 + 0.01 * i, 0.0, 0.0, 0.0, 0.0))
        rows.append((1, f"H{i}", 2.0 + 0.01 * i, 2.0, 2.0, 0.0, 0.0))
    scaled = spark.createDataFrame(rows, "study_id int, site_id string, z_forecast_ae double, "
                                         "z_serious double, z_signals double, z_labs double, "
                                         "z_subjects double")
    summary = spark.createDataFrame([(1, r[1], 5, 1, 1, 1, 1) for r in rows],
                                    "study_id int, site_id string, total_subjects long, "
                                    "total_lab_tests long, total_adverse_events long, "
                                    "total_serious_events long, total_ae_signal_count long")
    preds = summary.select("study_id", "site_id", F.lit("Low").alias("predicted_risk_group"))
    fc = summary.select("study_id", "site_id", F.lit(3).cast("long").alias("forecast_ae"))
    out = {r.site_id: r.risk_tier for r in
           forecast.cluster_site_risk(scaled, summary, preds, fc).collect()}
    assert {k: v for k, v in out.items()} == {
        **{f"L{i}": "Low" for i in range(4)}, **{f"M{i}": "Medium" for i in range(4)},
        **{f"H{i}": "High" for i in range(4)}}


def test_lab_unit_conversions_audit(spark):
    ly = layers(spark, subjects(spark, [subject(1, "P1")]), labs(spark, [
        lab(10, "P1", units="U/L"), lab(11, "P1", units="µkat/L", date="2024-01-11"),
        lab(12, "P1", units="mg/dL", date="2024-01-12"), lab(13, "P1", test="LDH", units="U/L"),
        lab(14, "P1", value="-1"),
    ]))
    got = {(r.test_code, r.given_unit, r.outcome): r.n_rows
           for r in silver.lab_unit_conversions(ly.labs_annotated).collect()}
    assert got == {("ALT", "U/L", "converted"): 1, ("ALT", "µkat/L", "converted"): 1,
                   ("ALT", "mg/dL", "flagged"): 1, ("LDH", "U/L", "kept"): 1}
