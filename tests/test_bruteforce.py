"""Queries without a SQL statement, checked against brute force on the sf0.01 tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from safetylake import jobs
from safetylake.functions.text import norm_code


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = jobs.approx_distinct_subjects_by_test(spark, folder).toPandas()
    rows = spark.read.parquet(f"{folder}/lab_rows.parquet").select(
        "study_id", norm_code("subject_id").alias("id"), norm_code("testcode").alias("test"))
    exact = (rows.where("id is not null and test is not null").groupBy("study_id", "test")
             .agg(F.count_distinct("id").alias("exact")).toPandas())
    m = exact.merge(approx, on=["study_id", "test"], how="outer")
    assert m["approx_subjects"].notna().all() and m["exact"].notna().all()
    assert (abs(m["approx_subjects"] - m["exact"]) <= 0.05 * m["exact"]).all()


def _python_forecast(values):
    best = None
    for i in range(101):
        a = i / 100
        level, sse = float(values[0]), 0.0
        for v in values[1:]:
            sse += (v - level) ** 2
            level += a * (v - level)
        if best is None or sse < best[0]:
            best = (sse, a, level)
    return best[1], int(best[2])


def test_forecast_matches_python_grid_search(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    monthly = jobs.site_monthly_aes(spark, folder).toPandas()
    fc = jobs.forecast_site_aes(spark, folder).toPandas().set_index(["study_id", "site_id"])
    checked = 0
    for (study, site), g in monthly.groupby(["study_id", "site_id"]):
        values = g.sort_values("month")["ae_count"].tolist()
        row = fc.loc[(study, site)]
        assert row.n_points == len(values)
        if len(values) >= 3:
            alpha, forecast = _python_forecast(values)
            assert abs(row.alpha - alpha) < 1e-9 and row.forecast_ae == forecast
            checked += 1
    assert checked > 0


def test_kmeans_partition_is_a_fixed_point(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    z = jobs.scale_site_features(spark, folder).toPandas()
    clusters = jobs.cluster_site_risk(spark, folder).toPandas()
    m = z.merge(clusters, on=["study_id", "site_id"])
    cols = ["z_forecast_ae", "z_serious", "z_signals", "z_labs", "z_subjects"]
    studies_clustered = 0
    for study, g in m.groupby("study_id"):
        if g["cluster"].isna().all():
            assert len(np.unique(g[cols].to_numpy(), axis=0)) < 3
            continue
        studies_clustered += 1
        pts = g[cols].to_numpy()
        labels = g["cluster"].astype(int).to_numpy()
        assert sorted(set(labels)) == [0, 1, 2]
        centres = np.array([pts[labels == c].mean(axis=0) for c in range(3)])
        d2 = ((pts[:, None, :] - centres[None]) ** 2).sum(-1)
        own = d2[np.arange(len(pts)), labels]
        assert (own <= d2.min(axis=1) + 1e-9).all()
        order = np.argsort(centres[:, :3].sum(axis=1))
        tiers = dict(zip(order, ["Low", "Medium", "High"]))
        assert all(t == tiers[c] for t, c in zip(g["risk_tier"], labels))
    assert studies_clustered > 0


def test_site_summary_matches_pandas(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gs = jobs.gold_subjects(spark, folder).toPandas()
    gl = jobs.gold_labs(spark, folder).toPandas()
    ga = jobs.gold_aes(spark, folder).toPandas()
    key = ["study_id", "subject_hash_id"]
    labs = gl.groupby(key).size().rename("labs")
    aes = ga.groupby(key).agg(aes=("ae_id", "size"),
                              serious=("serious_flag", lambda s: (s == "Y").sum()),
                              signals=("safety_signal", lambda s: (s != "NORMAL").sum()))
    j = gs.set_index(key).join(labs).join(aes).fillna(0)
    want = j.groupby(["study_id", "site_id"]).agg(
        total_subjects=("site_id", "size"), total_lab_tests=("labs", "sum"),
        total_adverse_events=("aes", "sum"), total_serious_events=("serious", "sum"),
        total_ae_signal_count=("signals", "sum")).astype("int64").reset_index()
    got = jobs.site_summary(spark, folder).toPandas()
    cols = list(want.columns)
    pd.testing.assert_frame_equal(
        got[cols].sort_values(["study_id", "site_id"]).reset_index(drop=True),
        want.sort_values(["study_id", "site_id"]).reset_index(drop=True), check_dtype=False)
