"""Site AE forecasting, feature scaling and risk clustering.

* Monthly series: AEs are counted per subject and month first, then joined to the subject's
  site, so a busy subject never skews the join.
* Forecast: one-step simple exponential smoothing. Each site's series holds at most twelve
  points, so it is collected as a small sorted array and folded with ``aggregate``; alpha is
  fitted by evaluating the squared one-step error for every alpha of a 0.01 grid with
  ``transform`` and taking the smallest with ``array_min`` - all JVM-side, all sites at once.
* Clustering: k-means with k = 3 per study. Sites per study are few and do not grow with the
  data, so each study's site vectors form one bounded group solved in ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .gold import SUBJECT_KEY

FEATURES = ["forecast_ae", "total_serious_events", "total_ae_signal_count", "total_lab_tests",
            "total_subjects"]
Z_NAMES = ["z_forecast_ae", "z_serious", "z_signals", "z_labs", "z_subjects"]


def site_monthly_aes(ga: DataFrame, gs: DataFrame, months: int = 12) -> DataFrame:
    """AE counts per (study, site, month) over each site's latest ``months`` months with AEs."""
    month = F.trunc("ae_start_date", "month")
    per_subject = ga.groupBy(*SUBJECT_KEY, month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    j = per_subject.join(gs.select(*SUBJECT_KEY, "site_id"), SUBJECT_KEY, "inner")
    counts = j.groupBy("study_id", "site_id", "month").agg(F.sum("n").cast("long").alias("ae_count"))
    w = Window.partitionBy("study_id", "site_id").orderBy(F.desc("month"))
    return (counts.withColumn("month_rank", F.row_number().over(w))
            .where(F.col("month_rank") <= months))


def _smooth(values, alpha):
    """Final level of simple exponential smoothing started at the first value."""
    return F.aggregate(F.slice(values, 2, F.size(values)), F.element_at(values, 1).cast("double"),
                       lambda lvl, v: lvl + alpha * (v - lvl))


def _sse(values, alpha):
    """Sum over the second and later points of (value - level before it)^2."""
    start = F.struct(F.element_at(values, 1).cast("double").alias("lvl"),
                     F.lit(0.0).alias("sse"))
    return F.aggregate(
        F.slice(values, 2, F.size(values)), start,
        lambda acc, v: F.struct((acc["lvl"] + alpha * (v - acc["lvl"])).alias("lvl"),
                                (acc["sse"] + (v - acc["lvl"]) * (v - acc["lvl"])).alias("sse")),
    )["sse"]


def forecast_site_aes(summary: DataFrame, monthly: DataFrame, alpha: float | None = None) -> DataFrame:
    """One-step forecast of monthly AEs per site; fewer than 3 points give the current total."""
    series = monthly.groupBy("study_id", "site_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("month", "ae_count"))),
                    lambda s: s["ae_count"]).alias("values"))
    j = summary.select("study_id", "site_id", "total_adverse_events").join(
        series, ["study_id", "site_id"], "left")
    values = F.coalesce(F.col("values"), F.array().cast("array<bigint>"))
    n = F.size(values)
    if alpha is None:
        grid = F.transform(F.sequence(F.lit(0), F.lit(100)), lambda i: i / F.lit(100.0))
        best = F.array_min(F.transform(grid, lambda a: F.struct(_sse(values, a).alias("sse"),
                                                                  a.alias("alpha"))))["alpha"]
    else:
        best = F.lit(float(alpha))
    j = j.withColumn("_alpha", F.when(n >= 3, best))
    fc = F.when(n >= 3, _smooth(values, F.col("_alpha")).cast("long")).otherwise(
        F.col("total_adverse_events").cast("long"))
    return j.select("study_id", "site_id", n.cast("int").alias("n_points"),
                    F.col("_alpha").alias("alpha"), fc.alias("forecast_ae"))


def scale_site_features(summary: DataFrame, forecast: DataFrame) -> DataFrame:
    """Z-scores (population deviation) of five site features within each study; 0 when flat."""
    j = summary.join(forecast.select("study_id", "site_id", "forecast_ae"),
                     ["study_id", "site_id"], "left")
    w = Window.partitionBy("study_id")
    cols = []
    for f, z in zip(FEATURES, Z_NAMES):
        x = F.coalesce(F.col(f), F.lit(0)).cast("double")
        sd = F.stddev_pop(x).over(w)
        cols.append(F.when(sd > 0, (x - F.avg(x).over(w)) / sd).otherwise(F.lit(0.0)).alias(z))
    return j.select("study_id", "site_id", *cols)


def _kmeans(points: np.ndarray, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's k-means with k-means++ seeding; an emptied cluster is reseeded with the point
    farthest from its centre, so all k clusters stay non-empty. Runs until nothing changes; should reseeding
    ever lead back to an earlier assignment, that is an error rather than a result."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centres = [distinct[rng.integers(len(distinct))]]
    while len(centres) < k:
        d2 = np.min(((distinct[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        probs = d2 / d2.sum()
        centres.append(distinct[rng.choice(len(distinct), p=probs)])
    centres = np.array(centres, dtype=float)
    labels, seen = np.full(len(points), -1), set()
    while True:
        d2 = ((points[:, None, :] - centres[None]) ** 2).sum(-1)
        new = d2.argmin(axis=1)
        for c in range(k):
            if not (new == c).any():
                far = d2[np.arange(len(points)), new].argmax()
                new[far] = c
        if (new == labels).all():
            break
        if new.tobytes() in seen:
            raise RuntimeError("k-means does not settle on these points")
        seen.add(new.tobytes())
        labels = new
        centres = np.array([points[labels == c].mean(axis=0) for c in range(k)])
    return labels, centres


def cluster_site_risk(scaled: DataFrame, summary: DataFrame, predictions: DataFrame,
                      forecast: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Low, Medium and High risk by k-means of each study's standardized site features.

    Clusters rank by the sum of the three AE coordinates of their centres. A site whose five
    raw features are all 0 is Low. Studies with fewer than k distinct vectors keep the
    rule-based tier of the site predictions, with no cluster.
    """
    raw = summary.join(forecast.select("study_id", "site_id", "forecast_ae"),
                       ["study_id", "site_id"], "left")
    all_zero = None
    for f in FEATURES:
        c = F.coalesce(F.col(f), F.lit(0)) == 0
        all_zero = c if all_zero is None else all_zero & c
    raw = raw.select("study_id", "site_id", all_zero.alias("_all_zero"))
    data = (scaled.join(raw, ["study_id", "site_id"], "left")
            .join(predictions.select("study_id", "site_id", "predicted_risk_group"),
                  ["study_id", "site_id"], "left"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("site_id", kind="stable").reset_index(drop=True)
        pts = pdf[Z_NAMES].to_numpy(dtype=float)
        out = pd.DataFrame({"study_id": pdf["study_id"], "site_id": pdf["site_id"]})
        if len(np.unique(pts, axis=0)) < k:
            out["cluster"] = pd.array([None] * len(pdf), dtype="Int32")
            out["risk_tier"] = pdf["predicted_risk_group"].to_numpy()
            return out
        labels, centres = _kmeans(pts, k, seed)
        order = np.argsort(centres[:, :3].sum(axis=1), kind="stable")
        tiers = {int(c): name for c, name in zip(order, ["Low", "Medium", "High"])}
        out["cluster"] = labels.astype("int32")
        out["risk_tier"] = [tiers[int(c)] for c in labels]
        out.loc[pdf["_all_zero"].fillna(False).to_numpy(dtype=bool), "risk_tier"] = "Low"
        return out

    return data.groupBy("study_id").applyInPandas(
        solve, "study_id int, site_id string, cluster int, risk_tier string")
