"""Stored site predictions and the upload manifest.

The prediction history keeps one current row per (study, site, prediction date); reruns
add rows with a later ``created_at``. Merging this run's predictions is a keyed upsert:
rank the candidates per key and keep the winner, in one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.store import TableStore
from .dedup import number_rows

PREDICTION_KEY = ["study_id", "site_id", "prediction_date"]
PREDICTION_VALUES = ["predicted_total_ae", "predicted_total_serious_events",
                     "predicted_total_ae_signal_count", "predicted_new_subjects",
                     "predicted_avg_lab_ratio", "predicted_risk_group"]
_INT_VALUES = PREDICTION_VALUES[:4]


def conform_prediction_history(forecasts: DataFrame, default_study_id: int) -> DataFrame:
    """Stored predictions in the current schema; a missing study id gets the default."""
    cols = set(forecasts.columns)

    def get(name: str, typ: str):
        return (F.col(name) if name in cols else F.lit(None)).cast(typ).alias(name)

    return forecasts.select(
        get("forecast_id", "long"),
        F.coalesce(get("study_id", "int"), F.lit(default_study_id)).cast("int").alias("study_id"),
        get("site_id", "string"), get("prediction_date", "date"),
        *[get(c, "int") for c in _INT_VALUES],
        get("predicted_avg_lab_ratio", "double"), get("predicted_risk_group", "string"),
        get("created_at", "timestamp"))


def stored_predictions(forecasts: DataFrame) -> DataFrame:
    """Rows with a study id, the latest ``created_at`` (then highest id) per key."""
    w = Window.partitionBy(*PREDICTION_KEY).orderBy(F.desc("created_at"), F.desc("forecast_id"))
    return (forecasts.where(F.col("study_id").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))


def latest_per_site(stored: DataFrame) -> DataFrame:
    w = Window.partitionBy("study_id", "site_id").orderBy(F.desc("prediction_date"))
    return stored.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def upsert_predictions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge: an update replaces the history row of its key; otherwise the latest history row
    (by created_at, then forecast_id) of each key stays."""
    h = history.select(*PREDICTION_KEY, *PREDICTION_VALUES,
                       F.lit(1).alias("_src"), "created_at", "forecast_id")
    u = updates.select(*PREDICTION_KEY, *PREDICTION_VALUES, F.lit(0).alias("_src"),
                       F.lit(None).cast("timestamp").alias("created_at"),
                       F.lit(None).cast("long").alias("forecast_id"))
    w = Window.partitionBy(*PREDICTION_KEY).orderBy(
        "_src", F.desc_nulls_last("created_at"), F.desc_nulls_last("forecast_id"))
    return (h.unionByName(u).withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*PREDICTION_KEY, *PREDICTION_VALUES))


def merge_predictions(store: TableStore, table: str, history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored history, which begins with ``history``; returns its rows.

    The history is stored by study and prediction date. Only the parts that updates fall in are read
    and written anew, one date of each study for a usual run, so a run's cost does not grow with the
    length of the history.
    """
    keyed = lambda rows: rows.withColumn("part", F.concat_ws(" ", "study_id", "prediction_date"))
    stored = store.read(table)
    if stored is None:
        store.write(table, keyed(upsert_predictions(history, updates)), "part")
    else:
        parts = [r["part"] for r in keyed(updates).select("part").distinct().collect()]
        old = stored.where(F.col("part").isin(*parts)).select(
            "*", F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("long").alias("forecast_id"))
        store.replace(table, keyed(upsert_predictions(old, updates)), dict.fromkeys(parts), "part")
    return store.read(table).select(*PREDICTION_KEY, *PREDICTION_VALUES)


def _group_label():
    g = F.upper(F.col("predicted_risk_group"))
    return (F.when(g == "LOW", "Low").when(g == "MEDIUM", "Medium").when(g == "HIGH", "High"))


def risk_group_summary(stored: DataFrame) -> DataFrame:
    """Sites and mean predicted AEs per risk group, from each site's latest prediction."""
    latest = latest_per_site(stored).withColumn("risk_group", _group_label())
    agg = latest.groupBy("study_id", "risk_group").agg(
        F.count(F.lit(1)).alias("n_sites"), F.avg("predicted_total_ae").alias("_mean"))
    grid = (stored.select("study_id").distinct()
            .select("study_id", F.explode(F.array(F.lit("Low"), F.lit("Medium"), F.lit("High")))
                    .alias("risk_group")))
    return (grid.join(agg, ["study_id", "risk_group"], "left")
            .select("study_id", "risk_group",
                    F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"),
                    F.coalesce(F.bround("_mean", 1), F.lit(0.0)).alias("mean_predicted_ae")))


def predicted_aes_by_date(stored: DataFrame) -> DataFrame:
    return stored.groupBy("study_id", "prediction_date").agg(
        F.sum("predicted_total_ae").cast("long").alias("total_predicted_ae"),
        F.count(F.lit(1)).alias("n_sites"))


def high_risk_burden(stored: DataFrame, summary: DataFrame) -> DataFrame:
    latest = latest_per_site(stored).where(F.upper("predicted_risk_group") == "HIGH")
    cur = summary.select("study_id", "site_id", "total_adverse_events")
    return (latest.join(cur, ["study_id", "site_id"], "left")
            .select("study_id", "site_id", "prediction_date",
                    F.coalesce("total_adverse_events", F.lit(0)).cast("long")
                    .alias("current_total_ae")))


def list_predictions(stored: DataFrame, k: int = 20) -> DataFrame:
    w = Window.partitionBy("study_id").orderBy(F.asc("site_id"), F.desc("prediction_date"))
    return (stored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("study_id", "position", "site_id", "prediction_date", "predicted_total_ae",
                    "predicted_risk_group"))


# ------------------------------------------------------------------ upload manifest


def file_history(manifest: DataFrame) -> DataFrame:
    files = manifest.select("study_id", "file_id", "original_filename", "file_type", "record_count",
                            "processed", "uploaded_at")
    return number_rows(files, ["study_id"], [F.desc("uploaded_at"), F.desc("file_id")]).select(
        "study_id", F.col("position").cast("int"), "file_id", "original_filename", "file_type",
        "record_count", "processed")


def ingest_summary(manifest: DataFrame) -> DataFrame:
    """Per (study, entity) and per study (entity null): files, records, processed, pending, MiB."""
    agg = manifest.rollup("study_id", "file_type").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("n_records"),
        F.count_if(F.col("processed")).alias("n_processed"),
        F.count_if(~F.col("processed")).alias("n_pending"),
        F.bround(F.coalesce(F.sum("file_size"), F.lit(0)) / F.lit(1048576.0), 2).alias("size_mib"),
        F.grouping("study_id").alias("_g"))
    return agg.where(F.col("_g") == 0).drop("_g")


def ingest_readiness(studies: DataFrame, manifest: DataFrame) -> DataFrame:
    grid = studies.select("study_id", F.explode(
        F.array(F.lit("subjects"), F.lit("labs"), F.lit("aes"))).alias("entity"))
    agg = manifest.groupBy("study_id", F.col("file_type").alias("entity")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("processed")).alias("n_processed"))
    j = grid.join(agg, ["study_id", "entity"], "left").select(
        "study_id", "entity", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_processed", F.lit(0)).cast("long").alias("n_processed"))
    return j.withColumn("ready", F.bool_and(F.col("n_processed") >= 1).over(
        Window.partitionBy("study_id")))


def update_manifest(manifest: DataFrame, study_id: int, action: str) -> DataFrame:
    """Mark one study's files processed or pending, or remove its entries."""
    if action == "remove":
        return manifest.where(~F.col("study_id").eqNullSafe(F.lit(study_id)))
    if action not in ("processed", "pending"):
        raise ValueError(f"unknown manifest action {action!r}")
    mine = F.col("study_id").eqNullSafe(F.lit(study_id))
    return manifest.withColumn("processed", F.when(mine, F.lit(action == "processed"))
                               .otherwise(F.col("processed")))


def portfolio_metrics(studies: DataFrame, manifest: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Studies, uploaded files, records and prediction runs (distinct dates per study, summed).

    Each source contributes columns to one union, and one aggregate adds them up: no join.
    """
    zero = F.lit(0).cast("long")
    s = studies.select(F.lit(1).cast("long").alias("s"), zero.alias("f"), zero.alias("r"),
                       zero.alias("n"))
    m = manifest.select(zero.alias("s"), F.lit(1).cast("long").alias("f"),
                        F.coalesce(F.col("record_count").cast("long"), zero).alias("r"),
                        zero.alias("n"))
    runs = (forecasts.where(F.col("study_id").isNotNull())
            .groupBy("study_id").agg(F.count_distinct("prediction_date").alias("n"))
            .select(zero.alias("s"), zero.alias("f"), zero.alias("r"), F.col("n").cast("long")))
    u = s.unionByName(m).unionByName(runs)
    return u.agg(*[F.coalesce(F.sum(c), zero).alias(name) for c, name in
                   [("s", "n_studies"), ("f", "n_files"), ("r", "n_records"), ("n", "n_runs")]])


# ------------------------------------------------------------------ DuckDB statements
# The same results stated as DuckDB SQL over the stored tables as views (upload_files,
# site_forecasts, studies); tests compare the jobs with them. Session defaults assumed:
# default study id 1; the manifest update marks study 1 processed.

# Stored predictions: rows with a study id, latest created_at (then highest id) per key.
STORED_PREDICTIONS_CTE = """
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, site_id, prediction_date
                                 ORDER BY created_at DESC, forecast_id DESC) AS r
    FROM site_forecasts WHERE study_id IS NOT NULL) WHERE r = 1)
"""

FILE_HISTORY_SQL = """
SELECT study_id,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY uploaded_at DESC, file_id DESC) AS INT)
         AS position,
       file_id, original_filename, file_type, record_count, processed
FROM upload_files
"""

INGEST_SUMMARY_SQL = """
SELECT study_id, file_type, count(*) AS n_files, coalesce(sum(record_count), 0) AS n_records,
       count(*) FILTER (WHERE processed) AS n_processed,
       count(*) FILTER (WHERE NOT processed) AS n_pending,
       CAST(round_even(CAST(coalesce(sum(file_size), 0) AS DOUBLE) / 1048576.0, 2) AS DOUBLE)
         AS size_mib
FROM upload_files
GROUP BY GROUPING SETS ((study_id, file_type), (study_id))
"""

INGEST_READINESS_SQL = """
WITH grid AS (
  SELECT s.study_id, e.entity FROM studies s,
         (VALUES ('subjects'), ('labs'), ('aes')) AS e(entity)),
counts AS (
  SELECT study_id, file_type AS entity, count(*) AS n_files,
         count(*) FILTER (WHERE processed) AS n_processed
  FROM upload_files GROUP BY 1, 2)
SELECT g.study_id, g.entity, coalesce(c.n_files, 0) AS n_files,
       coalesce(c.n_processed, 0) AS n_processed,
       bool_and(coalesce(c.n_processed, 0) >= 1) OVER (PARTITION BY g.study_id) AS ready
FROM grid g LEFT JOIN counts c USING (study_id, entity)
"""

PORTFOLIO_METRICS_SQL = """
SELECT (SELECT count(*) FROM studies) AS n_studies,
       (SELECT count(*) FROM upload_files) AS n_files,
       (SELECT coalesce(sum(record_count), 0) FROM upload_files) AS n_records,
       (SELECT coalesce(sum(n), 0) FROM (
          SELECT count(DISTINCT prediction_date) AS n FROM site_forecasts
          WHERE study_id IS NOT NULL GROUP BY study_id)) AS n_runs
"""

CONFORM_PREDICTION_HISTORY_SQL = """
SELECT forecast_id, coalesce(study_id, 1) AS study_id, site_id, prediction_date,
       predicted_total_ae, predicted_total_serious_events, predicted_total_ae_signal_count,
       predicted_new_subjects, predicted_avg_lab_ratio, predicted_risk_group, created_at
FROM site_forecasts
"""

PREDICTED_AES_BY_DATE_SQL = f"""
WITH {STORED_PREDICTIONS_CTE}
SELECT study_id, prediction_date, sum(predicted_total_ae) AS total_predicted_ae,
       count(*) AS n_sites
FROM stored GROUP BY 1, 2
"""

LIST_PREDICTIONS_SQL = f"""
WITH {STORED_PREDICTIONS_CTE}
SELECT * FROM (
  SELECT study_id,
         CAST(row_number() OVER (PARTITION BY study_id ORDER BY site_id, prediction_date DESC)
              AS INT) AS position,
         site_id, prediction_date, predicted_total_ae, predicted_risk_group
  FROM stored) WHERE position <= 20
"""

# Half-even rounding to one place of a mean, decided on the decimal text of the double
# (as Spark's bround does).
RISK_GROUP_SUMMARY_SQL = f"""
WITH {STORED_PREDICTIONS_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, site_id ORDER BY prediction_date DESC) AS r2
    FROM stored) WHERE r2 = 1),
grouped AS (
  SELECT study_id,
         CASE upper(predicted_risk_group) WHEN 'LOW' THEN 'Low' WHEN 'MEDIUM' THEN 'Medium'
              WHEN 'HIGH' THEN 'High' END AS risk_group,
         count(*) AS n_sites, avg(predicted_total_ae) AS m
  FROM latest GROUP BY 1, 2),
grid AS (
  SELECT DISTINCT s.study_id, g.risk_group FROM stored s,
         (VALUES ('Low'), ('Medium'), ('High')) AS g(risk_group))
SELECT g.study_id, g.risk_group, coalesce(x.n_sites, 0) AS n_sites,
       coalesce(CAST(CASE WHEN abs(CAST(CAST(x.m AS VARCHAR) AS DECIMAL(38, 20)) * 10) % 2 = 0.5
                          THEN trunc(CAST(CAST(x.m AS VARCHAR) AS DECIMAL(38, 20)), 1)
                          ELSE round(CAST(CAST(x.m AS VARCHAR) AS DECIMAL(38, 20)), 1) END
                     AS DOUBLE), 0.0) AS mean_predicted_ae
FROM grid g LEFT JOIN grouped x USING (study_id, risk_group)
"""

UPDATE_MANIFEST_SQL = """
SELECT file_id, study_id, filename, original_filename, file_type, file_size, file_hash,
       record_count, CASE WHEN study_id = 1 THEN true ELSE processed END AS processed,
       bronze_loaded, uploaded_at
FROM upload_files
"""
