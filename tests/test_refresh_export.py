import datetime as dt
import pathlib

from pyspark.sql import functions as F

from safetylake.plans import export
from safetylake.plans.layers import Layers
from safetylake.operators import history

from helpers import aes, labs, studies, subjects

AS_OF = dt.date(2026, 9, 30)


def bronze(spark, subject_rows):
    return {"subject_rows": subjects(spark, subject_rows), "lab_rows": labs(spark, []),
            "ae_rows": aes(spark, [])}


def versions(folder):
    """Every version folder of every table, with the newest file in it."""
    return {str(p) for p in pathlib.Path(folder).glob("*/v0*/**/*.parquet")}


def test_gold_export_round_trip(spark, scratch, data_dir):
    ly = Layers(spark, f"{data_dir}/sf0.001", "k", AS_OF)
    tables = {"gold_aes": ly.gold_aes, "gold_subjects": ly.gold_subjects}
    export.export_tables(tables, scratch)
    back = export.read_back_tables(spark, scratch, list(tables))
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "study_id"]
        want = df.select("study_id", *[F.col(c).cast("string").alias(c) for c in cols])
        got = back.where(F.col("table_name") == name).select(
            "study_id", *[F.col("row")[c].alias(c) for c in cols])
        want = want.na.replace("", None)
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0, name


def test_issue_export_is_one_ordered_file(spark, scratch, data_dir):
    ly = Layers(spark, f"{data_dir}/sf0.001", "k", AS_OF)
    path = f"{scratch}/issues.csv"
    export.export_issues(ly.quality_issues, path)
    back = export.read_back_issues(spark, path)
    assert back.count() == ly.quality_issues.count()
    import glob
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    labels = set(r.source_label for r in back.select("source_label").distinct().collect())
    assert labels <= {"Subjects", "Labs", "Adverse Events"}


def test_issue_export_computes_each_issue_once(spark, scratch, data_dir):
    issues = Layers(spark, f"{data_dir}/sf0.001", "k", AS_OF).quality_issues
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    export.export_issues(issues.mapInArrow(counted, issues.schema), f"{scratch}/counted.csv")
    assert computed.value == issues.count()


def test_upsert_prefers_updates_then_latest_history(spark):
    hist = spark.createDataFrame([
        (1, 1, "S1", dt.date(2024, 1, 1), 5, 0, 0, 1, 1.0, "Low", dt.datetime(2024, 1, 1)),
        (2, 1, "S1", dt.date(2024, 1, 1), 9, 0, 0, 1, 1.0, "high", dt.datetime(2024, 1, 2)),
        (3, None, "S2", dt.date(2024, 1, 1), 7, 0, 0, 1, 1.0, "Low", dt.datetime(2024, 1, 1)),
    ], "forecast_id long, study_id int, site_id string, prediction_date date, "
       "predicted_total_ae int, predicted_total_serious_events int, "
       "predicted_total_ae_signal_count int, predicted_new_subjects int, "
       "predicted_avg_lab_ratio double, predicted_risk_group string, created_at timestamp")
    conformed = history.conform_prediction_history(hist, 1)
    assert conformed.where("forecast_id = 3").first().study_id == 1
    upd = spark.createDataFrame([(1, "S2", dt.date(2024, 1, 1), 1, 0, 0, 1, 0.5, "Medium")],
                                "study_id int, site_id string, prediction_date date, "
                                "predicted_total_ae int, predicted_total_serious_events int, "
                                "predicted_total_ae_signal_count int, predicted_new_subjects int, "
                                "predicted_avg_lab_ratio double, predicted_risk_group string")
    merged = {r.site_id: (r.predicted_total_ae, r.predicted_risk_group)
              for r in history.upsert_predictions(conformed, upd).collect()}
    assert merged == {"S1": (9, "high"), "S2": (1, "Medium")}
