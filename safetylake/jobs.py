"""Ready-to-run jobs: each takes a Spark session and the folder of stored tables.

Every job reads the tables it needs from ``folder``, builds its result with the operators of
this package and returns a lazy DataFrame (jobs that write - ingest, refresh, exports,
merges - write under the session's checkpoint folder first and return what they stored).
Secret, reporting date and default study come from the session (see ``plans.settings``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import arms, audit, browse, cohort, headers, history, ingest, metrics, payload, risk_history, silver
from .plans import export, refresh, report, settings
from .plans.layers import Layers
from .plans.store import TableStore
from .sources import landing
from .sources.tables import Tables
from .streaming.ingest import load_batch, loaded_rows, with_landed_rows
from .streaming.sink import BatchLog


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers(spark, folder, settings.secret(spark), settings.as_of(spark))


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ----------------------------------------------------------------- cleaning layers


def silver_subjects(spark, folder):
    return layers(spark, folder).silver_subjects


def silver_labs(spark, folder):
    return layers(spark, folder).silver_labs


def silver_aes(spark, folder):
    return layers(spark, folder).silver_aes


def quality_issues(spark, folder):
    return layers(spark, folder).quality_issues


def silver_duplicate_rows(spark, folder):
    return layers(spark, folder).duplicate_rows


def dropped_corrections(spark, folder):
    ly = layers(spark, folder)
    labs = silver.annotate_labs(None, checked=ly.labs_checked, keep_bucket=True)
    return audit.dropped_corrections(ly.subjects_annotated, labs, ly.aes_annotated)


def upload_outcomes(spark, folder):
    ly = layers(spark, folder)
    return audit.upload_outcomes(_t(spark, folder).upload_files, ly.subjects_annotated, ly.labs_annotated,
                                 ly.aes_annotated)


def propose_header_aliases(spark, folder):
    """Bronze column that each delivered field feeds, to find headers that no alias covers."""
    t = _t(spark, folder)
    return headers.propose_header_aliases(t.subject_rows, t.lab_rows, t.ae_rows)


def site_risk_history(spark, folder):
    """When each site's risk rose: its totals and tier at every past month end."""
    t = _t(spark, folder)
    return risk_history.site_risk_history(t.subject_rows, t.ae_rows)


def site_data_quality(spark, folder):
    ly = layers(spark, folder)
    return audit.site_data_quality(ly.subjects_annotated, ly.labs_checked, ly.aes_checked)


def gold_subjects(spark, folder):
    return layers(spark, folder).gold_subjects


def gold_labs(spark, folder):
    return layers(spark, folder).gold_labs


def gold_aes(spark, folder):
    return layers(spark, folder).gold_aes


def site_summary(spark, folder):
    return layers(spark, folder).site_summary


def site_predictions(spark, folder):
    return layers(spark, folder).site_predictions


def subject_activity(spark, folder):
    return layers(spark, folder).subject_activity.select(
        "study_id", "subject_hash_id", "site_id", "n_labs", "n_aes")


def lab_unit_conversions(spark, folder):
    return silver.lab_unit_conversions(layers(spark, folder).labs_checked)


def normalize_bronze_dates(spark, folder):
    t = _t(spark, folder)
    return payload.normalize_bronze_dates(t.subject_rows, t.lab_rows, t.ae_rows)


def flag_above_uln(spark, folder):
    return payload.flag_above_uln(layers(spark, folder).silver_labs)


# ----------------------------------------------------------------- alternative loader


def extract_payload_fields(spark, folder):
    return payload.extract_payload_fields(_t(spark, folder).ae_rows)


def clean_labs_from_payload(spark, folder):
    t = _t(spark, folder)
    return payload.clean_labs_from_payload(t.lab_rows, t.subject_rows)


def subjects_by_short_pseudonym(spark, folder):
    return payload.subjects_by_short_pseudonym(_t(spark, folder).subject_rows)


# ----------------------------------------------------------------- forecasting


def site_monthly_aes(spark, folder):
    return layers(spark, folder).site_monthly_aes


def forecast_site_aes(spark, folder):
    return layers(spark, folder).forecast_site_aes


def scale_site_features(spark, folder):
    return layers(spark, folder).scale_site_features


def cluster_site_risk(spark, folder):
    return layers(spark, folder).cluster_site_risk


# ----------------------------------------------------------------- cohort and metrics


def filter_subjects(spark, folder, site_id=None, arm=None, date_from=None, date_to=None):
    kept = cohort.filter_subjects(layers(spark, folder).gold_subjects, site_id, arm, date_from, date_to)
    return kept.select("study_id", "subject_hash_id", "site_id", "arm", "start_date")


def filter_aes(spark, folder, severity=None, site_id=None, arm=None, date_from=None, date_to=None):
    ly = layers(spark, folder)
    kept = cohort.filter_aes(ly.gold_aes, ly.gold_subjects, severity, site_id, arm, date_from, date_to)
    return kept.select("study_id", "subject_hash_id", "ae_id", "severity", "ae_start_date")


def filter_labs(spark, folder, test_code=None, site_id=None, arm=None, date_from=None,
                date_to=None):
    ly = layers(spark, folder)
    kept = cohort.filter_labs(ly.flagged_labs, ly.gold_subjects, test_code, site_id, arm, date_from,
                              date_to)
    return kept.select("study_id", "subject_hash_id", "visit_no", "test_code", "result_date",
                       "result_value")


def search_issues(spark, folder, text=None, source_table=None, action=None):
    return cohort.search_issues(layers(spark, folder).quality_issues, text, source_table, action)


def ae_incidence_by_arm(spark, folder):
    ly = layers(spark, folder)
    return arms.ae_incidence_by_arm(ly.gold_subjects, ly.gold_aes)


def lab_shift_table(spark, folder):
    ly = layers(spark, folder)
    return arms.lab_shift_table(ly.gold_subjects, ly.gold_labs)


def time_to_serious_ae(spark, folder):
    ly = layers(spark, folder)
    return arms.time_to_serious_ae(ly.gold_subjects, ly.gold_labs, ly.gold_aes)


def arm_dashboard(spark, folder, site_id=None, severity=None, test_code=None, date_from=None,
                  date_to=None):
    settings.work_root(spark)
    ly = layers(spark, folder)
    return arms.arm_dashboard(ly.gold_subjects, ly.flagged_labs, ly.gold_aes, site_id, severity, test_code,
                              date_from, date_to)


def subject_lab_timeline(spark, folder, subject_hash_id=None):
    settings.work_root(spark)
    return browse.subject_lab_timeline(layers(spark, folder).gold_labs, subject_hash_id)


def list_issues(spark, folder, page_size=100):
    """All pages of the issue log."""
    settings.work_root(spark)
    ly = layers(spark, folder)
    bronze = {"subjects": ly.bronze("subject_rows"), "labs": ly.bronze("lab_rows"), "aes": ly.bronze("ae_rows")}
    return browse.list_issues(ly.quality_issues, bronze, _t(spark, folder).upload_files, page_size)


def preview_table(spark, folder, table_name="silver_labs", page_size=100):
    """All pages of a bronze, silver, gold or site table, in the order people read ids."""
    settings.work_root(spark)
    ly = layers(spark, folder)
    if table_name in ("subject_rows", "lab_rows", "ae_rows"):
        rows = ly.bronze(table_name)
        return browse.preview_table(rows, rows.columns, [F.col("row_id")], page_size)
    if table_name in ("site_summary", "site_predictions"):
        rows = ly.table(table_name)
        return browse.preview_table(rows.withColumn("row_id", F.lit(None).cast("long")), rows.columns,
                                    [F.col("site_id")], page_size)
    last = {"subjects": [], "labs": [F.col("result_date")], "aes": [F.coalesce("ae_id", F.lit(""))]}
    layer, _, entity = table_name.partition("_")
    if layer not in ("silver", "gold") or entity not in last:
        raise ValueError(f"no table {table_name!r} to preview")
    rows = ly.records(table_name)
    columns = [c for c in rows.columns if c not in ("row_id", "_id")]
    order = [*browse.natural_order("_id"), *last[entity], F.col("row_id")]
    return browse.preview_table(rows, columns, order, page_size)


def enrollment_by_site(spark, folder):
    return metrics.enrollment_by_site(layers(spark, folder).gold_subjects)


def sex_distribution(spark, folder):
    return metrics.sex_distribution(layers(spark, folder).gold_subjects)


def age_histogram(spark, folder, bins: int = 15):
    return metrics.age_histogram(layers(spark, folder).gold_subjects, bins)


def arm_distribution(spark, folder):
    return metrics.arm_distribution(layers(spark, folder).gold_subjects)


def aes_by_severity(spark, folder):
    return metrics.aes_by_severity(layers(spark, folder).gold_aes)


def aes_by_site(spark, folder):
    ly = layers(spark, folder)
    return metrics.aes_by_site(ly.gold_aes, ly.gold_subjects)


def ae_timeline(spark, folder):
    return metrics.ae_timeline(layers(spark, folder).gold_aes)


def serious_split(spark, folder):
    return metrics.serious_split(layers(spark, folder).gold_aes)


def lab_mean_by_visit(spark, folder, test_code: str = "ALT"):
    return metrics.lab_mean_by_visit(layers(spark, folder).flagged_labs, test_code)


def lab_mean_by_month(spark, folder, test_code: str = "ALT"):
    return metrics.lab_mean_by_month(layers(spark, folder).flagged_labs, test_code)


def lab_signals_by_test(spark, folder):
    return metrics.lab_signals_by_test(layers(spark, folder).flagged_labs)


def lab_signals_by_site(spark, folder):
    ly = layers(spark, folder)
    return metrics.lab_signals_by_site(ly.flagged_labs, ly.gold_subjects)


def liver_flag_rows(spark, folder):
    ly = layers(spark, folder)
    return metrics.liver_flag_rows(ly.flagged_labs, ly.studies)


def cohort_overview(spark, folder):
    ly = layers(spark, folder)
    return metrics.cohort_overview(ly.gold_subjects, ly.flagged_labs, ly.gold_aes, ly.studies)


def headline_metrics(spark, folder):
    ly = layers(spark, folder)
    return metrics.headline_metrics(ly.gold_subjects, ly.flagged_labs, ly.gold_aes, ly.studies)


def filter_values(spark, folder):
    ly = layers(spark, folder)
    return metrics.filter_values(ly.gold_subjects, ly.flagged_labs, ly.gold_aes)


def study_overview(spark, folder):
    ly = layers(spark, folder)
    return metrics.study_overview(ly.gold_subjects, ly.studies)


def demographics(spark, folder):
    ly = layers(spark, folder)
    return metrics.demographics(ly.gold_subjects, ly.studies)


def lab_summary(spark, folder):
    ly = layers(spark, folder)
    return metrics.lab_summary(ly.flagged_labs, ly.studies)


def liver_flag_subjects(spark, folder):
    ly = layers(spark, folder)
    return metrics.liver_flag_subjects(ly.flagged_labs, ly.studies)


def hys_law_subjects(spark, folder):
    return metrics.hys_law_subjects(layers(spark, folder).flagged_labs)


def ae_summary(spark, folder):
    ly = layers(spark, folder)
    return metrics.ae_summary(ly.gold_aes, ly.studies)


def site_safety_report(spark, folder):
    ly = layers(spark, folder)
    return metrics.site_safety_report(ly.gold_subjects, ly.flagged_labs, ly.gold_aes,
                                      ly.subject_activity)


def study_risk(spark, folder):
    ly = layers(spark, folder)
    return metrics.study_risk(metrics.liver_flag_subjects(ly.flagged_labs, ly.studies),
                              metrics.ae_summary(ly.gold_aes, ly.studies), ly.gold_subjects,
                              ly.studies)


def serious_ae_share(spark, folder):
    ly = layers(spark, folder)
    return metrics.serious_ae_share(ly.gold_subjects, ly.gold_aes, ly.studies)


def top_ae_terms(spark, folder, k: int = 15):
    return metrics.top_ae_terms(layers(spark, folder).gold_aes, k)


def top_sites(spark, folder, k: int = 10):
    return metrics.top_sites(layers(spark, folder).gold_subjects, k)


def top_lab_tests(spark, folder, k: int = 10):
    return metrics.top_lab_tests(layers(spark, folder).flagged_labs, k)


def recent_ae_trend(spark, folder, k: int = 12):
    return metrics.recent_ae_trend(layers(spark, folder).gold_aes, k)


def issue_summary(spark, folder):
    return metrics.issue_summary(layers(spark, folder).quality_issues)


def approx_distinct_subjects_by_test(spark, folder):
    return metrics.approx_distinct_subjects_by_test(_t(spark, folder).lab_rows)


def safety_report(spark, folder):
    return report.safety_report(layers(spark, folder), _t(spark, folder).upload_files)


# ----------------------------------------------------------------- layers as a whole


def layer_counts(spark, folder, target=None):
    """Rows of every layer per study, counted in the stored tables under ``target``.

    They are brought up to date first, which builds each layer once, or not at all when bronze has
    not changed since.
    """
    ly = layers(spark, folder)
    store = TableStore(spark, target or settings.new_run_dir(spark, "layers"))
    bronze = {n: ly.bronze(n) for n in ("subject_rows", "lab_rows", "ae_rows")}
    refresh.refresh_studies(store, bronze, ly.studies, ly.secret, ly.as_of)
    tables = {("bronze", entity): rows for entity, rows in zip(("subjects", "labs", "aes"), bronze.values(), strict=True)}
    tables |= {(layer, entity): store.read(f"{layer}_{entity}")
               for layer in ("silver", "gold") for entity in ("subjects", "labs", "aes")}
    tables["gold", "sites"] = store.read("gold_subjects").select("study_id", "site_id").distinct()
    tables["prediction", "sites"] = store.read("site_predictions")
    return metrics.layer_counts(ly.studies, tables)


def layer_completeness(spark, folder):
    ly = layers(spark, folder)

    def has(df: DataFrame, name: str) -> DataFrame:
        return df.select("study_id").distinct().withColumn(name, F.lit(True))

    j = (ly.studies.select("study_id")
         .join(has(ly.bronze("subject_rows"), "b"), "study_id", "left")
         .join(has(ly.silver_subjects, "s"), "study_id", "left")
         .join(has(ly.gold_subjects, "g"), "study_id", "left")
         .join(has(ly.site_predictions, "p"), "study_id", "left"))
    b = F.coalesce("b", F.lit(False))
    s = b & F.coalesce("s", F.lit(False))
    g = s & F.coalesce("g", F.lit(False))
    p = g & F.coalesce("p", F.lit(False))
    return j.select("study_id", b.alias("bronze_complete"), s.alias("silver_complete"),
                    g.alias("gold_complete"), p.alias("prediction_complete"))


# Jobs that write take ``target``, the folder of the tables to create or update. Without it each
# call writes to a new folder under the session's checkpoint folder.


def refresh_study(spark, folder, target=None, studies=None):
    """Rebuild the derived tables of ``studies`` (ids; all when None) and count every table's rows."""
    ly = layers(spark, folder)
    store = TableStore(spark, target or settings.new_run_dir(spark, "refresh"))
    bronze = {n: ly.bronze(n) for n in ("subject_rows", "lab_rows", "ae_rows")}
    every = ly.studies.select("study_id")
    chosen = every if studies is None else every.where(F.col("study_id").isin(*studies))
    refresh.refresh_studies(store, bronze, chosen, ly.secret, ly.as_of)
    return refresh.table_counts(spark, store, every)


def export_layer(spark, folder, target=None):
    ly = layers(spark, folder)
    path = target or settings.new_run_dir(spark, "export")
    tables = {"gold_subjects": ly.gold_subjects, "gold_labs": ly.gold_labs,
              "gold_aes": ly.gold_aes}
    export.export_tables(tables, path)
    return export.read_back_tables(spark, path, list(tables))


def export_issues(spark, folder, target=None):
    settings.work_root(spark)
    path = (target or settings.new_run_dir(spark, "issues")) + "/issues.csv"
    export.export_issues(layers(spark, folder).quality_issues, path)
    return export.read_back_issues(spark, path)


# ----------------------------------------------------------------- predictions and manifest


def conform_prediction_history(spark, folder):
    return history.conform_prediction_history(_t(spark, folder).site_forecasts,
                                              settings.default_study_id(spark))


def _stored(spark, folder):
    return history.stored_predictions(history.conform_prediction_history(
        _t(spark, folder).site_forecasts.where(F.col("study_id").isNotNull()), 0))


def upsert_site_predictions(spark, folder, target=None):
    ly = layers(spark, folder)
    store = TableStore(spark, target or settings.new_run_dir(spark, "predictions"))
    hist = history.conform_prediction_history(_t(spark, folder).site_forecasts,
                                              settings.default_study_id(spark))
    return history.merge_predictions(store, "site_predictions_history", hist, ly.site_predictions)


def risk_group_summary(spark, folder):
    return history.risk_group_summary(_stored(spark, folder))


def predicted_aes_by_date(spark, folder):
    return history.predicted_aes_by_date(_stored(spark, folder))


def high_risk_burden(spark, folder):
    return history.high_risk_burden(_stored(spark, folder), layers(spark, folder).site_summary)


def list_predictions(spark, folder, k: int = 20):
    return history.list_predictions(_stored(spark, folder), k)


def search_history(spark, folder, text="01", file_type=None, site_id=None, risk_group=None):
    return cohort.search_history(_t(spark, folder).upload_files, _stored(spark, folder), text, file_type,
                                 site_id, risk_group)


def file_history(spark, folder):
    settings.work_root(spark)
    return history.file_history(_t(spark, folder).upload_files)


def ingest_summary(spark, folder):
    return history.ingest_summary(_t(spark, folder).upload_files)


def ingest_readiness(spark, folder):
    t = _t(spark, folder)
    return history.ingest_readiness(t.studies, t.upload_files)


def update_manifest(spark, folder, study_id: int = 1, action: str = "processed", target=None):
    store = TableStore(spark, target or settings.new_run_dir(spark, "manifest"))
    earlier = store.read("upload_files")
    files = _t(spark, folder).upload_files if earlier is None else earlier
    changed = history.update_manifest(files, study_id, action)
    store.write("upload_files", changed, partition_by=None)
    return store.read("upload_files")


def portfolio_metrics(spark, folder):
    t = _t(spark, folder)
    return history.portfolio_metrics(t.studies, t.upload_files, t.site_forecasts)


# ----------------------------------------------------------------- landed files


def parse_landing_csv(spark, folder):
    return landing.parse_landing_csv(_t(spark, folder).landing_files)


def parse_landing_xml(spark, folder):
    return landing.parse_landing_xml(_t(spark, folder).landing_files)


def parse_landing_ndjson(spark, folder):
    return landing.parse_landing_ndjson(_t(spark, folder).landing_files)


def new_landing_files(spark, folder):
    t = _t(spark, folder)
    return landing.new_landing_files(t.landing_files, t.upload_files)


def file_manifest(spark, folder):
    return landing.file_manifest(_t(spark, folder).landing_files)


def validate_landing_files(spark, folder):
    return landing.validate_landing_files(_t(spark, folder).landing_files)


def audit_landing_headers(spark, folder):
    return landing.audit_landing_headers(_t(spark, folder).landing_files)


def ingest_landing_files(spark, folder, target=None):
    t = _t(spark, folder)
    log = BatchLog(spark, target or settings.new_run_dir(spark, "ingest"))
    load_batch(spark, t.landing_files, t.upload_files, log, log.next_batch())
    return loaded_rows(log)


def refresh_from_landing(spark, folder, target=None):
    """Load newly landed files and rebuild all derived tables from stored and landed rows together.

    Returns each site's totals and risk tier. A later run on the same ``target`` loads only new files.
    """
    target = target or settings.new_run_dir(spark, "landed")
    ingest_landing_files(spark, folder, target)
    ly = layers(spark, folder)
    bronze = with_landed_rows(BatchLog(spark, target), {
        n: ly.bronze(n) for n in ("subject_rows", "lab_rows", "ae_rows")})
    studies = reduce(DataFrame.union, [rows.select("study_id") for rows in bronze.values()])
    store = TableStore(spark, target)
    refresh.refresh_studies(store, bronze, studies, ly.secret, ly.as_of)
    tiers = store.read("site_predictions").select("study_id", "site_id", "predicted_risk_group")
    return store.read("site_summary").join(tiers, ["study_id", "site_id"], "left")


def new_bronze_records(spark, folder):
    t = _t(spark, folder)
    rows = ingest.ingest_rows(t.landing_files, t.upload_files)
    return ingest.new_bronze_records(rows, t.subject_rows, t.lab_rows, t.ae_rows)
