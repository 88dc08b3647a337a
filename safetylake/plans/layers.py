"""The derived layers of one set of bronze tables, built lazily and shared.

``Layers`` wires the operators together: bronze -> annotated rows -> silver -> gold ->
site summary -> predictions. Each property is a lazy DataFrame built once per object, so a
job that needs several layers composes them into one plan, and Catalyst prunes whatever a
query does not read.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast, gold, silver
from ..sources.tables import Tables
from .settings import work_root


class Layers:
    def __init__(self, spark: SparkSession, folder: str | None, secret: str, as_of: dt.date,
                 bronze: dict[str, DataFrame] | None = None, cut_lineage: bool = True):
        if not secret:
            raise ValueError("a pseudonymisation secret is required")
        self.spark = spark
        self.cut_lineage = cut_lineage
        self.tables = Tables(spark, folder) if folder else None
        self.secret = secret
        self.as_of = as_of
        self._bronze = bronze or {}

    def bronze(self, name: str) -> DataFrame:
        if name in self._bronze:
            return self._bronze[name]
        return getattr(self.tables, name)

    @property
    def studies(self) -> DataFrame:
        return self.bronze("studies")

    # annotated bronze
    @cached_property
    def subjects_annotated(self) -> DataFrame:
        return silver.annotate_subjects(self.bronze("subject_rows"))

    @cached_property
    def labs_checked(self) -> DataFrame:
        return silver.check_labs(self.bronze("lab_rows"))

    @cached_property
    def aes_checked(self) -> DataFrame:
        return silver.check_aes(self.bronze("ae_rows"))

    @cached_property
    def labs_annotated(self) -> DataFrame:
        return silver.annotate_labs(None, checked=self.labs_checked)

    @cached_property
    def aes_annotated(self) -> DataFrame:
        return silver.annotate_aes(None, checked=self.aes_checked)

    # silver
    @cached_property
    def silver_subjects(self) -> DataFrame:
        return silver.silver_subjects(None, self.secret, self.subjects_annotated)

    @cached_property
    def silver_labs(self) -> DataFrame:
        return silver.silver_labs(None, self.secret, self.labs_annotated)

    @cached_property
    def silver_aes(self) -> DataFrame:
        return silver.silver_aes(None, self.secret, self.aes_annotated)

    @cached_property
    def quality_issues(self) -> DataFrame:
        return silver.quality_issues(self.subjects_annotated, self.labs_checked,
                                     self.aes_checked)

    @cached_property
    def duplicate_rows(self) -> DataFrame:
        return silver.duplicate_rows(self.subjects_annotated, self.labs_annotated,
                                     self.aes_annotated)

    # gold
    @cached_property
    def gold_subjects(self) -> DataFrame:
        return gold.gold_subjects(self.silver_subjects)

    @cached_property
    def flagged_labs(self) -> DataFrame:
        return gold.flagged_labs(self.silver_labs)

    @cached_property
    def gold_labs(self) -> DataFrame:
        return gold.gold_labs(self.silver_labs, self.silver_subjects)

    @cached_property
    def gold_aes(self) -> DataFrame:
        return gold.gold_aes(self.silver_aes)

    @cached_property
    def subject_activity(self) -> DataFrame:
        return gold.subject_activity(self.gold_subjects, self.flagged_labs, self.gold_aes)

    def _small(self, df: DataFrame) -> DataFrame:
        """Checkpoint a per-site result (bounded by the number of sites, not by the data) so
        the several branches that read it do not each recompute it from bronze."""
        if not self.cut_lineage:
            return df
        work_root(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def site_summary(self) -> DataFrame:
        return gold.site_summary(self.gold_subjects, self.flagged_labs, self.gold_aes)

    @cached_property
    def site_predictions(self) -> DataFrame:
        return gold.site_predictions(self.site_summary, self.as_of)

    # forecasting
    @cached_property
    def site_monthly_aes(self) -> DataFrame:
        return forecast.site_monthly_aes(self.gold_aes, self.gold_subjects)

    @cached_property
    def forecast_site_aes(self) -> DataFrame:
        return forecast.forecast_site_aes(self.site_summary, self.site_monthly_aes)

    # Feature scaling and clustering read the site summary in several branches: they use
    # checkpointed copies of the per-site inputs so each is computed from bronze once.
    @cached_property
    def _shared_summary(self) -> DataFrame:
        return self._small(self.site_summary)

    @cached_property
    def _shared_forecast(self) -> DataFrame:
        return self._small(forecast.forecast_site_aes(self._shared_summary, self.site_monthly_aes))

    @cached_property
    def scale_site_features(self) -> DataFrame:
        return forecast.scale_site_features(self._shared_summary, self._shared_forecast)

    @cached_property
    def cluster_site_risk(self) -> DataFrame:
        return forecast.cluster_site_risk(
            self.scale_site_features, self._shared_summary,
            gold.site_predictions(self._shared_summary, self.as_of), self._shared_forecast)

    def table(self, name: str) -> DataFrame:
        """A derived table by name (silver_subjects, gold_labs, site_summary, ...)."""
        return getattr(self, name)

    def records(self, name: str) -> DataFrame:
        """A silver or gold table with the bronze ``row_id`` and cleaned subject id (``_id``) of each row."""
        carry = ["row_id", "_id"]
        layer, _, entity = name.partition("_")
        annotated = getattr(self, f"{entity}_annotated")
        rows = getattr(silver, f"silver_{entity}")(None, self.secret, annotated, carry)
        if layer == "silver":
            return rows
        if entity == "labs":
            return gold.gold_labs(rows, self.silver_subjects, carry)
        return getattr(gold, name)(rows, carry)
