"""Reading the stored tables: bronze rows, manifest, landing files, predictions, studies.

Each table is one Parquet dataset under a folder; only the columns a job selects are read
(Catalyst prunes the scan) and study filters are pushed into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = ["studies", "upload_files", "subject_rows", "lab_rows", "ae_rows", "landing_files",
          "site_forecasts"]


def table_path(folder: str, name: str) -> str:
    single = os.path.join(folder, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in folder else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).lab_rows``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def read_existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when the path does not exist yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
