"""Run settings read from the Spark session.

Jobs take their pseudonymisation secret, reporting date and working folder from the
session configuration, so a deployment sets them once per cluster or per submit:

* ``spark.safetylake.secret`` - HMAC key for subject pseudonyms. Required on a
  cluster; a local session without it uses a fixed demonstration key and logs a warning.
* ``spark.safetylake.asOf`` - reporting date (yyyy-MM-dd) for predictions; defaults to
  today's UTC date.
* ``spark.safetylake.defaultStudyId`` - study id given to legacy prediction rows (default 1).
* ``spark.checkpoint.dir`` - the shared folder where jobs write tables, exports, stream
  checkpoints and lineage cuts. Only when it is unset (local runs and tests) is a new local
  folder created and registered.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEMO_SECRET = "safetylake-demonstration-key"


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process, as in trials and tests."""
    return spark.sparkContext.master.split("[")[0] == "local"


def secret(spark: SparkSession) -> str:
    value = spark.conf.get("spark.safetylake.secret", None)
    if not value:
        if not is_local(spark):
            raise ValueError("set spark.safetylake.secret: subject pseudonyms need a key of their own")
        log.warning("spark.safetylake.secret is not set; using the demonstration key")
        return DEMO_SECRET
    return value


def as_of(spark: SparkSession) -> dt.date:
    value = spark.conf.get("spark.safetylake.asOf", None)
    if value:
        return dt.date.fromisoformat(value)
    return dt.datetime.now(dt.timezone.utc).date()


def default_study_id(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.safetylake.defaultStudyId", "1"))


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; a new local one only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="safetylake-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    root = work_root(spark)
    path = f"{root.rstrip('/')}/safetylake/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
