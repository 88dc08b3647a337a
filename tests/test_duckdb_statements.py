"""Jobs compared with their DuckDB statements on the stored sf0.01 tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from safetylake import jobs
from safetylake.operators import  metrics

TABLES = ["studies", "upload_files", "site_forecasts", "landing_files", "subject_rows", "ae_rows", "lab_rows"]
# These carry the keyed subject hash: stated for the key used when no secret is configured.
KEYED = {
    "silver_subjects": metrics.SILVER_SUBJECTS_SQL,
    "gold_subjects": metrics.GOLD_SUBJECTS_SQL,
    "silver_aes": metrics.SILVER_AES_SQL,
    "gold_aes": metrics.GOLD_AES_SQL,
    "hys_law_subjects": metrics.HYS_LAW_SUBJECTS_SQL,
    "subject_activity": metrics.SUBJECT_ACTIVITY_SQL,
    "silver_labs": metrics.SILVER_LABS_SQL,
    "gold_labs": metrics.GOLD_LABS_SQL,
    "flag_above_uln": metrics.FLAG_ABOVE_ULN_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keyed_job_matches_duckdb_statement(spark, duck, data_dir, name):
    from safetylake.plans.settings import DEMO_SECRET
    spark.conf.set("spark.safetylake.secret", DEMO_SECRET)
    try:
        got_df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
        cols = got_df.columns
        got = Counter(tuple(_norm(v) for v in r) for r in got_df.collect())
    finally:
        spark.conf.set("spark.safetylake.secret", "test-key")
    rel = duck.sql(KEYED[name])
    assert [c.lower() for c in rel.columns] == cols
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert got == want
