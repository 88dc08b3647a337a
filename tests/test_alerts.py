"""Liver alerts against brute force over the same rows; all rows are made up for the test."""

import datetime as dt
import random

from safetylake.operators import gold
from safetylake.streaming import alerts

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("row_id long, study_id int, file_id long, subject_id string, visitno string, testcode string, "
          "resultvalue string, units string, reflow string, refhigh string, resultdate string, loaded_at timestamp")


def test_subjects_are_alerted_once_whenever_both_results_are_known(spark, scratch):
    rng = random.Random(6)
    rows = [(i, rng.randint(1, 2), 1, rng.choice(["P1", " p1", "P2", "P3", "P4", None]), "1", rng.choice(["ALT", "alt", "TBILI", "TBILI", "AST"]),
             rng.choice(["50", "119.9", "120", "-200", "300", "300", None]), rng.choice(["U/L", "mg/dL", None]), None,
             rng.choice(["40", "40", "40", "0", None]), rng.choice(["2024-01-05"] * 4 + ["never"]), T0 + dt.timedelta(minutes=i // 2))
            for i in range(160)]
    rows.append((999, 1, 1, "ONLY-ALT", "1", "ALT", "500", "U/L", None, "40", "2024-01-05", T0))
    found = None
    for number, (start, end) in enumerate([(0, 40), (40, 42), (42, 161)]):  # each slice is a run of its own
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        found = alerts.stream_liver_alerts(spark, f"{scratch}/in/*", SCHEMA, f"{scratch}/out", "k")
    first = {}
    for r in sorted(alerts.raised_results(spark.createDataFrame(rows, SCHEMA), "k").collect(), key=lambda r: (r["at"], r.row_id)):
        first.setdefault((r.study_id, r.subject_hash_id), {}).setdefault(r.test_code, r)
    want = {(*subject, max(t["ALT"]["at"], t["TBILI"]["at"]), t["ALT"].row_id, t["TBILI"].row_id, t["ALT"].uln_ratio, t["TBILI"].uln_ratio)
            for subject, t in first.items() if len(t) == 2}
    got = [(r.study_id, r.subject_hash_id, r.us, r.alt_row_id, r.tbili_row_id, r.alt_ratio, r.tbili_ratio)
           for r in found.selectExpr("*", "unix_micros(alert_at) us").collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 4
    assert len({s for s in first if len(first[s]) == 1}) >= 1 and gold.SUBJECT_KEY == found.columns[:2]
