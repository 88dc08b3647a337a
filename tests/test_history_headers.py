"""Risk history against snapshots built month by month, and header proposals; all rows are made up for the test."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from safetylake.operators import headers, risk_history
from safetylake.plans.layers import Layers
from tests.helpers import aes, labs, subjects


def test_history_equals_layers_built_from_each_snapshot(spark):
    rng = random.Random(4)
    months = [dt.datetime(2023, 11, 30, 23, 59, 59), dt.datetime(2023, 12, 1), dt.datetime(2024, 3, 9), dt.datetime(2024, 4, 2)]
    people = [(i, rng.randint(1, 2), 1, rng.choice(["P1", " p2", "P2", "P3", "P4", "P5", None]), rng.choice(["S1", "S1", "S2", "S3", None]),
               rng.choice("MF"), "1980-01-05", "Placebo", "2023-02-01") for i in rng.sample(range(1000), 40)]
    events = [(i, rng.randint(1, 2), 1, rng.choice(["P1", "P1", "P2", "p3", "P5", "P9", None]), rng.choice(["A", "B", "C", "D", "E", "F", None]),
               "1", rng.choice(["Rash", "Rash", None]), rng.choice(["severe", "mild", None]), "Y", rng.choice(["Y", "N", None]),
               rng.choice(["2024-01-01", "2024-01-01", "never"])) for i in rng.sample(range(1000), 120)]
    events = [(*e[:5], None if e[6] is None else e[5], *e[6:]) for e in events]
    at = spark.createDataFrame([(i, m) for i, m in enumerate(months)], "_n int, loaded_at timestamp")
    people = subjects(spark, people).selectExpr("*", "cast(pmod(hash(row_id), 4) as int) _n").join(at, "_n").drop("_n")
    events = aes(spark, events).selectExpr("*", "cast(pmod(hash(row_id), 4) as int) _n").join(at, "_n").drop("_n")
    # No study 1 row arrives in December.
    people, events = (t.where("study_id = 2 or month(loaded_at) != 12").checkpoint() for t in (people, events))

    want, previous = set(), {}
    for month in months:
        loaded = {"subject_rows": people, "ae_rows": events, "lab_rows": labs(spark, [])}
        ly = Layers(spark, None, "k", dt.date(2024, 5, 1), {n: t.where(f"loaded_at <= '{month}'") if n != "lab_rows" else t
                                                            for n, t in loaded.items()}, cut_lineage=False)
        studies, tiers = {1, 2} if month.month != 12 else {2}, {}
        for r in ly.site_summary.where(F.col("study_id").isin(studies)).collect():
            key, serious, signals = (r.study_id, r.site_id), r.total_serious_events, r.total_ae_signal_count
            tiers[key] = "High" if serious > 5 or signals > 3 else "Medium" if serious > 2 or signals > 1 else "Low"
            want.add((*key, month.date().replace(day=1), r.total_subjects, r.total_adverse_events, serious, signals,
                      tiers[key], previous.get(key)))
        previous = {k: v for k, v in previous.items() if k[0] not in studies} | tiers
    got = [tuple(r) for r in risk_history.site_risk_history(people, events).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert len({r[7] for r in got}) > 1 and any(r[8] not in (None, r[7]) for r in got)


def test_fields_are_proposed_for_the_column_they_agree_with(spark):
    rows = [({"Subject_ID": "P1", "Where": " S1 ", "sex": "M", "Sex": None, "blank": " ", "other": "x"}, "P1", "S1", "M"),
            ({"Subject_ID": "P2", "Where": "S2", "sex": "f", "other": "P2"}, " P2", "S3", "F"),
            ({"Where": "S2", "other": "M"}, "P3", "S2", "M")]
    bronze = subjects(spark, [(i, 1, 1, p, site, sex, None, None, None, json.dumps(raw)) for i, (raw, p, site, sex) in enumerate(rows)]
                      + [(9, 1, 1, "P9", "S9", "F", None, None, None, None)])
    got = {r.source_field: tuple(r)[2:] for r in headers.propose_columns(bronze, "subjects").collect()}
    assert got == {"Subject_ID": (2, "subject_id", "subject_id", 2), "Where": (3, None, "site_id", 2),
                   "sex": (2, "sex", "sex", 1), "other": (3, None, "sex", 1)}
