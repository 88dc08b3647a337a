"""Alerting once per subject, as soon as raised ALT and raised bilirubin are both known.

The two results that make up the pattern may arrive months apart and in either order. The stream
keeps, for each subject with a raised result, the first one of each kind: a few numbers, however
many results the subject has. Nothing is dropped for being late, so there is no watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.text import norm_code
from ..functions.values import literal_map
from ..operators import gold, silver

RAISED = {"ALT": 3.0, "TBILI": 2.0}  # from how many times the upper limit of normal on
ALERTS = ("study_id int, subject_hash_id string, alert_at timestamp, alt_row_id long, tbili_row_id long, "
          "alt_ratio double, tbili_ratio double")
# The first raised result of each kind: when it was loaded (microseconds), its row and its ratio.
STATE = "alt array<double>, alt_at array<long>, tbili array<double>, tbili_at array<long>"


RESULT = "study_id int, subject_hash_id string, test_code string, row_id long, uln_ratio double, at long, raised boolean"


def raised_results(labs: DataFrame, secret: str) -> DataFrame:
    """Valid ALT and bilirubin results over their threshold, repeats included.

    A filter on the ratio would be moved below its calculation, which it would repeat many times in
    one generated method, more than the JVM takes. So rows are filtered after they are calculated.
    """
    rows = labs.withColumn("_id", norm_code("subject_id")).where("_id is not null")
    rows = rows.where(norm_code("testcode").isin(*RAISED))
    clean = silver.clean_results(rows).withColumn("_visit", F.col("visitno")).withColumn("_passed", F.lit(True))
    carry = ["row_id", "loaded_at", "_valid"]
    results = gold.flagged_labs(silver.silver_labs(None, secret, clean, carry), carry)
    least = F.try_element_at(literal_map(RAISED), F.col("test_code"))
    results = results.select(*gold.SUBJECT_KEY, "test_code", "row_id", "uln_ratio", F.unix_micros("loaded_at").alias("at"),
                             (F.col("_valid") & (F.col("uln_ratio") >= least)).alias("raised"))
    return results.mapInArrow(lambda batches: (b.filter(b.column("raised")) for b in batches), RESULT).drop("raised")


def _alert(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The subject's alert, in the batch that completes the pattern."""
    ratios, places = {}, {}
    if state.exists:
        ratios["ALT"], places["ALT"], ratios["TBILI"], places["TBILI"] = map(list, state.get)
    known = {test for test in RAISED if ratios.get(test)}
    for rows in batches:
        for test, at, row_id, ratio in zip(rows["test_code"], rows["at"], rows["row_id"], rows["uln_ratio"], strict=True):
            if test not in known and (not places.get(test) or [at, row_id] < places[test]):
                ratios[test], places[test] = [float(ratio)], [int(at), int(row_id)]
    state.update(tuple(values.get(test, []) for test in RAISED for values in (ratios, places)))
    if len(known) < len(RAISED) and all(ratios.get(test) for test in RAISED):
        yield pd.DataFrame({
            "study_id": [key[0]], "subject_hash_id": [key[1]], "at": [max(places["ALT"][0], places["TBILI"][0])],
            "alt_row_id": [places["ALT"][1]], "tbili_row_id": [places["TBILI"][1]],
            "alt_ratio": ratios["ALT"], "tbili_ratio": ratios["TBILI"]})


def stream_liver_alerts(spark: SparkSession, labs_dir: str, labs_schema: str, target: str, secret: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Read all lab rows that have arrived in ``labs_dir``, oldest file first, and return all alerts so far.

    Alerts are appended under ``target`` with the batch that completes them. The checkpoint beside
    them holds the subjects' states, so a later run goes on where this one ends and alerts nobody twice.
    """
    labs = spark.readStream.schema(labs_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(labs_dir)
    found = (raised_results(labs, secret).groupBy(*gold.SUBJECT_KEY)
             .applyInPandasWithState(_alert, ALERTS.replace("alert_at timestamp", "at long"), STATE, "append",
                                     GroupStateTimeout.NoTimeout))
    alerts = found.withColumn("at", F.timestamp_micros("at")).withColumnRenamed("at", "alert_at")
    query = (alerts.writeStream.format("parquet").option("checkpointLocation", f"{target}/checkpoint")
             .option("path", f"{target}/alerts").outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{target}/alerts").select(*[c.split()[0] for c in ALERTS.split(", ")])
