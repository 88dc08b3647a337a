"""Source fields that no header alias covers, and the bronze column each one feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.text import fold_header, norm_trim
from ..functions.values import literal_map
from .metrics import _sql_strip


def alias_columns(entity: str) -> dict[str, str]:
    """Bronze column of each known header of an entity; main aliases come before extra ones."""
    columns: dict[str, str] = {}
    for rank in (0, 1):
        for column in rules.ENTITY_FIELDS[entity]:
            for alias in rules.HEADER_ALIASES[column][rank]:
                columns.setdefault(alias, column)
    return columns


def propose_columns(bronze: DataFrame, entity: str) -> DataFrame:
    """(source_table, source_field, n_rows, known_column, proposed_column, n_agree) of one entity.

    ``raw_data`` keeps every row as it was delivered. The column whose text equals a field's value
    in most rows is proposed for the field, the alphabetically first of equals. All columns are
    compared in one pass, and rows are counted before anything is shuffled. Fields without a
    single value are left out, and payloads that are no JSON object hold no fields.
    """
    columns = sorted(rules.ENTITY_FIELDS[entity])
    # Texts are trimmed before the rows are spread over their fields, so each is trimmed once.
    fields = F.transform_values(F.from_json("raw_data", "map<string,string>"), lambda _, value: norm_trim(value))
    cells = (bronze.select(fields.alias("fields"), *[norm_trim(c).alias(c) for c in columns])
             .select(F.explode("fields").alias("source_field", "value"), *columns))
    counts = cells.groupBy("source_field").agg(
        F.count("value").alias("n_rows"), *[F.count_if(F.col("value") == F.col(c)).alias(c) for c in columns])
    best = F.array_max(F.array(*[F.struct(F.col(c).alias("n"), F.lit(-i).alias("place"), F.lit(c).alias("column"))
                                 for i, c in enumerate(columns)]))
    return counts.where("n_rows > 0").withColumn("best", best).select(
        F.lit(entity).alias("source_table"), "source_field", "n_rows",
        F.try_element_at(literal_map(alias_columns(entity)), fold_header("source_field")).alias("known_column"),
        F.when(F.col("best.n") > 0, F.col("best.column")).alias("proposed_column"),
        F.col("best.n").alias("n_agree"))


def propose_header_aliases(subject_rows: DataFrame, lab_rows: DataFrame, ae_rows: DataFrame) -> DataFrame:
    """``propose_columns`` of all three entities. Known fields are proposed for too, which exposes wrong aliases."""
    tables = {"subjects": subject_rows, "labs": lab_rows, "aes": ae_rows}
    return reduce(DataFrame.unionByName, [propose_columns(rows, entity) for entity, rows in tables.items()])


def _proposals(entity: str, table: str) -> str:
    columns = sorted(rules.ENTITY_FIELDS[entity])
    agree = ", ".join(f"count(*) FILTER (value = {_sql_strip(c)}) AS n_{c}" for c in columns)
    most = f"greatest({', '.join(f'n_{c}' for c in columns)})"
    first = " ".join(f"WHEN n_{c} = {most} THEN '{c}'" for c in columns)
    known = " ".join(f"WHEN '{alias}' THEN '{column}'" for alias, column in alias_columns(entity).items())
    return f"""
SELECT '{entity}' AS source_table, source_field, n_rows,
       CASE regexp_replace(lower(source_field), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') {known} END AS known_column,
       CASE WHEN {most} > 0 THEN CASE {first} END END AS proposed_column, {most} AS n_agree
FROM (SELECT source_field, count(*) AS n_rows, {agree}
      FROM (SELECT b.*, f.key AS source_field, {_sql_strip("json_extract_string(f.value, '$')")} AS value
            FROM {table} b, json_each(b.raw_data) f)
      WHERE value <> '' GROUP BY source_field)"""


PROPOSE_HEADER_ALIASES_SQL = " UNION ALL ".join(
    _proposals(entity, table) for entity, table in
    [("subjects", "subject_rows"), ("labs", "lab_rows"), ("aes", "ae_rows")])
