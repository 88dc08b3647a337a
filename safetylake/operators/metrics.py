"""Study and site safety metrics over the gold tables.

Every metric handles all studies at once: the study is part of every grouping key, and
per-study metrics are left-joined from the study list so an empty study reports zeros.
Facts are aggregated per subject before any join with subjects, so a subject with very many
rows is collapsed by the map-side partial aggregate instead of skewing a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions.values import literal_map
from .gold import SUBJECT_KEY

STUDY = "study_id"


def _per_study(studies: DataFrame, metrics: DataFrame, zero_cols: list[str]) -> DataFrame:
    """Left join per-study metrics to the study list; missing counts become 0."""
    j = studies.select(STUDY).join(metrics, STUDY, "left")
    return j.select(STUDY, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             if c in zero_cols else F.col(c) for c in metrics.columns if c != STUDY])


def _count_label(df: DataFrame, label: Column, name: str, count_name: str) -> DataFrame:
    return (df.groupBy(STUDY, F.coalesce(label, F.lit("Unknown")).alias(name))
            .agg(F.count(F.lit(1)).alias(count_name)))


def _exact_mean(c: str, places: int) -> Column:
    """Mean of 4-place values summed as decimals (order-independent), rounded half up.

    A group with values too large for decimals is averaged in double precision."""
    exact = F.col(c).try_cast("decimal(28,4)")
    return F.when(F.count(exact) == F.count(c), F.round(F.avg(exact), places).cast("double")).otherwise(
        F.round(F.avg(c), places))


# ------------------------------------------------------------------ distributions


def enrollment_by_site(gs: DataFrame) -> DataFrame:
    return _count_label(gs, F.col("site_id"), "site_label", "n_subjects")


def sex_distribution(gs: DataFrame) -> DataFrame:
    return _count_label(gs, F.col("sex"), "sex_label", "n_subjects")


def arm_distribution(gs: DataFrame) -> DataFrame:
    return _count_label(gs, F.col("arm"), "arm_label", "n_subjects")


def aes_by_severity(ga: DataFrame) -> DataFrame:
    return _count_label(ga, F.col("severity"), "severity_label", "n_aes")


def age_histogram(gs: DataFrame, bins: int = 15) -> DataFrame:
    """Equal-width bins between each study's youngest and oldest age; empty bins count 0."""
    ages = gs.where(F.col("age_at_start").isNotNull()).select(STUDY, "age_at_start")
    rng = ages.groupBy(STUDY).agg(F.min("age_at_start").alias("lo"),
                                  F.max("age_at_start").alias("hi"))
    n_bins = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(bins)
    grid = rng.select(STUDY, "lo", "hi", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    grid = grid.select(
        STUDY, "bin",
        F.when(F.col("lo") == F.col("hi"), F.col("lo").cast("double"))
        .otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo").cast("double"))
        .otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"))
    # Integer arithmetic decides the bin exactly: age < lo + i*w  <=>  (age-lo)*bins < i*(hi-lo).
    scaled = (F.col("age_at_start") - F.col("lo")).cast("long") * F.lit(bins)
    idx = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.least(
        F.lit(bins), F.floor(scaled / (F.col("hi") - F.col("lo"))).cast("int") + 1))
    counts = (ages.join(rng, STUDY).groupBy(STUDY, idx.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n_subjects")))
    return (grid.join(counts, [STUDY, "bin"], "left")
            .select(STUDY, "bin", "bin_low", "bin_high",
                    F.coalesce("n_subjects", F.lit(0)).cast("long").alias("n_subjects")))


def aes_by_site(ga: DataFrame, gs: DataFrame) -> DataFrame:
    per_subject = ga.groupBy(*SUBJECT_KEY).agg(F.count(F.lit(1)).alias("n"))
    j = per_subject.join(gs.select(*SUBJECT_KEY, "site_id"), SUBJECT_KEY, "inner")
    return j.groupBy(STUDY, "site_id").agg(F.sum("n").cast("long").alias("n_aes"))


def ae_timeline(ga: DataFrame) -> DataFrame:
    return (ga.groupBy(STUDY, F.date_format("ae_start_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_aes")))


def serious_split(ga: DataFrame) -> DataFrame:
    cat = F.when(F.col("serious_flag") == "Y", "Serious").otherwise("Non-Serious")
    return ga.groupBy(STUDY, cat.alias("category")).agg(F.count(F.lit(1)).alias("n_aes"))


# ------------------------------------------------------------------ labs


def lab_mean_by_visit(gl: DataFrame, test_code: str = "ALT") -> DataFrame:
    return (gl.where(F.col("test_code") == test_code).groupBy(STUDY, "visit_no")
            .agg(F.count(F.lit(1)).alias("n_labs"), _exact_mean("result_value", 2).alias("mean_value")))


def lab_mean_by_month(gl: DataFrame, test_code: str = "ALT") -> DataFrame:
    return (gl.where(F.col("test_code") == test_code)
            .groupBy(STUDY, F.date_format("result_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_labs"), _exact_mean("result_value", 2).alias("mean_value")))


def _signal(c: str = "safety_signal") -> Column:
    return F.col(c) != "NORMAL"


def lab_signals_by_test(gl: DataFrame) -> DataFrame:
    return gl.groupBy(STUDY, "test_code").agg(F.count(F.lit(1)).alias("n_labs"),
                                              F.count_if(_signal()).alias("n_signals"))


def lab_signals_by_site(gl: DataFrame, gs: DataFrame) -> DataFrame:
    per_subject = gl.groupBy(*SUBJECT_KEY).agg(F.count(F.lit(1)).alias("n"),
                                               F.count_if(_signal()).alias("s"))
    j = per_subject.join(gs.select(*SUBJECT_KEY, "site_id"), SUBJECT_KEY, "inner")
    return j.groupBy(STUDY, "site_id").agg(F.sum("n").cast("long").alias("n_labs"),
                                           F.sum("s").cast("long").alias("n_signals"))


def _liver(gl: DataFrame) -> DataFrame:
    """Per subject: rows and presence of raised ALT, AST and bilirubin."""
    r = F.col("uln_ratio")
    alt = (F.col("test_code") == "ALT") & (r >= 3)
    ast = (F.col("test_code") == "AST") & (r >= 3)
    tbili = (F.col("test_code") == "TBILI") & (r >= 2)
    return gl.groupBy(*SUBJECT_KEY).agg(
        F.count_if(alt).alias("alt_rows"), F.count_if(ast).alias("ast_rows"),
        F.count_if(tbili).alias("tbili_rows"),
        F.max(F.when(alt, r)).alias("max_alt_ratio"), F.max(F.when(tbili, r)).alias("max_tbili_ratio"))


def liver_flag_rows(gl: DataFrame, studies: DataFrame, all_labs: DataFrame | None = None) -> DataFrame:
    """Rows over liver thresholds, and ALT rows of subjects who also have raised bilirubin.

    Where ``gl`` is a filtered table, ``all_labs`` is the whole one, in which to look for raised
    bilirubin.
    """
    subjects, raised = _liver(gl), F.col("tbili_rows") > 0
    if all_labs is not None:
        known = _liver(all_labs).select(*SUBJECT_KEY, raised.alias("raised"))
        subjects, raised = subjects.join(known, SUBJECT_KEY, "left"), F.col("raised")
    per = subjects.groupBy(STUDY).agg(
        F.sum("alt_rows").alias("alt_rows"), F.sum("ast_rows").alias("ast_rows"),
        F.sum("tbili_rows").alias("tbili_rows"),
        F.sum(F.when(raised, F.col("alt_rows")).otherwise(0)).alias("hys_law_rows"))
    return _per_study(studies, per, ["alt_rows", "ast_rows", "tbili_rows", "hys_law_rows"])


def liver_flag_subjects(gl: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct subjects over each liver threshold; total_alerts adds the four counts."""
    per = _liver(gl).groupBy(STUDY).agg(
        F.count_if(F.col("alt_rows") > 0).alias("alt_subjects"),
        F.count_if(F.col("ast_rows") > 0).alias("ast_subjects"),
        F.count_if(F.col("tbili_rows") > 0).alias("tbili_subjects"),
        F.count_if((F.col("alt_rows") > 0) & (F.col("tbili_rows") > 0)).alias("hys_law_subjects"))
    cols = ["alt_subjects", "ast_subjects", "tbili_subjects", "hys_law_subjects"]
    out = _per_study(studies, per, cols)
    return out.withColumn("total_alerts", sum((F.col(c) for c in cols[1:]), F.col(cols[0])).cast("long"))


def hys_law_subjects(gl: DataFrame) -> DataFrame:
    """Subjects with some ALT >= 3 x ULN row and some bilirubin >= 2 x ULN row, at any dates."""
    return (_liver(gl).where((F.col("alt_rows") > 0) & (F.col("tbili_rows") > 0))
            .select(*SUBJECT_KEY, "max_alt_ratio", "max_tbili_ratio",
                    F.col("alt_rows").alias("n_alt_rows"), F.col("tbili_rows").alias("n_tbili_rows")))


def lab_summary(gl: DataFrame, studies: DataFrame) -> DataFrame:
    st = F.col("result_status")
    per = gl.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("n_labs"), F.count_if(st == "NORMAL").alias("n_normal"),
        F.count_if(st.isin("HIGH", "LOW")).alias("n_abnormal"),
        F.count_if(F.coalesce(F.col("safety_signal"), F.lit("")) != "").alias("n_with_signal"),
        F.count_if(_signal()).alias("n_signals"),
        F.count_if(F.col("test_code") == "ALT").alias("n_alt"),
        F.count_if(F.col("test_code") == "AST").alias("n_ast"))
    return _per_study(studies, per, [c for c in per.columns if c != STUDY])


# ------------------------------------------------------------------ study level


def _fact_totals(gs: DataFrame, gl: DataFrame, ga: DataFrame) -> DataFrame:
    """Per study: subjects, labs, flagged ALT labs, AEs and serious AEs (one pass per table)."""
    s = gs.groupBy(STUDY).agg(F.count(F.lit(1)).alias("n_subjects"))
    lab = gl.groupBy(STUDY).agg(F.count(F.lit(1)).alias("n_labs"),
                                F.count_if("alt_3x_uln_flag").alias("n_alt_flagged"))
    ae = ga.groupBy(STUDY).agg(F.count(F.lit(1)).alias("n_aes"),
                               F.count_if(F.col("serious_flag") == "Y").alias("n_serious_aes"))
    return s.join(lab, STUDY, "full").join(ae, STUDY, "full")


def cohort_overview(gs, gl, ga, studies) -> DataFrame:
    t = _fact_totals(gs, gl, ga).select(STUDY, "n_subjects", "n_labs", "n_aes", "n_serious_aes")
    return _per_study(studies, t, ["n_subjects", "n_labs", "n_aes", "n_serious_aes"])


def headline_metrics(gs, gl, ga, studies) -> DataFrame:
    t = _per_study(studies, _fact_totals(gs, gl, ga),
                   ["n_subjects", "n_labs", "n_alt_flagged", "n_aes", "n_serious_aes"])
    pct = F.when(F.col("n_labs") > 0,
                 F.bround(F.lit(100.0) * F.col("n_alt_flagged") / F.col("n_labs"), 1)
                 ).otherwise(F.lit(0.0))
    return t.select(STUDY, "n_subjects", "n_aes", "n_serious_aes", pct.alias("alt_flag_pct"))


def filter_values(gs, gl, ga) -> DataFrame:
    parts = [gs.select(STUDY, F.lit("site_id").alias("field"), F.col("site_id").alias("value")),
             gs.select(STUDY, F.lit("arm"), F.col("arm")),
             gl.select(STUDY, F.lit("test_code"), F.col("test_code")),
             ga.select(STUDY, F.lit("severity"), F.col("severity"))]
    u = parts[0]
    for p in parts[1:]:
        u = u.union(p)
    return u.where(F.col("value").isNotNull()).distinct()


def study_overview(gs: DataFrame, studies: DataFrame) -> DataFrame:
    agg = gs.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("n_subjects"), F.count_distinct("site_id").alias("n_sites"),
        F.array_sort(F.collect_set("arm")).alias("arms"),
        F.min("start_date").alias("first_enrolment"), F.max("start_date").alias("last_enrolment"))
    j = studies.select(STUDY).join(agg, STUDY, "left")
    return j.select(
        STUDY, F.format_string("STUDY-%04d", F.col(STUDY)).alias("study_label"),
        F.coalesce("n_subjects", F.lit(0)).cast("long").alias("n_subjects"),
        F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"),
        F.coalesce("arms", F.array().cast("array<string>")).alias("arms"),
        "first_enrolment", "last_enrolment")


def demographics(gs: DataFrame, studies: DataFrame) -> DataFrame:
    agg = gs.groupBy(STUDY).agg(
        F.count_if(F.col("sex") == "MALE").alias("n_male"),
        F.count_if(F.col("sex") == "FEMALE").alias("n_female"),
        F.bround(F.avg("age_at_start"), 1).alias("mean_age"),
        F.min("age_at_start").alias("min_age"), F.max("age_at_start").alias("max_age"))
    j = studies.select(STUDY).join(agg, STUDY, "left")
    return j.select(STUDY, F.coalesce("n_male", F.lit(0)).cast("long").alias("n_male"),
                    F.coalesce("n_female", F.lit(0)).cast("long").alias("n_female"),
                    F.coalesce("mean_age", F.lit(0.0)).alias("mean_age"),
                    F.coalesce("min_age", F.lit(0)).cast("int").alias("min_age"),
                    F.coalesce("max_age", F.lit(0)).cast("int").alias("max_age"))


def _term() -> Column:
    return F.coalesce("pt_name", "pt_code", F.lit("Unknown"))


def top_ae_terms(ga: DataFrame, k: int = 15) -> DataFrame:
    counts = ga.groupBy(STUDY, _term().alias("term")).agg(F.count(F.lit(1)).alias("n_aes"))
    return _top_k(counts, "n_aes", "term", k, "term")


def _top_k(counts: DataFrame, count_col: str, tie_col: str, k: int, label: str) -> DataFrame:
    """Rank per study by count descending, ties by label ascending; keep rank <= k.

    The window partitions hold one row per distinct label of a study (terms, sites or tests),
    never raw rows; Spark plans the ``rank <= k`` filter as a per-partition group limit.
    """
    w = Window.partitionBy(STUDY).orderBy(F.desc(count_col), F.asc(tie_col))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(STUDY, "rank", label, count_col))


def top_sites(gs: DataFrame, k: int = 10) -> DataFrame:
    counts = gs.groupBy(STUDY, "site_id").agg(F.count(F.lit(1)).alias("n_subjects"))
    return _top_k(counts, "n_subjects", "site_id", k, "site_id")


def top_lab_tests(gl: DataFrame, k: int = 10) -> DataFrame:
    counts = gl.groupBy(STUDY, "test_code").agg(F.count(F.lit(1)).alias("n_labs"))
    return _top_k(counts, "n_labs", "test_code", k, "test_code")


def recent_ae_trend(ga: DataFrame, k: int = 12) -> DataFrame:
    t = ae_timeline(ga)
    latest = t.withColumn("_r", F.row_number().over(
        Window.partitionBy(STUDY).orderBy(F.desc("month")))).where(F.col("_r") <= k)
    return latest.select(STUDY, "month", "n_aes", F.row_number().over(
        Window.partitionBy(STUDY).orderBy("month")).alias("seq"))


def ae_summary(ga: DataFrame, studies: DataFrame) -> DataFrame:
    agg = ga.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("n_aes"),
        F.count_if(F.col("serious_flag") == "Y").alias("n_serious"),
        F.count_if(F.col("related") == "Y").alias("n_related"),
        F.count_if(F.col("severity") == "MODERATE").alias("n_moderate"),
        F.count_if(F.col("severity") == "SEVERE").alias("n_severe"))
    top = top_ae_terms(ga, 1).select(STUDY, F.col("term").alias("top_term"))
    j = studies.select(STUDY).join(agg, STUDY, "left").join(top, STUDY, "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return j.select(STUDY, z("n_aes").alias("n_aes"), z("n_serious").alias("n_serious"),
                    (z("n_aes") - z("n_serious")).alias("n_non_serious"),
                    z("n_related").alias("n_related"), z("n_moderate").alias("n_moderate"),
                    z("n_severe").alias("n_severe"),
                    F.coalesce("top_term", F.lit("N/A")).alias("top_term"))


def site_safety_report(gs, gl, ga, activity: DataFrame | None = None) -> DataFrame:
    from .gold import subject_activity
    act = activity if activity is not None else subject_activity(gs, gl, ga)
    return act.groupBy(STUDY, "site_id").agg(
        F.count(F.lit(1)).alias("n_subjects"), F.sum("n_aes").cast("long").alias("n_aes"),
        F.sum("n_serious").cast("long").alias("n_serious"),
        F.sum("n_labs").cast("long").alias("n_labs_with_signal"),
        F.sum("n_lab_signals").cast("long").alias("n_signals"))


def study_risk(liver_subjects: DataFrame, ae_sum: DataFrame, gs: DataFrame,
               studies: DataFrame) -> DataFrame:
    subj = gs.groupBy(STUDY).agg(F.count(F.lit(1)).alias("n_subjects"))
    j = (studies.select(STUDY).join(liver_subjects, STUDY, "left").join(ae_sum, STUDY, "left")
         .join(subj, STUDY, "left"))
    n = F.coalesce("n_subjects", F.lit(0))
    rate = F.when(n > 0, F.lit(100.0) * F.coalesce("n_serious", F.lit(0)) / n).otherwise(F.lit(0.0))
    alt = F.coalesce("alt_subjects", F.lit(0))
    ast = F.coalesce("ast_subjects", F.lit(0))
    hys = F.coalesce("hys_law_subjects", F.lit(0))
    level = (F.when((alt > 5) | (hys > 0) | (rate > 10), "HIGH")
             .when((alt > 0) | (ast > 0) | (rate > 5), "MODERATE").otherwise("LOW"))
    return j.select(STUDY, rate.alias("serious_rate"), level.alias("risk_level"),
                    F.try_element_at(literal_map(rules.RISK_LABELS), level).alias("risk_label"),
                    F.when((alt > 0) | (ast > 0), "Observed").otherwise("Not Observed")
                    .alias("liver_toxicity"))


def serious_ae_share(gs: DataFrame, ga: DataFrame, studies: DataFrame) -> DataFrame:
    sites = gs.groupBy(STUDY).agg(F.count_distinct("site_id").alias("n_sites"))
    aes = ga.groupBy(STUDY).agg(F.count(F.lit(1)).alias("n_aes"),
                                F.count_if(F.col("serious_flag") == "Y").alias("n_serious"))
    j = studies.select(STUDY).join(sites, STUDY, "left").join(aes, STUDY, "left")
    n = F.coalesce("n_aes", F.lit(0))
    s = F.coalesce("n_serious", F.lit(0))
    pct = F.when(n > 0, F.bround(F.lit(100.0) - F.lit(100.0) * s / n, 1)).otherwise(F.lit(100.0))
    return j.select(STUDY, F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"),
                    s.cast("long").alias("n_serious"), pct.alias("non_serious_pct"))


def approx_distinct_subjects_by_test(lab_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subjects per (study, test), straight from bronze."""
    from ..functions.text import norm_code
    r = lab_rows.select(STUDY, norm_code("subject_id").alias("id"), norm_code("testcode").alias("test"))
    r = r.where(F.col("id").isNotNull() & F.col("test").isNotNull())
    return r.groupBy(STUDY, "test").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_subjects"))


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issues per (study, source, reason), plus one total per (study, source) with reason null."""
    agg = issues.rollup(STUDY, "source_table", "reason").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.grouping(STUDY).alias("_gs"), F.grouping("source_table").alias("_gt"))
    return agg.where((F.col("_gs") == 0) & (F.col("_gt") == 0)).drop("_gs", "_gt")


def layer_counts(studies: DataFrame, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows per study of each (layer, entity), 0 when none."""
    counts = None
    for (layer, entity), rows in tables.items():
        part = rows.groupBy(STUDY).count().select(STUDY, F.lit(layer).alias("layer"), F.lit(entity).alias("entity"),
                                                  F.col("count").alias("n_rows"))
        counts = part if counts is None else counts.unionByName(part)
    names = F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(entity).alias("entity")) for layer, entity in tables])
    grid = studies.select(STUDY, F.inline(names))
    return (grid.join(counts, [STUDY, "layer", "entity"], "left")
            .select(STUDY, "layer", "entity", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


# ------------------------------------------------------------------ DuckDB statements
# The subject metrics stated as DuckDB SQL over the stored tables as views (subject_rows,
# studies): the cleaning rules for subjects written out in SQL, then each metric. Tests
# compare the jobs with them.

_WS_CLASS = (r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
             r"\x{202f}\x{205f}\x{3000}]")


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"


def _sql_code(x: str) -> str:
    return f"nullif(upper(regexp_replace({x}, '{_WS_CLASS}+', '', 'g')), '')"


def _sql_in(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_date(x: str) -> str:
    from ..functions.dates import layout_shapes
    fmt = {"yyyy": "%Y", "MMMM": "%B", "MMM": "%b", "MM": "%m", "dd": "%d", "M": "%m", "d": "%d",
           "HH": "%H", "mm": "%M", "ss": "%S"}
    s = _sql_strip(x)
    shape = (f"translate({s}, '0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', "
             f"'{'9' * 10 + 'a' * 52}')")
    tries = []
    for layout in rules.DATE_LAYOUTS:
        out, i = "", 0
        while i < len(layout):
            for tok in ("yyyy", "MMMM", "MMM", "MM", "dd", "HH", "mm", "ss", "M", "d"):
                if layout.startswith(tok, i):
                    out += fmt[tok]
                    i += len(tok)
                    break
            else:
                out += layout[i]
                i += 1
        tries.append(f"CASE WHEN {shape} IN ({_sql_in(layout_shapes(layout))}) "
                     f"THEN CAST(try_strptime({s}, '{out}') AS DATE) END")
    blank = _sql_in(rules.BLANK_DATE_TOKENS)
    return (f"CASE WHEN {x} IS NULL OR lower({s}) IN ({blank}) THEN NULL "
            f"ELSE coalesce({', '.join(tries)}) END")


def _sql_recode(x: str, codes: dict[str, str]) -> str:
    u = f"upper({_sql_strip(x)})"
    whens = " ".join(f"WHEN {u} IN ({_sql_in([k for k, v in codes.items() if v == t])}) THEN '{t}'"
                     for t in dict.fromkeys(codes.values()))
    return f"CASE {whens} END"


def _sql_arm(x: str) -> str:
    u = f"upper({_sql_strip(x)})"
    whens = " ".join(
        f"WHEN {' OR '.join(f'contains({u}, {_sql_in([n])})' for n in needles)} THEN '{target}'"
        for target, needles in rules.ARM_RULES)
    return f"CASE {whens} ELSE nullif({u}, '') END"


GOLD_SUBJECTS_CTE = f"""
b AS (SELECT *, {_sql_code('subject_id')} AS id FROM subject_rows),
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_id, id ORDER BY row_id) AS rn
                 FROM b WHERE id IS NOT NULL) WHERE rn = 1),
cleaned AS (
  SELECT study_id, id, {_sql_code('site_id')} AS site_id, {_sql_recode('sex', rules.SEX_CODES)} AS sex,
         {_sql_date('dob')} AS dob, {_sql_arm('arm')} AS arm, {_sql_date('start_date')} AS start_date
  FROM first_rows),
gold_subjects AS (
  SELECT study_id, id, site_id, sex, arm, start_date,
         CAST(floor(date_diff('day', dob, start_date) / 365.0) AS INT) AS age_at_start
  FROM cleaned
  WHERE site_id IS NOT NULL AND sex IS NOT NULL AND dob IS NOT NULL AND arm IS NOT NULL
    AND start_date IS NOT NULL)
"""

# Half-even rounding to one place, decided on the decimal text of the double (as bround does).
_HALF_EVEN_1 = ("CAST(CASE WHEN abs(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)) * 10) % 2 = 0.5 "
                "THEN trunc(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 1) "
                "ELSE round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 1) END AS DOUBLE)")

ENROLLMENT_BY_SITE_SQL = f"""WITH {GOLD_SUBJECTS_CTE}
SELECT study_id, coalesce(site_id, 'Unknown') AS site_label, count(*) AS n_subjects
FROM gold_subjects GROUP BY 1, 2"""

SEX_DISTRIBUTION_SQL = f"""WITH {GOLD_SUBJECTS_CTE}
SELECT study_id, coalesce(sex, 'Unknown') AS sex_label, count(*) AS n_subjects
FROM gold_subjects GROUP BY 1, 2"""

ARM_DISTRIBUTION_SQL = f"""WITH {GOLD_SUBJECTS_CTE}
SELECT study_id, coalesce(arm, 'Unknown') AS arm_label, count(*) AS n_subjects
FROM gold_subjects GROUP BY 1, 2"""

TOP_SITES_SQL = f"""WITH {GOLD_SUBJECTS_CTE},
counts AS (SELECT study_id, site_id, count(*) AS n_subjects FROM gold_subjects GROUP BY 1, 2)
SELECT * FROM (
  SELECT study_id, CAST(row_number() OVER (PARTITION BY study_id
                                           ORDER BY n_subjects DESC, site_id) AS INT) AS rank,
         site_id, n_subjects FROM counts) WHERE rank <= 10"""

STUDY_OVERVIEW_SQL = f"""WITH {GOLD_SUBJECTS_CTE},
agg AS (SELECT study_id, count(*) AS n_subjects, count(DISTINCT site_id) AS n_sites,
               list_sort(list_distinct(list(arm))) AS arms, min(start_date) AS first_enrolment,
               max(start_date) AS last_enrolment FROM gold_subjects GROUP BY 1)
SELECT s.study_id, 'STUDY-' || lpad(CAST(s.study_id AS VARCHAR), 4, '0') AS study_label,
       coalesce(a.n_subjects, 0) AS n_subjects, coalesce(a.n_sites, 0) AS n_sites,
       coalesce(a.arms, CAST([] AS VARCHAR[])) AS arms, a.first_enrolment, a.last_enrolment
FROM studies s LEFT JOIN agg a USING (study_id)"""

DEMOGRAPHICS_SQL = f"""WITH {GOLD_SUBJECTS_CTE},
agg AS (SELECT study_id, count(*) FILTER (WHERE sex = 'MALE') AS n_male,
               count(*) FILTER (WHERE sex = 'FEMALE') AS n_female, avg(age_at_start) AS m,
               min(age_at_start) AS min_age, max(age_at_start) AS max_age
        FROM gold_subjects GROUP BY 1)
SELECT s.study_id, coalesce(n_male, 0) AS n_male, coalesce(n_female, 0) AS n_female,
       coalesce({_HALF_EVEN_1.format(x='m')}, 0.0) AS mean_age,
       coalesce(min_age, 0) AS min_age, coalesce(max_age, 0) AS max_age
FROM studies s LEFT JOIN agg a USING (study_id)"""

AGE_HISTOGRAM_SQL = f"""WITH {GOLD_SUBJECTS_CTE},
ages AS (SELECT study_id, age_at_start AS age FROM gold_subjects WHERE age_at_start IS NOT NULL),
rng AS (SELECT study_id, min(age) AS lo, max(age) AS hi FROM ages GROUP BY 1),
grid AS (
  SELECT r.study_id, CAST(g.bin AS INT) AS bin, r.lo, r.hi
  FROM rng r, LATERAL (SELECT unnest(generate_series(1, CASE WHEN r.lo = r.hi THEN 1 ELSE 15 END))
                       AS bin) g),
counts AS (
  SELECT a.study_id,
         CASE WHEN r.lo = r.hi THEN 1
              ELSE least(15, CAST(floor(CAST((a.age - r.lo) * 15 AS DOUBLE) / (r.hi - r.lo)) AS INT) + 1)
         END AS bin, count(*) AS n
  FROM ages a JOIN rng r USING (study_id) GROUP BY 1, 2)
SELECT g.study_id, g.bin,
       CASE WHEN g.lo = g.hi THEN CAST(g.lo AS DOUBLE)
            ELSE g.lo + (g.bin - 1) * (CAST(g.hi - g.lo AS DOUBLE) / 15) END AS bin_low,
       CASE WHEN g.lo = g.hi THEN CAST(g.lo AS DOUBLE)
            ELSE g.lo + g.bin * (CAST(g.hi - g.lo AS DOUBLE) / 15) END AS bin_high,
       coalesce(c.n, 0) AS n_subjects
FROM grid g LEFT JOIN counts c USING (study_id, bin)"""


def _sql_recode_keep(x: str, codes: dict[str, str]) -> str:
    return f"coalesce({_sql_recode(x, codes)}, nullif(upper({_sql_strip(x)}), ''))"


GOLD_AES_CTE = f"""
ab AS (SELECT *, {_sql_code('subject_id')} AS id FROM ae_rows),
ae_cleaned AS (
  SELECT row_id, study_id, id, nullif({_sql_strip('ae_id')}, '') AS ae_id,
         {_sql_code('pt_code')} AS pt_code, nullif(upper({_sql_strip('pt_name')}), '') AS pt_name,
         {_sql_recode_keep('severity', rules.SEVERITY_CODES)} AS severity,
         {_sql_recode_keep('related', rules.RELATED_CODES)} AS related,
         {_sql_recode('serious', rules.SERIOUS_CODES)} AS serious_flag,
         {_sql_date('ae_start_date')} AS ae_start_date
  FROM ab WHERE id IS NOT NULL),
gold_aes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, id, ae_id ORDER BY row_id) AS rn
    FROM ae_cleaned
    WHERE (pt_code IS NOT NULL OR pt_name IS NOT NULL) AND ae_start_date IS NOT NULL)
  WHERE rn = 1)
"""

AES_BY_SEVERITY_SQL = f"""WITH {GOLD_AES_CTE}
SELECT study_id, coalesce(severity, 'Unknown') AS severity_label, count(*) AS n_aes
FROM gold_aes GROUP BY 1, 2"""

AE_TIMELINE_SQL = f"""WITH {GOLD_AES_CTE}
SELECT study_id, strftime(ae_start_date, '%Y-%m') AS month, count(*) AS n_aes
FROM gold_aes GROUP BY 1, 2"""

SERIOUS_SPLIT_SQL = f"""WITH {GOLD_AES_CTE}
SELECT study_id, CASE WHEN serious_flag = 'Y' THEN 'Serious' ELSE 'Non-Serious' END AS category,
       count(*) AS n_aes
FROM gold_aes GROUP BY 1, 2"""

_TERM_COUNTS = """terms AS (
  SELECT study_id, coalesce(pt_name, pt_code, 'Unknown') AS term, count(*) AS n_aes
  FROM gold_aes GROUP BY 1, 2),
ranked AS (
  SELECT study_id, CAST(row_number() OVER (PARTITION BY study_id ORDER BY n_aes DESC, term)
                        AS INT) AS rank, term, n_aes FROM terms)"""

TOP_AE_TERMS_SQL = f"""WITH {GOLD_AES_CTE}, {_TERM_COUNTS}
SELECT * FROM ranked WHERE rank <= 15"""

RECENT_AE_TREND_SQL = f"""WITH {GOLD_AES_CTE},
months AS (SELECT study_id, strftime(ae_start_date, '%Y-%m') AS month, count(*) AS n_aes
           FROM gold_aes GROUP BY 1, 2),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY month DESC)
                                    AS r FROM months) WHERE r <= 12)
SELECT study_id, month, n_aes,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY month) AS INT) AS seq
FROM latest"""

AE_SUMMARY_SQL = f"""WITH {GOLD_AES_CTE}, {_TERM_COUNTS},
agg AS (SELECT study_id, count(*) AS n_aes, count(*) FILTER (WHERE serious_flag = 'Y') AS n_serious,
               count(*) FILTER (WHERE related = 'Y') AS n_related,
               count(*) FILTER (WHERE severity = 'MODERATE') AS n_moderate,
               count(*) FILTER (WHERE severity = 'SEVERE') AS n_severe
        FROM gold_aes GROUP BY 1)
SELECT s.study_id, coalesce(a.n_aes, 0) AS n_aes, coalesce(a.n_serious, 0) AS n_serious,
       coalesce(a.n_aes, 0) - coalesce(a.n_serious, 0) AS n_non_serious,
       coalesce(a.n_related, 0) AS n_related, coalesce(a.n_moderate, 0) AS n_moderate,
       coalesce(a.n_severe, 0) AS n_severe, coalesce(t.term, 'N/A') AS top_term
FROM studies s LEFT JOIN agg a USING (study_id)
LEFT JOIN (SELECT study_id, term FROM ranked WHERE rank = 1) t USING (study_id)"""

AES_BY_SITE_SQL = f"""WITH {GOLD_SUBJECTS_CTE}, {GOLD_AES_CTE}
SELECT s.study_id, s.site_id, count(*) AS n_aes
FROM gold_aes a JOIN gold_subjects s ON a.study_id = s.study_id AND a.id = s.id
GROUP BY 1, 2"""

SERIOUS_AE_SHARE_SQL = f"""WITH {GOLD_SUBJECTS_CTE}, {GOLD_AES_CTE},
sites AS (SELECT study_id, count(DISTINCT site_id) AS n_sites FROM gold_subjects GROUP BY 1),
aes AS (SELECT study_id, count(*) AS n_aes, count(*) FILTER (WHERE serious_flag = 'Y') AS n_serious
        FROM gold_aes GROUP BY 1),
pct AS (SELECT study_id, CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE) * n_serious / n_aes AS p
        FROM aes)
SELECT st.study_id, coalesce(sites.n_sites, 0) AS n_sites, coalesce(aes.n_serious, 0) AS n_serious,
       CASE WHEN coalesce(aes.n_aes, 0) > 0 THEN {_HALF_EVEN_1.format(x='pct.p')} ELSE 100.0 END
         AS non_serious_pct
FROM studies st LEFT JOIN sites USING (study_id) LEFT JOIN aes USING (study_id)
LEFT JOIN pct USING (study_id)"""


def _sql_number(x: str) -> str:
    s = f"regexp_replace({_sql_strip(x)}, '^[<>~]', '')"
    v = (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({s} AS DOUBLE) END")
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _sql_round(x: str, places: int, half_even: bool) -> str:
    """Round the decimal text of a double, half-even or half away from zero."""
    d = f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20))"
    if half_even:
        scale = 10 ** places
        return (f"CAST(CASE WHEN abs({d} * {scale}) % 2 = 0.5 THEN trunc({d}, {places}) "
                f"ELSE round({d}, {places}) END AS DOUBLE)")
    return f"CAST(round({d}, {places}) AS DOUBLE)"


def _unit_values() -> str:
    rows = [f"('{t}', '{k}', {float(f)}, {str(op == 'divide').lower()}, '{rules.STANDARD_UNITS[t]}')"
            for t, units in rules.UNIT_CONVERSIONS.items() for k, (f, op) in units.items()]
    return ", ".join(rows)


GOLD_LABS_CTE = f"""
lb AS (SELECT *, {_sql_code('subject_id')} AS id,
              visitno IS NULL OR lower({_sql_strip('visitno')}) IN ({_sql_in(rules.BLANK_VISIT_TOKENS)})
                AS blank_visit
       FROM lab_rows),
lv AS (
  SELECT *, CASE WHEN blank_visit THEN CAST(sum(CASE WHEN blank_visit THEN 1 ELSE 0 END) OVER (
                   PARTITION BY study_id, id ORDER BY row_id ROWS UNBOUNDED PRECEDING) AS VARCHAR)
                 ELSE {_sql_strip('visitno')} END AS visit_no,
         {_sql_code('testcode')} AS test_code, {_sql_number('resultvalue')} AS raw_value,
         {_sql_number('reflow')} AS raw_low, {_sql_number('refhigh')} AS raw_high,
         translate(upper({_sql_strip('units')}), 'Μμ', 'µµ') AS unit_key,
         coalesce({_sql_strip('units')}, '') AS given_unit, {_sql_date('resultdate')} AS result_date
  FROM lb WHERE id IS NOT NULL),
unit_rules(r_test, r_unit, r_factor, r_divide, r_std) AS (VALUES {_unit_values()}),
lc AS (
  SELECT lv.*, r.*, coalesce(unit_key, '') <> '' AND r.r_factor IS NOT NULL AS convert,
         coalesce(unit_key, '') = '' OR (test_code IN ({_sql_in(rules.STANDARD_UNITS)})
                                         AND r.r_factor IS NULL) AS unit_unknown
  FROM lv LEFT JOIN unit_rules r ON lv.test_code = r.r_test AND lv.unit_key = r.r_unit),
lconv AS (
  SELECT *,
    {_sql_round("CASE WHEN convert THEN (CASE WHEN r_divide THEN raw_value / r_factor ELSE raw_value * r_factor END) ELSE raw_value END", 4, True)} AS result_value,
    {_sql_round("CASE WHEN convert THEN (CASE WHEN r_divide THEN raw_low / r_factor ELSE raw_low * r_factor END) ELSE raw_low END", 4, True)} AS ref_low,
    {_sql_round("CASE WHEN convert THEN (CASE WHEN r_divide THEN raw_high / r_factor ELSE raw_high * r_factor END) ELSE raw_high END", 4, True)} AS ref_high
  FROM lc
  WHERE test_code IS NOT NULL AND raw_value IS NOT NULL AND raw_value >= 0 AND result_date IS NOT NULL),
silver_labs AS (
  SELECT *, CASE WHEN ref_low IS NOT NULL AND result_value < ref_low THEN 'LOW'
                 WHEN ref_high IS NOT NULL AND result_value > ref_high THEN 'HIGH'
                 ELSE 'NORMAL' END AS result_status
  FROM (SELECT *, row_number() OVER (PARTITION BY study_id, id, visit_no, test_code, result_date
                                     ORDER BY row_id) AS rn FROM lconv) WHERE rn = 1),
gold_labs AS (
  SELECT l.study_id, l.id, l.visit_no, l.test_code, l.result_value, l.ref_high, l.result_status,
         l.result_date,
         CASE WHEN l.ref_high > 0 THEN {_sql_round('l.result_value / l.ref_high', 4, False)} END AS uln_ratio,
         coalesce(l.test_code = 'ALT' AND l.ref_high > 0 AND l.result_value / l.ref_high > 3, false)
           AS alt_3x_uln_flag,
         CASE WHEN coalesce(l.test_code = 'ALT' AND l.ref_high > 0
                            AND l.result_value / l.ref_high > 3, false) THEN 'ALT_CRITICAL'
              WHEN l.result_status = 'HIGH' THEN 'LAB_HIGH' ELSE 'NORMAL' END AS safety_signal
  FROM silver_labs l)
"""

ALL_GOLD = f"WITH {GOLD_SUBJECTS_CTE}, {GOLD_AES_CTE}, {GOLD_LABS_CTE}"

LAB_SIGNALS_BY_TEST_SQL = f"""{ALL_GOLD}
SELECT study_id, test_code, count(*) AS n_labs,
       count(*) FILTER (WHERE safety_signal <> 'NORMAL') AS n_signals
FROM gold_labs GROUP BY 1, 2"""

LAB_SIGNALS_BY_SITE_SQL = f"""{ALL_GOLD}
SELECT s.study_id, s.site_id, count(*) AS n_labs,
       count(*) FILTER (WHERE l.safety_signal <> 'NORMAL') AS n_signals
FROM gold_labs l JOIN gold_subjects s ON l.study_id = s.study_id AND l.id = s.id GROUP BY 1, 2"""

TOP_LAB_TESTS_SQL = f"""{ALL_GOLD},
counts AS (SELECT study_id, test_code, count(*) AS n_labs FROM gold_labs GROUP BY 1, 2)
SELECT * FROM (
  SELECT study_id, CAST(row_number() OVER (PARTITION BY study_id ORDER BY n_labs DESC, test_code)
                        AS INT) AS rank, test_code, n_labs FROM counts) WHERE rank <= 10"""

LAB_SUMMARY_SQL = f"""{ALL_GOLD},
agg AS (SELECT study_id, count(*) AS n_labs, count(*) FILTER (WHERE result_status = 'NORMAL') AS n_normal,
               count(*) FILTER (WHERE result_status IN ('HIGH', 'LOW')) AS n_abnormal,
               count(*) FILTER (WHERE coalesce(safety_signal, '') <> '') AS n_with_signal,
               count(*) FILTER (WHERE safety_signal <> 'NORMAL') AS n_signals,
               count(*) FILTER (WHERE test_code = 'ALT') AS n_alt,
               count(*) FILTER (WHERE test_code = 'AST') AS n_ast
        FROM gold_labs GROUP BY 1)
SELECT s.study_id, coalesce(n_labs, 0) AS n_labs, coalesce(n_normal, 0) AS n_normal,
       coalesce(n_abnormal, 0) AS n_abnormal, coalesce(n_with_signal, 0) AS n_with_signal,
       coalesce(n_signals, 0) AS n_signals, coalesce(n_alt, 0) AS n_alt, coalesce(n_ast, 0) AS n_ast
FROM studies s LEFT JOIN agg USING (study_id)"""

_LIVER = """liver AS (
  SELECT study_id, id,
         count(*) FILTER (WHERE test_code = 'ALT' AND uln_ratio >= 3) AS alt_rows,
         count(*) FILTER (WHERE test_code = 'AST' AND uln_ratio >= 3) AS ast_rows,
         count(*) FILTER (WHERE test_code = 'TBILI' AND uln_ratio >= 2) AS tbili_rows
  FROM gold_labs GROUP BY 1, 2)"""

LIVER_FLAG_ROWS_SQL = f"""{ALL_GOLD}, {_LIVER},
agg AS (SELECT study_id, sum(alt_rows) AS alt_rows, sum(ast_rows) AS ast_rows,
               sum(tbili_rows) AS tbili_rows,
               sum(CASE WHEN tbili_rows > 0 THEN alt_rows ELSE 0 END) AS hys_law_rows
        FROM liver GROUP BY 1)
SELECT s.study_id, CAST(coalesce(alt_rows, 0) AS BIGINT) AS alt_rows,
       CAST(coalesce(ast_rows, 0) AS BIGINT) AS ast_rows,
       CAST(coalesce(tbili_rows, 0) AS BIGINT) AS tbili_rows,
       CAST(coalesce(hys_law_rows, 0) AS BIGINT) AS hys_law_rows
FROM studies s LEFT JOIN agg USING (study_id)"""

_LIVER_SUBJECTS = f"""{_LIVER},
ls AS (SELECT s.study_id,
              coalesce(count(*) FILTER (WHERE alt_rows > 0), 0) AS alt_subjects,
              coalesce(count(*) FILTER (WHERE ast_rows > 0), 0) AS ast_subjects,
              coalesce(count(*) FILTER (WHERE tbili_rows > 0), 0) AS tbili_subjects,
              coalesce(count(*) FILTER (WHERE alt_rows > 0 AND tbili_rows > 0), 0) AS hys_law_subjects
       FROM studies s LEFT JOIN liver l USING (study_id) GROUP BY 1)"""

LIVER_FLAG_SUBJECTS_SQL = f"""{ALL_GOLD}, {_LIVER_SUBJECTS}
SELECT study_id, alt_subjects, ast_subjects, tbili_subjects, hys_law_subjects,
       alt_subjects + ast_subjects + tbili_subjects + hys_law_subjects AS total_alerts
FROM ls"""

_EXACT_MEAN_2 = ("CAST(floor((sum(CAST(round(result_value * 10000) AS HUGEINT)) * 200 + count(*) * 10000)"
                 " / (count(*) * 20000)) AS DOUBLE) / 100")

LAB_MEAN_BY_VISIT_SQL = f"""{ALL_GOLD}
SELECT study_id, visit_no, count(*) AS n_labs, {_EXACT_MEAN_2} AS mean_value
FROM gold_labs WHERE test_code = 'ALT' GROUP BY 1, 2"""

LAB_MEAN_BY_MONTH_SQL = f"""{ALL_GOLD}
SELECT study_id, strftime(result_date, '%Y-%m') AS month, count(*) AS n_labs,
       {_EXACT_MEAN_2} AS mean_value
FROM gold_labs WHERE test_code = 'ALT' GROUP BY 1, 2"""

_TOTALS = """totals AS (
  SELECT st.study_id,
         (SELECT count(*) FROM gold_subjects g WHERE g.study_id = st.study_id) AS n_subjects,
         (SELECT count(*) FROM gold_labs g WHERE g.study_id = st.study_id) AS n_labs,
         (SELECT count(*) FROM gold_labs g WHERE g.study_id = st.study_id AND alt_3x_uln_flag)
           AS n_alt_flagged,
         (SELECT count(*) FROM gold_aes g WHERE g.study_id = st.study_id) AS n_aes,
         (SELECT count(*) FROM gold_aes g WHERE g.study_id = st.study_id AND serious_flag = 'Y')
           AS n_serious_aes
  FROM studies st)"""

COHORT_OVERVIEW_SQL = f"""{ALL_GOLD}, {_TOTALS}
SELECT study_id, n_subjects, n_labs, n_aes, n_serious_aes FROM totals"""

HEADLINE_METRICS_SQL = f"""{ALL_GOLD}, {_TOTALS}
SELECT study_id, n_subjects, n_aes, n_serious_aes,
       CASE WHEN n_labs > 0
            THEN {_sql_round('CAST(100.0 AS DOUBLE) * n_alt_flagged / n_labs', 1, True)}
            ELSE 0.0 END AS alt_flag_pct
FROM totals"""

_ACTIVITY = """activity AS (
  SELECT s.study_id, s.id, s.site_id,
         (SELECT count(*) FROM gold_labs l WHERE l.study_id = s.study_id AND l.id = s.id) AS n_labs,
         (SELECT count(*) FROM gold_labs l WHERE l.study_id = s.study_id AND l.id = s.id
                                             AND l.safety_signal <> 'NORMAL') AS n_lab_signals,
         (SELECT count(*) FROM gold_aes a WHERE a.study_id = s.study_id AND a.id = s.id) AS n_aes,
         (SELECT count(*) FROM gold_aes a WHERE a.study_id = s.study_id AND a.id = s.id
                                            AND a.serious_flag = 'Y') AS n_serious,
         (SELECT count(*) FROM gold_aes a WHERE a.study_id = s.study_id AND a.id = s.id
                                            AND (a.serious_flag = 'Y' OR a.severity = 'SEVERE'))
           AS n_ae_signals
  FROM gold_subjects s)"""

SITE_SUMMARY_SQL = f"""{ALL_GOLD}, {_ACTIVITY}
SELECT study_id, site_id, count(*) AS total_subjects, sum(n_labs) AS total_lab_tests,
       sum(n_aes) AS total_adverse_events, sum(n_serious) AS total_serious_events,
       sum(n_ae_signals) AS total_ae_signal_count
FROM activity GROUP BY 1, 2"""

SITE_SAFETY_REPORT_SQL = f"""{ALL_GOLD}, {_ACTIVITY}
SELECT study_id, site_id, count(*) AS n_subjects, sum(n_aes) AS n_aes, sum(n_serious) AS n_serious,
       sum(n_labs) AS n_labs_with_signal, sum(n_lab_signals) AS n_signals
FROM activity GROUP BY 1, 2"""

FILTER_VALUES_SQL = f"""{ALL_GOLD}
SELECT DISTINCT * FROM (
  SELECT study_id, 'site_id' AS field, site_id AS value FROM gold_subjects
  UNION ALL SELECT study_id, 'arm', arm FROM gold_subjects
  UNION ALL SELECT study_id, 'test_code', test_code FROM gold_labs
  UNION ALL SELECT study_id, 'severity', severity FROM gold_aes) WHERE value IS NOT NULL"""

STUDY_RISK_SQL = f"""{ALL_GOLD}, {_LIVER_SUBJECTS},
r AS (SELECT st.study_id, ls.alt_subjects, ls.ast_subjects, ls.hys_law_subjects,
             CASE WHEN n.n > 0 THEN CAST(100.0 AS DOUBLE) * coalesce(a.n_serious, 0) / n.n
                  ELSE 0.0 END AS serious_rate
      FROM studies st JOIN ls USING (study_id)
      LEFT JOIN (SELECT study_id, count(*) FILTER (WHERE serious_flag = 'Y') AS n_serious
                 FROM gold_aes GROUP BY 1) a USING (study_id)
      LEFT JOIN (SELECT study_id, count(*) AS n FROM gold_subjects GROUP BY 1) n USING (study_id)),
risk_levels AS (
  SELECT *, CASE WHEN alt_subjects > 5 OR hys_law_subjects > 0 OR serious_rate > 10 THEN 'HIGH'
                 WHEN alt_subjects > 0 OR ast_subjects > 0 OR serious_rate > 5 THEN 'MODERATE'
                 ELSE 'LOW' END AS risk_level FROM r)
SELECT study_id, serious_rate, risk_level,
       CASE risk_level WHEN 'HIGH' THEN 'High Risk' WHEN 'MODERATE' THEN 'Moderate Risk'
                       ELSE 'Safe' END AS risk_label,
       CASE WHEN alt_subjects > 0 OR ast_subjects > 0 THEN 'Observed' ELSE 'Not Observed' END
         AS liver_toxicity
FROM risk_levels"""


def _sql_hmac(x: str, secret: str) -> str:
    """HMAC-SHA256 hex of a text column in DuckDB, for one fixed key."""
    from ..functions.values import _hmac_pads
    ipad, opad = _hmac_pads(secret)
    return (f"sha256(unhex('{opad.hex()}') || unhex(sha256(unhex('{ipad.hex()}') || "
            f"encode({x}))))")


def _default_key() -> str:
    from ..plans.settings import DEMO_SECRET
    return DEMO_SECRET


# Statements of tables that carry the subject hash are written for the key a session uses
# when spark.safetylake.secret is not set.
SILVER_SUBJECTS_SQL = f"""WITH {GOLD_SUBJECTS_CTE},
dob AS (SELECT study_id, id, dob FROM cleaned)
SELECT g.study_id, {_sql_hmac('g.id', _default_key())} AS subject_hash_id, g.id AS subject_id_raw,
       g.site_id, g.sex, d.dob, g.arm, g.start_date, g.age_at_start
FROM gold_subjects g JOIN dob d USING (study_id, id)"""

GOLD_SUBJECTS_SQL = f"""WITH {GOLD_SUBJECTS_CTE}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id, site_id, sex, age_at_start,
       CASE WHEN age_at_start < 30 THEN 'YOUNG' WHEN age_at_start <= 50 THEN 'MIDDLE'
            ELSE 'SENIOR' END AS age_group,
       arm, start_date, year(start_date) AS study_year, month(start_date) AS study_month
FROM gold_subjects"""

SILVER_AES_SQL = f"""WITH {GOLD_AES_CTE}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id, id AS subject_id, ae_id,
       pt_code, pt_name, severity, related, serious_flag, ae_start_date,
       'VALID' AS data_quality_flag
FROM gold_aes"""

GOLD_AES_SQL = f"""WITH {GOLD_AES_CTE}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id, ae_id, pt_code, pt_name,
       severity, related, serious_flag, ae_start_date,
       CASE severity WHEN 'MILD' THEN 1 WHEN 'MODERATE' THEN 2 WHEN 'SEVERE' THEN 3 END
         AS severity_score,
       CASE WHEN serious_flag = 'Y' AND severity = 'SEVERE' THEN 'SERIOUS_SEVERE'
            WHEN serious_flag = 'Y' THEN 'SERIOUS' WHEN severity = 'SEVERE' THEN 'SEVERE_AE'
            ELSE 'NORMAL' END AS safety_signal
FROM gold_aes"""

HYS_LAW_SUBJECTS_SQL = f"""{ALL_GOLD}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id,
       max(uln_ratio) FILTER (WHERE test_code = 'ALT' AND uln_ratio >= 3) AS max_alt_ratio,
       max(uln_ratio) FILTER (WHERE test_code = 'TBILI' AND uln_ratio >= 2) AS max_tbili_ratio,
       count(*) FILTER (WHERE test_code = 'ALT' AND uln_ratio >= 3) AS n_alt_rows,
       count(*) FILTER (WHERE test_code = 'TBILI' AND uln_ratio >= 2) AS n_tbili_rows
FROM gold_labs GROUP BY study_id, id
HAVING count(*) FILTER (WHERE test_code = 'ALT' AND uln_ratio >= 3) > 0
   AND count(*) FILTER (WHERE test_code = 'TBILI' AND uln_ratio >= 2) > 0"""

SUBJECT_ACTIVITY_SQL = f"""{ALL_GOLD}, {_ACTIVITY}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id, site_id, n_labs, n_aes
FROM activity"""

SILVER_LABS_SQL = f"""{ALL_GOLD}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id, id AS subject_id, visit_no,
       test_code, result_value, ref_low, ref_high,
       CASE WHEN convert THEN r_std ELSE given_unit END AS units, result_date, result_status,
       result_status <> 'NORMAL' AS abnormal_flag, NOT unit_unknown AS unit_validation_flag,
       CASE WHEN unit_unknown THEN 'UNIT_UNKNOWN' ELSE 'VALID' END AS data_quality_flag
FROM silver_labs"""

GOLD_LABS_SQL = f"""{ALL_GOLD}
SELECT l.study_id, {_sql_hmac('l.id', _default_key())} AS subject_hash_id, l.visit_no, l.test_code,
       l.result_value, l.ref_low, l.ref_high, l.result_status, l.result_date,
       CASE WHEN l.convert THEN l.r_std ELSE l.given_unit END AS units,
       CASE WHEN l.ref_high > 0 THEN {_sql_round('l.result_value / l.ref_high', 4, False)} END
         AS uln_ratio,
       coalesce(l.test_code = 'ALT' AND l.ref_high > 0 AND l.result_value / l.ref_high > 3, false)
         AS alt_3x_uln_flag,
       CASE WHEN coalesce(l.test_code = 'ALT' AND l.ref_high > 0
                          AND l.result_value / l.ref_high > 3, false) THEN 'ALT_CRITICAL'
            WHEN l.result_status = 'HIGH' THEN 'LAB_HIGH' ELSE 'NORMAL' END AS safety_signal,
       CAST(date_diff('day', s.start_date, l.result_date) AS INT) AS study_day
FROM silver_labs l LEFT JOIN gold_subjects s ON l.study_id = s.study_id AND l.id = s.id"""


def _date_rows(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, {column} AS raw_value, "
            f"{_sql_date(column)} AS parsed FROM {table}")


NORMALIZE_BRONZE_DATES_SQL = f"""WITH d AS (
  {_date_rows('subject_rows', 'dob')} UNION ALL {_date_rows('subject_rows', 'start_date')}
  UNION ALL {_date_rows('lab_rows', 'resultdate')} UNION ALL {_date_rows('ae_rows', 'ae_start_date')})
SELECT table_name, row_id, column_name, raw_value, parsed,
       coalesce(strftime(parsed, '%Y-%m-%d'), {_sql_strip('raw_value')}) AS iso_text
FROM d"""

FLAG_ABOVE_ULN_SQL = f"""{ALL_GOLD}
SELECT study_id, {_sql_hmac('id', _default_key())} AS subject_hash_id, visit_no, test_code,
       result_date,
       coalesce(CASE WHEN result_value IS NULL OR ref_high IS NULL OR ref_high = 0 THEN false
                     ELSE result_value > 3 * ref_high END, false) AS above_uln
FROM silver_labs"""

SILVER_DUPLICATE_ROWS_SQL = f"""{ALL_GOLD},
subject_dups AS (
  SELECT 'subjects' AS source_table, row_id, study_id,
         min(row_id) OVER (PARTITION BY study_id, id) AS kept_row_id FROM b WHERE id IS NOT NULL),
lab_dups AS (
  SELECT 'labs', row_id, study_id,
         min(row_id) OVER (PARTITION BY study_id, id, visit_no, test_code, result_date) FROM lconv),
ae_dups AS (
  SELECT 'aes', row_id, study_id, min(row_id) OVER (PARTITION BY study_id, id, ae_id)
  FROM ae_cleaned
  WHERE (pt_code IS NOT NULL OR pt_name IS NOT NULL) AND ae_start_date IS NOT NULL)
SELECT * FROM (SELECT * FROM subject_dups UNION ALL SELECT * FROM lab_dups
               UNION ALL SELECT * FROM ae_dups)
WHERE row_id <> kept_row_id"""


# The issue log: every failed check in the same order as the cleaning jobs.
def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"

_subject_fields = [("site_id", _sql_code("site_id")), ("sex", _sql_recode("sex", rules.SEX_CODES)),
               ("dob", _sql_date("dob")), ("start_date", _sql_date("start_date")), ("arm", _sql_arm("arm"))]
_subject_issues = " UNION ALL ".join(
    f"SELECT 'subjects', row_id, study_id, id, '{f}', coalesce({f}, ''), {_q(rules.REASON_SUBJECT_FIELDS[f])}, 'reject' "
    f"FROM first_rows WHERE ({expr}) IS NULL" for f, expr in _subject_fields)
QUALITY_ISSUES_SQL = f"""{ALL_GOLD},
ae_raw AS (
  SELECT ab.*, ({_sql_code('pt_code')} IS NULL AND nullif(upper({_sql_strip('pt_name')}), '') IS NULL) AS no_term,
         {_sql_date('ae_start_date')} IS NULL AS no_date,
         {_sql_recode_keep('severity', rules.SEVERITY_CODES)} IS NULL AS bad_sev,
         {_sql_recode('serious', rules.SERIOUS_CODES)} IS NULL AS bad_ser
  FROM ab WHERE id IS NOT NULL),
issues(source_table, row_id, study_id, subject_id, column_name, raw_value, reason, action) AS (
  SELECT 'subjects', row_id, study_id, '', 'subject_id', coalesce(subject_id, ''), {_q(rules.REASON_NO_SUBJECT)}, 'reject'
  FROM b WHERE id IS NULL
  UNION ALL {_subject_issues}
  UNION ALL SELECT 'labs', row_id, study_id, '', 'subject_id', coalesce(subject_id, ''), {_q(rules.REASON_NO_SUBJECT)}, 'reject'
  FROM lb WHERE id IS NULL
  UNION ALL SELECT 'labs', row_id, study_id, id, 'testcode', coalesce(testcode, ''), {_q(rules.REASON_NO_TEST)}, 'reject'
  FROM lc WHERE test_code IS NULL
  UNION ALL SELECT 'labs', row_id, study_id, id, 'resultvalue', coalesce(resultvalue, ''), {_q(rules.REASON_NO_VALUE)}, 'reject'
  FROM lc WHERE test_code IS NOT NULL AND raw_value IS NULL
  UNION ALL SELECT 'labs', row_id, study_id, id, 'resultvalue', coalesce(resultvalue, ''),
         'Negative result_value (' || CAST(raw_value AS VARCHAR) || ') is invalid', 'reject'
  FROM lc WHERE test_code IS NOT NULL AND raw_value < 0
  UNION ALL SELECT 'labs', row_id, study_id, id, 'units', given_unit,
         'Unrecognised unit "' || given_unit || '" for test_code ' || test_code, 'warn'
  FROM lc WHERE test_code IS NOT NULL AND raw_value >= 0 AND unit_unknown
  UNION ALL SELECT 'labs', row_id, study_id, id, 'resultdate', coalesce(resultdate, ''), {_q(rules.REASON_NO_RESULT_DATE)}, 'reject'
  FROM lc WHERE test_code IS NOT NULL AND raw_value >= 0 AND result_date IS NULL
  UNION ALL SELECT 'aes', row_id, study_id, '', 'subject_id', coalesce(subject_id, ''), {_q(rules.REASON_NO_SUBJECT)}, 'reject'
  FROM ab WHERE id IS NULL
  UNION ALL SELECT 'aes', row_id, study_id, id, 'pt_name/pt_code', coalesce(pt_code, '') || '/' || coalesce(pt_name, ''),
         {_q(rules.REASON_NO_TERM)}, 'reject' FROM ae_raw WHERE no_term
  UNION ALL SELECT 'aes', row_id, study_id, id, 'ae_start_date', coalesce(ae_start_date, ''), {_q(rules.REASON_NO_ONSET)}, 'reject'
  FROM ae_raw WHERE NOT no_term AND no_date
  UNION ALL SELECT 'aes', row_id, study_id, id, 'severity', coalesce(severity, ''),
         'Unrecognised severity value "' || coalesce(severity, '') || '"', 'warn'
  FROM ae_raw WHERE NOT no_term AND NOT no_date AND bad_sev
  UNION ALL SELECT 'aes', row_id, study_id, id, 'serious', coalesce(serious, ''),
         'Unrecognised serious flag "' || coalesce(serious, '') || '"', 'warn'
  FROM ae_raw WHERE NOT no_term AND NOT no_date AND bad_ser)
SELECT * FROM issues"""

# The issue log in pages of 100, with each issue's file and source record.
LIST_ISSUES_SQL = f"""
WITH log AS ({QUALITY_ISSUES_SQL}),
records(source_table, row_id, file_id, row_data) AS (
  SELECT 'subjects', row_id, file_id, raw_data FROM subject_rows
  UNION ALL SELECT 'labs', row_id, file_id, raw_data FROM lab_rows
  UNION ALL SELECT 'aes', row_id, file_id, raw_data FROM ae_rows),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY source_table, subject_id, row_id, column_name) AS position
  FROM log)
SELECT study_id, position, (position - 1) // 100 + 1 AS page,
       CASE source_table WHEN 'subjects' THEN 'Subjects' WHEN 'labs' THEN 'Labs' ELSE 'Adverse Events' END AS source,
       row_id, CASE subject_id WHEN '' THEN '\u2014' ELSE subject_id END AS subject_id, column_name,
       CASE raw_value WHEN '' THEN '\u2014' ELSE raw_value END AS raw_value, reason, action,
       original_filename AS file_name, row_data
FROM placed LEFT JOIN records USING (source_table, row_id) LEFT JOIN (SELECT file_id, original_filename FROM upload_files) USING (file_id)
"""
