"""Developer survey: cleaning, single-choice tallies, multi-select tallies, cross-tabs, trends.

Pipeline: drop repeated rows, null the missing-value markers, number responses 1..N by
workbook and row (a distributed ranking, not a single-task window), recode spelling variants,
then keep rows with a plausible completion time and a stated age band.  Step order matters:
ids are assigned before filtering (so surviving ids have gaps) and the platform answer is
recoded before it is stripped for tallies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.logic import recode, restrict_levels
from quarry.functions.text import last_segment, null_markers, strip, to_number
from quarry.operators.aggregate import level_counts, modes_by, ranked_counts
from quarry.operators.multiselect import (
    family_columns, keep_top, option_counts, option_crosstab, pooled_counts, selected_labels,
    selection_count, top_keys, value_count_by_column,
)
from quarry.operators.profiling import null_counts
from quarry.operators.ranking import add_row_id, global_rank, rank_by, top_k
from quarry.session import lasting_path
from quarry.sources.tables import SCHEMAS, read_table

# Whole-value, case-sensitive recodes of spelling variants, per question.
GENDER_MAP = {
    "Man": "Male",
    "Woman": "Female",
    "Prefer to self-describe": "Prefer not to say",
    "Non-binary, genderqueer, or gender non-conforming": "Nonbinary",
}
COUNTRY_MAP = {
    "Viet Nam": "Vietnam",
    "vietnam": "Vietnam",
    "People's Republic of China": "China",
    "Republic of China": "China",
    "Hong Kong (S.A.R)": "Hong Kong",
    "United States of America": "United States",
    "UK": "United Kingdom",
    "Iran, Islamic Republic of...": "Iran",
    "Republic of Korea": "South Korea",
}
DEGREE_MAP = {
    "Master's degree": "Master’s degree",
    "Masterâ€™s degree": "Master’s degree",
    "Bachelor's degree": "Bachelor’s degree",
    "Bachelorâ€™s degree": "Bachelor’s degree",
    "Some college/university study without earning a bachelorâ€™s degree":
        "Some college/university study without earning a bachelor's degree",
}
PLATFORM_MAP = {
    "A personal computer / desktop": "Personal computer (laptop/desktop)",
    "A personal computer or laptop": "Personal computer (laptop/desktop)",
    "Laptop": "Personal computer (laptop/desktop)",
}
RECODES = {"q2": GENDER_MAP, "q3": COUNTRY_MAP, "q4": DEGREE_MAP, "q11": PLATFORM_MAP}

# Plausible completion time in seconds, both bounds inclusive.
MIN_SECONDS, MAX_SECONDS = 120, 150_000

# The five coding-experience levels kept for level-based results, in display order.
EXPERIENCE_LEVELS = ["< 1 years", "1-3 years", "3-5 years", "5-10 years", "20+ years"]
# Display order used for mean languages per level; spelled differently from the list above,
# so only the levels present in both can appear.
BREADTH_DISPLAY = ["I have never written code", "< 1 year", "1-2 years", "3-5 years", "5-10 years", "10-20 years", "20+ years"]

SINGLE_CHOICE = ["q1", "q2", "q3", "q4", "q5", "q6", "q8", "q11"]
STRIPPED = {"q6", "q8", "q11"}
TEXT_COLUMNS = [f.name for f in SCHEMAS["survey_responses"].fields if f.name.startswith("q")]
OUTPUT_COLUMNS = ["id", "year", "q0", "q1", "q2", "q3", "q4", "q5", "q6", "q8", "q11"]
CLEAN_COLUMNS = ["id", "year", "duration_sec", "q1", "q2", "q3", "q4", "q5", "q6", "q8", "q11"]

SELECTED_CHOICE = " - Selected Choice - "


def responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "survey_responses")


def questions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "survey_questions")


def answers(raw: DataFrame, *codes: str) -> DataFrame:
    """Where each row comes from, its year, and the answers to the questions ``codes`` (all options of a multi-select)."""
    wanted = [c for c in raw.columns if c.startswith("q") and c.split("_")[0] in codes]
    return raw.select("source_file", "source_row", "year", *wanted)


def recoded_from(raw: DataFrame, with_ids: bool = True) -> DataFrame:
    """All columns plus ``id``: repeats dropped, markers nulled, numbered, variants recoded.

    Copies are equal in every column, so a plain distinct drops them: a hash aggregate that
    collapses copies before the shuffle.  It reads every column it is given, so narrow ``raw``
    with ``answers`` first.  Numbering costs a range shuffle and a written copy; tallies that never
    look at ``id`` pass ``with_ids=False`` and skip it (the rows are the same either way).
    """
    nulled = raw.distinct().withColumns({c: null_markers(c) for c in TEXT_COLUMNS if c in raw.columns})
    numbered = add_row_id(nulled, ["source_file", "source_row"], "id") if with_ids else nulled
    return numbered.withColumns({c: recode(c, m) for c, m in RECODES.items() if c in raw.columns})


def duration_filtered(recoded: DataFrame) -> DataFrame:
    """Recoded rows with a plausible completion time, as ``duration_sec``."""
    seconds = to_number("q0")
    return recoded.withColumn("duration_sec", seconds).where(
        F.col("duration_sec").between(MIN_SECONDS, MAX_SECONDS)
    )


def clean_from(recoded: DataFrame) -> DataFrame:
    """Analysable rows: plausible completion time and a stated age band (all columns kept)."""
    return duration_filtered(recoded).where(F.col("q1").isNotNull())


def clean_rows(spark: SparkSession, base: str, *codes: str, with_ids: bool = False) -> DataFrame:
    """Analysable rows with the answers to the questions ``codes``, or to all if none is named."""
    raw = responses(spark, base)
    return clean_from(recoded_from(answers(raw, "q0", "q1", *codes) if codes else raw, with_ids))


def experience(col: str = "q6", levels: Sequence[str] = EXPERIENCE_LEVELS) -> F.Column:
    """Stripped experience answer, null unless one of ``levels``."""
    return restrict_levels(strip(col), list(levels))


def codebook_labels_from(qs: DataFrame) -> DataFrame:
    """Multi-select options of the codebook: code, family, question and short label."""
    return qs.where(F.col("question").contains(SELECTED_CHOICE)).select(
        "code",
        F.substring_index("code", "_", 1).alias("family"),
        "question",
        last_segment("question", " - ").alias("label"),
    )


def usage_from(clean: DataFrame, qs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Respondents per option column with its codebook label, ranked by n then column name."""
    counts = option_counts(clean, cols)
    labels = qs.select(F.col("code").alias("column_name"), last_segment("question", " - ").alias("label"))
    labelled = counts.join(labels, "column_name", "left")
    return rank_by(labelled, [], [F.col("n").desc(), F.col("column_name").asc()]).select(
        "column_name", "label", "n", "rank"
    )


# ---------------------------------------------------------------- analyses (spark, base)

def survey_recoded(spark: SparkSession, base: str) -> DataFrame:
    return recoded_from(answers(responses(spark, base), "q0", *SINGLE_CHOICE)).select(*OUTPUT_COLUMNS)


def survey_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the analysable rows with all multi-select columns; return their single-choice answers."""
    path = f"{out_dir or lasting_path(spark, 'survey', base)}/clean_responses"
    clean_rows(spark, base, with_ids=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def survey_completion(spark: SparkSession, base: str) -> DataFrame:
    kept = duration_filtered(recoded_from(answers(responses(spark, base), "q0"), with_ids=False))
    n_columns = len(SCHEMAS["survey_responses"].fields) + 1
    return kept.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(n_columns).cast("int").alias("columns"),
        (F.avg("duration_sec") / 60).alias("mean_minutes"),
    )


def _single_choice_long(clean: DataFrame, cols: Sequence[str]) -> DataFrame:
    return clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("question"), (strip(c) if c in STRIPPED else F.col(c)).alias("value")) for c in cols
    ])).alias("_r")).select("_r.*")


def survey_modes(spark: SparkSession, base: str) -> DataFrame:
    return modes_by(_single_choice_long(clean_rows(spark, base, *SINGLE_CHOICE), SINGLE_CHOICE), "question", "value")


def survey_distributions(spark: SparkSession, base: str) -> DataFrame:
    long = _single_choice_long(clean_rows(spark, base, *SINGLE_CHOICE), ["q2", "q3", "q4", "q5", "q6", "q8", "q11"])
    return ranked_counts(long, ["question"], "value").select("question", "value", "n", "rank")


def survey_experience_values(spark: SparkSession, base: str) -> DataFrame:
    return clean_rows(spark, base, "q6").select(strip("q6").alias("experience")).distinct()


def survey_experience_levels(spark: SparkSession, base: str, levels: Sequence[str] = EXPERIENCE_LEVELS) -> DataFrame:
    return level_counts(clean_rows(spark, base, "q6"), strip("q6"), levels)


def survey_label_codes(spark: SparkSession, base: str) -> DataFrame:
    long = _single_choice_long(clean_rows(spark, base, "q2", "q3", "q4", "q5"), ["q1", "q2", "q3", "q4", "q5"])
    distinct = long.where(F.col("value").isNotNull()).distinct()
    return rank_by(distinct, ["question"], [F.col("value").asc()], "_pos").select(
        "question", "value", (F.col("_pos") - 1).cast("int").alias("code")
    )


def survey_language_usage(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q7")
    return usage_from(clean, questions(spark, base), family_columns(clean, "q7"))


def survey_ide_usage(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q9")
    return usage_from(clean, questions(spark, base), family_columns(clean, "q9"))


def survey_notebook_usage(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q10")
    return usage_from(clean, questions(spark, base), family_columns(clean, "q10"))


def selection_sizes_from(clean: DataFrame) -> DataFrame:
    per_row = clean.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("family"), selection_count(family_columns(clean, f)).alias("selected"))
        for f in ("q7", "q9")
    ])).alias("_r")).select("_r.*")
    return per_row.groupBy("family", "selected").agg(F.count(F.lit(1)).cast("bigint").alias("respondents"))


def survey_selection_sizes(spark: SparkSession, base: str) -> DataFrame:
    return selection_sizes_from(clean_rows(spark, base, "q7", "q9"))


def survey_top_selectors(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q7", "q9", with_ids=True)
    parts = []
    for f in ("q7", "q9"):
        counted = clean.select("id", selection_count(family_columns(clean, f)).alias("selected"))
        top = top_k(counted, [F.col("selected").desc(), F.col("id").asc()], 10)
        parts.append(top.select(F.lit(f).alias("family"), "rank", "id", "selected"))
    return parts[0].unionByName(parts[1])


def survey_top_notebook_users(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q10", with_ids=True)
    cols = family_columns(clean, "q10")
    # Labels come from the codebook as a code -> label map, evaluated once as a scalar subquery.
    code_label = questions(spark, base).select(
        F.map_from_entries(F.collect_list(F.struct("code", last_segment("question", " - ")))).alias("m")
    ).scalar()
    labels = [F.element_at(code_label, F.lit(c)) for c in cols]
    counted = clean.select("id", selection_count(cols).alias("count"), selected_labels(cols, labels).alias("notebooks"))
    return top_k(counted, [F.col("count").desc(), F.col("id").asc()], 10).select("rank", "id", "count", "notebooks")


def survey_hardware(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q12")
    cols = [c for c in clean.columns if c.startswith("q12")]
    # Free-text answers make the set of distinct texts open-ended, so the ranking is the
    # distributed one rather than a single-task window ((n, value) is unique per row).
    ranked = global_rank(pooled_counts(clean, cols), [F.col("n").desc(), F.col("value").asc()], "rank")
    return ranked.select("value", "n", F.col("rank").cast("int"))


def survey_value_by_column(spark: SparkSession, base: str, family: str = "q7", value: str = "Python") -> DataFrame:
    clean = clean_rows(spark, base, family)
    return value_count_by_column(clean, family_columns(clean, family), value)


def _by_gender(spark: SparkSession, base: str, family: str, k: int, name: str) -> DataFrame:
    clean = clean_rows(spark, base, "q2", family)
    counts = option_crosstab(clean, family_columns(clean, family, include_other=False), "q2")
    return keep_top(counts, "value", "n", k).select(F.col("value").alias(name), F.col("q2").alias("gender"), "n")


def survey_language_by_gender(spark: SparkSession, base: str) -> DataFrame:
    return _by_gender(spark, base, "q7", 10, "language")


def survey_ide_by_gender(spark: SparkSession, base: str) -> DataFrame:
    return _by_gender(spark, base, "q9", 8, "ide")


def survey_language_trend(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q7")
    counts = option_crosstab(clean, family_columns(clean, "q7", include_other=False), "year")
    return keep_top(counts, "value", "n", 5).select("year", F.col("value").alias("language"), "n")


def survey_experience_trend(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q6").select("year", experience().alias("level"))
    counts = clean.where(F.col("level").isNotNull()).groupBy("year", "level").agg(F.count(F.lit(1)).alias("n"))
    # The five top levels as one array (a scalar subquery), expanded for every year present.
    top = top_keys(counts, "level", "n", 5).agg(F.collect_list("level")).scalar()
    grid = clean.select("year").distinct().select("year", F.explode(top).alias("level"))
    return grid.join(counts, ["year", "level"], "left").select(
        F.col("year").cast("int"), "level", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def survey_role_by_experience(spark: SparkSession, base: str, levels: Sequence[str] = EXPERIENCE_LEVELS) -> DataFrame:
    """Respondents per role and experience level, zeros kept; ``role_rank`` orders roles by all their respondents."""
    clean = clean_rows(spark, base, "q5", "q6").where(F.col("q5").isNotNull())
    per_role = clean.select("q5", strip("q6").alias("level")).groupBy("q5").agg(
        F.count("*").alias("total"),
        F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(v).alias("level"), F.count_if(F.col("level") == v).alias("n"))
            for i, v in enumerate(levels, 1)
        ]).alias("cells"),
    )
    ranked = rank_by(per_role, [], [F.col("total").desc(), F.col("q5").asc()], "role_rank")
    return ranked.select(F.col("q5").alias("role"), "role_rank", F.inline("cells"))


def selections_from(clean: DataFrame, qs: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per respondent and selected option of ``families``, with the option's codebook label.

    Of a code with several codebook entries the first by text counts, so no selection is repeated.
    """
    cells = [
        F.struct(F.lit(f).alias("family"), F.lit(c).alias("column_name"), F.col(c).alias("answer"))
        for f in families for c in family_columns(clean, f)
    ]
    chosen = clean.select("id", F.col("year").cast("int").alias("year"), F.inline(F.array(*cells))).where("answer is not null")
    labels = qs.groupBy(F.col("code").alias("column_name")).agg(last_segment(F.min("question"), " - ").alias("label"))
    return chosen.join(labels, "column_name", "left").select("id", "year", "family", "column_name", "label", "answer")


def survey_selections(spark: SparkSession, base: str) -> DataFrame:
    """Everything that respondents selected, as one long table for further analysis."""
    families = ("q7", "q9", "q10", "q12")
    return selections_from(clean_rows(spark, base, *families, with_ids=True), questions(spark, base), families)


def survey_notebook_by_role(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q5", "q10")
    counts = option_crosstab(clean, family_columns(clean, "q10", include_other=False), "q5")
    # Both top lists are ranked on the same unfiltered counts, with windows over that table.
    nb_rank = F.dense_rank().over(Window.orderBy(F.sum("n").over(Window.partitionBy("value")).desc(), F.col("value")))
    role_rank = F.dense_rank().over(Window.orderBy(F.sum("n").over(Window.partitionBy("q5")).desc(), F.col("q5")))
    kept = counts.withColumn("_nb", nb_rank).withColumn("_role", role_rank).where((F.col("_nb") <= 5) & (F.col("_role") <= 5))
    return kept.select(F.col("value").alias("notebook"), F.col("q5").alias("role"), "n")


def survey_language_by_country(spark: SparkSession, base: str, languages: Sequence[str] = ("Python", "SQL")) -> DataFrame:
    clean = clean_rows(spark, base, "q3", "q7")
    counts = option_crosstab(clean, family_columns(clean, "q7", include_other=False), "q3").where(
        F.col("value").isin(list(languages))
    )
    return keep_top(counts, "q3", "n", 10).select(F.col("q3").alias("country"), F.col("value").alias("language"), "n")


def survey_breadth_by_experience(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_rows(spark, base, "q6", "q7")
    langs = selection_count(family_columns(clean, "q7", include_other=False))
    per_level = clean.select(experience().alias("level"), langs.alias("_n")).where(F.col("level").isNotNull()).groupBy(
        "level"
    ).agg(F.avg("_n").alias("mean_languages"))
    position = F.array_position(F.array(*[F.lit(v) for v in BREADTH_DISPLAY]), F.col("level")).cast("int")
    return per_level.select(position.alias("position"), "level", "mean_languages").where(F.col("position") > 0)


def top_insights_from(clean: DataFrame) -> DataFrame:
    """Five top-five panels as (panel, rank, label, n) from one stacked, grouped count."""
    lang = family_columns(clean, "q7", include_other=False)
    ide = family_columns(clean, "q9", include_other=False)
    panels = [F.struct(F.lit("country").alias("panel"), F.col("q3").alias("label")),
              F.struct(F.lit("recommended").alias("panel"), strip("q8").alias("label")),
              F.struct(F.lit("experience").alias("panel"), experience().alias("label"))]
    panels += [F.struct(F.lit("language").alias("panel"), F.col(c).alias("label")) for c in lang]
    panels += [F.struct(F.lit("ide").alias("panel"), F.col(c).alias("label")) for c in ide]
    long = clean.select(F.explode(F.array(*panels)).alias("_r")).select("_r.*")
    return ranked_counts(long, ["panel"], "label", 5).select("panel", "rank", "label", "n")


def survey_top_insights(spark: SparkSession, base: str) -> DataFrame:
    return top_insights_from(clean_rows(spark, base, "q3", "q6", "q7", "q8", "q9"))


def survey_codebook_labels(spark: SparkSession, base: str) -> DataFrame:
    return codebook_labels_from(questions(spark, base))


def survey_null_profile(spark: SparkSession, base: str) -> DataFrame:
    recoded = recoded_from(responses(spark, base), with_ids=False)
    cols = [f.name for f in SCHEMAS["survey_responses"].fields]
    raw = null_counts(recoded, cols).withColumnRenamed("null_count", "nulls_raw")
    clean = clean_from(recoded).withColumn("q0", F.col("duration_sec"))
    cleaned = null_counts(clean, cols).withColumnRenamed("null_count", "nulls_clean")
    return raw.join(cleaned, "column_name").select("column_name", "nulls_raw", "nulls_clean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_recode(col: str, mapping: dict) -> str:
    whens = " ".join(
        f"WHEN '{k.replace(chr(39), chr(39) * 2)}' THEN '{v.replace(chr(39), chr(39) * 2)}'" for k, v in mapping.items()
    )
    return f"CASE {col} {whens} ELSE {col} END"


def _sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _reference_sql() -> dict[str, str]:
    from quarry.functions.text import MISSING_MARKERS

    fields = [f.name for f in SCHEMAS["survey_responses"].fields]
    nulled = ", ".join(
        f"CASE WHEN {c} IN ({_sql_list(MISSING_MARKERS)}) THEN NULL ELSE {c} END AS {c}" if c in TEXT_COLUMNS else c
        for c in fields
    )
    recoded_cols = ", ".join(_sql_recode(c, RECODES[c]) + f" AS {c}" if c in RECODES else c for c in fields)
    number = "CASE WHEN regexp_matches(q0, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(q0 AS DOUBLE) END"
    recoded = f"""
      SELECT CAST(row_number() OVER (ORDER BY source_file, source_row) AS BIGINT) AS id, {recoded_cols}
      FROM (SELECT {nulled} FROM (SELECT DISTINCT * FROM survey_responses))"""
    timed = f"SELECT *, {number} AS duration_sec FROM ({recoded}) WHERE {number} BETWEEN {MIN_SECONDS} AND {MAX_SECONDS}"
    clean = f"SELECT * FROM ({timed}) WHERE q1 IS NOT NULL"
    strip6, strip8, strip11 = _sql_strip("q6"), _sql_strip("q8"), _sql_strip("q11")
    exp = f"CASE WHEN {strip6} IN ({_sql_list(EXPERIENCE_LEVELS)}) THEN {strip6} END"
    single = " UNION ALL ".join(
        f"SELECT '{q}' AS question, {_sql_strip(q) if q in STRIPPED else q} AS value FROM c" for q in SINGLE_CHOICE
    )
    lang = [f"q7_part_{i}" for i in range(1, 13)]
    ide = [f"q9_part_{i}" for i in range(1, 13)]

    def usage(cols):
        counts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count({c}) AS n FROM c" for c in cols)
        return f"""WITH c AS ({clean}), k AS ({counts})
          SELECT k.column_name, {_sql_strip("regexp_extract(q.question, '.* - (.*)$', 1)")} AS label,
                 CAST(k.n AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY k.n DESC, k.column_name) AS INTEGER) AS rank
          FROM k LEFT JOIN survey_questions q ON q.code = k.column_name"""

    def cells(cols, extra=""):
        return " UNION ALL ".join(f"SELECT {c} AS value{extra} FROM c WHERE {c} IS NOT NULL" for c in cols)

    panels = " UNION ALL ".join(
        [f"SELECT 'country' AS panel, q3 AS label FROM c", f"SELECT 'recommended', {strip8} FROM c",
         f"SELECT 'experience', {exp} FROM c"]
        + [f"SELECT 'language', {x} FROM c" for x in lang] + [f"SELECT 'ide', {x} FROM c" for x in ide]
    )
    sel7 = " + ".join(f"CAST({x} IS NOT NULL AS INTEGER)" for x in family_like("q7"))
    sel9 = " + ".join(f"CAST({x} IS NOT NULL AS INTEGER)" for x in family_like("q9"))
    return {
        "survey_recoded": f"SELECT {', '.join(OUTPUT_COLUMNS)} FROM ({recoded})",
        "survey_clean": f"SELECT {', '.join(CLEAN_COLUMNS)} FROM ({clean})",
        "survey_completion": f"""SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(fields) + 1} AS INTEGER) AS columns,
                                 avg(duration_sec) / 60 AS mean_minutes FROM ({timed})""",
        "survey_modes": f"""WITH c AS ({clean}), l AS ({single}),
            k AS (SELECT question, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
            SELECT question, arg_min(value, (-n, value)) AS mode, CAST(max(n) AS BIGINT) AS n FROM k GROUP BY question""",
        "survey_distributions": f"""WITH c AS ({clean}), l AS ({single})
            SELECT question, value, CAST(count(*) AS BIGINT) AS n,
                   CAST(row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, value) AS INTEGER) AS rank
            FROM l WHERE value IS NOT NULL AND question <> 'q1' GROUP BY question, value""",
        "survey_experience_levels": f"""WITH c AS ({clean}),
            l AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{v}')" for i, v in enumerate(EXPERIENCE_LEVELS))}) t(position, level))
            SELECT CAST(position AS INTEGER) AS position, level,
                   CAST((SELECT count(*) FROM c WHERE {strip6} = l.level) AS BIGINT) AS n FROM l""",
        "survey_role_by_experience": f"""WITH c AS ({clean} AND q5 IS NOT NULL),
            l AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{v}')" for i, v in enumerate(EXPERIENCE_LEVELS))}) t(position, level)),
            r AS (SELECT q5, row_number() OVER (ORDER BY count(*) DESC, q5) AS role_rank FROM c GROUP BY q5)
            SELECT r.q5 AS role, CAST(role_rank AS INTEGER) AS role_rank, CAST(position AS INTEGER) AS position, level,
                   (SELECT count(*) FROM c WHERE c.q5 = r.q5 AND {strip6} = l.level) AS n FROM r, l""",
        "survey_selections": f"""WITH c AS ({clean}), v AS ({" UNION ALL ".join(
                f"SELECT id, year, '{x.split('_')[0]}' AS family, '{x}' AS column_name, {x} AS answer FROM c WHERE {x} IS NOT NULL"
                for f in ("q7", "q9", "q10", "q12") for x in family_like(f))})
            SELECT id, CAST(year AS INTEGER) AS year, family, column_name,
                   {_sql_strip("regexp_extract(question, '.* - (.*)$', 1)")} AS label, answer
            FROM v LEFT JOIN survey_questions q ON q.code = v.column_name""",
        "survey_language_usage": usage(family_like("q7")),
        "survey_ide_usage": usage(family_like("q9")),
        "survey_notebook_usage": usage(family_like("q10")),
        "survey_selection_sizes": f"""WITH c AS ({clean})
            SELECT 'q7' AS family, CAST({sel7} AS INTEGER) AS selected, CAST(count(*) AS BIGINT) AS respondents FROM c GROUP BY 2
            UNION ALL SELECT 'q9', CAST({sel9} AS INTEGER), CAST(count(*) AS BIGINT) FROM c GROUP BY 2""",
        "survey_hardware": f"""WITH c AS ({clean}), v AS ({cells(family_like("q12"))})
            SELECT value, CAST(count(*) AS BIGINT) AS n,
                   CAST(row_number() OVER (ORDER BY count(*) DESC, value) AS INTEGER) AS rank FROM v GROUP BY value""",
        "survey_language_by_gender": f"""WITH c AS ({clean} AND q2 IS NOT NULL), v AS ({cells(lang, ", q2")}),
            k AS (SELECT value, q2, count(*) AS n FROM v GROUP BY 1, 2),
            t AS (SELECT value FROM k GROUP BY value ORDER BY sum(n) DESC, value LIMIT 10)
            SELECT value AS language, q2 AS gender, CAST(n AS BIGINT) AS n FROM k WHERE value IN (SELECT value FROM t)""",
        "survey_top_insights": f"""WITH c AS ({clean}), l AS ({panels}),
            k AS (SELECT panel, label, count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY 1, 2),
            r AS (SELECT *, row_number() OVER (PARTITION BY panel ORDER BY n DESC, label) AS rank FROM k)
            SELECT panel, CAST(rank AS INTEGER) AS rank, label, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 5""",
        "survey_codebook_labels": f"""SELECT code, split_part(code, '_', 1) AS family, question,
            {_sql_strip("regexp_extract(question, '.* - (.*)$', 1)")} AS label
            FROM survey_questions WHERE contains(question, '{SELECTED_CHOICE}')""",
    }


def family_like(prefix: str) -> list[str]:
    """Option columns of a family in the declared schema, in column order."""
    names = [f.name for f in SCHEMAS["survey_responses"].fields]
    parts = sorted((c for c in names if c.startswith(f"{prefix}_part_")), key=lambda c: int(c.rsplit("_", 1)[1]))
    return parts + [f"{prefix}_other"]


REFERENCE_SQL = _reference_sql()
RECODED_SQL = REFERENCE_SQL["survey_recoded"]
CLEAN_SQL = REFERENCE_SQL["survey_clean"]
COMPLETION_SQL = REFERENCE_SQL["survey_completion"]
MODES_SQL = REFERENCE_SQL["survey_modes"]
DISTRIBUTIONS_SQL = REFERENCE_SQL["survey_distributions"]
EXPERIENCE_LEVELS_SQL = REFERENCE_SQL["survey_experience_levels"]
ROLE_BY_EXPERIENCE_SQL = REFERENCE_SQL["survey_role_by_experience"]
SELECTIONS_SQL = REFERENCE_SQL["survey_selections"]
LANGUAGE_USAGE_SQL = REFERENCE_SQL["survey_language_usage"]
IDE_USAGE_SQL = REFERENCE_SQL["survey_ide_usage"]
NOTEBOOK_USAGE_SQL = REFERENCE_SQL["survey_notebook_usage"]
SELECTION_SIZES_SQL = REFERENCE_SQL["survey_selection_sizes"]
HARDWARE_SQL = REFERENCE_SQL["survey_hardware"]
LANGUAGE_BY_GENDER_SQL = REFERENCE_SQL["survey_language_by_gender"]
TOP_INSIGHTS_SQL = REFERENCE_SQL["survey_top_insights"]
CODEBOOK_LABELS_SQL = REFERENCE_SQL["survey_codebook_labels"]
