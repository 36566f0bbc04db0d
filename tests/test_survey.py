"""Survey cleaning and tallies against reference SQL, plus rules on odd rows."""

import pytest

from quarry.plans import survey

NAMES = sorted(survey.REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, base, name):
    from tests.support import assert_same

    assert_same(getattr(survey, name)(spark, base), survey.REFERENCE_SQL[name], base)


@pytest.fixture(scope="module")
def clean(spark, base):
    return survey.clean_rows(spark, base, with_ids=True).toPandas()


def _top(counts, k):
    return [key for key, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]]


@pytest.mark.parametrize(("name", "prefix", "by", "k"), [("survey_ide_by_gender", "q9", "q2", 8), ("survey_language_trend", "q7", "year", 5)])
def test_crosstabs_brute_force(spark, base, clean, name, prefix, by, k):
    cols = [c for c in clean.columns if c.startswith(f"{prefix}_") and not c.endswith("_other")]
    long = clean.melt([by], cols, value_name="value").dropna(subset=["value", by])
    kept = long[long["value"].isin(_top(long["value"].value_counts().to_dict(), k))]
    expect = sorted(sorted((str(v), str(b), str(n))) for (v, b), n in kept.groupby(["value", by]).size().items())
    assert sorted(sorted(map(str, r)) for r in getattr(survey, name)(spark, base).collect()) == expect


def test_value_lists_brute_force(spark, base, clean):
    values = {None if v is None else v.strip() for v in clean["q6"]}
    assert {r.experience for r in survey.survey_experience_values(spark, base).collect()} == values
    codes = {(q, v): i for q in ("q1", "q2", "q3", "q4", "q5") for i, v in enumerate(sorted(clean[q].dropna().unique()))}
    assert {(r.question, r.value): r.code for r in survey.survey_label_codes(spark, base).collect()} == codes


def test_clean_responses_are_written_in_full(spark, base, clean, tmp_path):
    returned = survey.survey_clean(spark, base, str(tmp_path)).count()
    written = spark.read.parquet(f"{tmp_path}/clean_responses")
    assert written.count() == returned == len(clean) and set(clean.columns) <= set(written.columns)


def test_strip_and_number_rules(spark):
    from quarry.functions.text import null_markers, strip, to_number

    df = spark.createDataFrame([(" 3-5 years ", "300\n"), ("\t1-2 years", "120.5"), ("None", "NaN"), ("", "-3")],
                               "a string, b string")
    got = df.select(strip("a").alias("s"), null_markers("a").alias("m"), to_number("b").alias("n")).collect()
    assert [r.s for r in got] == ["3-5 years", "1-2 years", "None", ""]
    assert [r.m for r in got] == [" 3-5 years ", "\t1-2 years", None, None]
    assert [r.n for r in got] == [None, 120.5, None, -3.0]


def test_experience_trend_zero_fills(spark, base):
    out = survey.survey_experience_trend(spark, base).collect()
    years = {r.year for r in out}
    levels = {r.level for r in out}
    assert len(out) == len(years) * len(levels) and len(levels) <= 5


def test_top_notebook_users_brute_force(spark, base):
    from quarry.operators.multiselect import family_columns

    clean = survey.clean_rows(spark, base, with_ids=True)
    cols = family_columns(clean, "q10")
    book = {r.code: r.question.rsplit(" - ", 1)[-1].strip() for r in survey.questions(spark, base).collect()}
    rows = clean.select("id", *cols).toPandas()
    rows["count"] = rows[cols].notna().sum(axis=1)
    rows["notebooks"] = rows[cols].apply(lambda r: [book[c] for c in cols if r[c] is not None and r[c] == r[c]], axis=1)
    top = rows.sort_values(["count", "id"], ascending=[False, True]).head(10)
    expect = [(i + 1, int(r.id), int(r["count"]), list(r.notebooks)) for i, (_, r) in enumerate(top.iterrows())]
    got = [(r.rank, r.id, r["count"], list(r.notebooks)) for r in survey.survey_top_notebook_users(spark, base).orderBy("rank").collect()]
    assert got == expect


def test_option_values_and_top_selectors_brute_force(spark, base, clean):
    q7 = [c for c in clean.columns if c.startswith("q7_")]
    got = {r[0]: r[1] for r in survey.survey_value_by_column(spark, base).collect()}
    assert {c: n for c, n in got.items() if n} == {c: int((clean[c] == "Python").sum()) for c in q7 if (clean[c] == "Python").any()}
    found = {(r.family, r.rank): (r.id, r.selected) for r in survey.survey_top_selectors(spark, base).collect()}
    for family in ("q7", "q9"):
        counts = clean[[c for c in clean.columns if c.startswith(f"{family}_")]].notna().sum(axis=1)
        top = sorted(zip(-counts, clean["id"], strict=True))[:10]
        assert [found[family, i + 1] for i in range(10)] == [(i, -n) for n, i in top]


def test_notebooks_by_role_and_breadth_brute_force(spark, base, clean):
    q10 = [c for c in clean.columns if c.startswith("q10_part_")]
    long = clean.melt(["q5"], q10, value_name="value").dropna(subset=["value", "q5"])
    kept = long[long["value"].isin(_top(long["value"].value_counts().to_dict(), 5)) & long["q5"].isin(_top(long["q5"].value_counts().to_dict(), 5))]
    got = {(r.notebook, r.role): r.n for r in survey.survey_notebook_by_role(spark, base).collect()}
    assert got == kept.groupby(["value", "q5"]).size().to_dict()
    languages = clean[[c for c in clean.columns if c.startswith("q7_part_")]].notna().sum(axis=1)
    means = languages.groupby(clean["q6"].str.strip()).mean()
    breadth = {r.level: r.mean_languages for r in survey.survey_breadth_by_experience(spark, base).collect()}
    assert breadth and breadth == pytest.approx({level: means[level] for level in breadth})
