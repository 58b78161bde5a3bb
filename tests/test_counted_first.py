"""Profiles count rows before they unpivot them, so that large tables stay cheap."""

import numpy as np
import pytest

from cabinlens.operators import association, histograms, rates


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def survey(spark):
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, 'test', 'train') as split", "id % 2 as satisfied", "nullif(id % 5, 4) as wifi", "id % 7 as food", "id % 4 as seat",
        "if(id % 11 = 0, null, char(65 + id % 3)) as class", "id % 2 = id % 3 as loyal", "id % 13 as age").cache()


def test_only_counts_are_unpivoted(spark, survey):
    levels = rates.level_rates(survey, ["wifi", "food", "seat", "class"])
    for df in (levels, association.contingency_counts(survey, [("class", "loyal")]), association.correlation_ratio_pairs(survey, ["class", "loyal"], ["age"])):
        below = _plan(df).split("Generate explode")
        assert len(below) > 1 and all("Aggregate" in part for part in below[1:])
    rows = survey.toPandas()
    found = {(r.split, r.feature, r.level, r.satisfied): r.rows for r in levels.collect()}
    expected = {}
    for c, text in (("wifi", lambda v: str(int(v))), ("food", str), ("seat", str), ("class", str)):
        known = rows[rows[c].notna()]
        for (split, level, satisfied), n in known.groupby(["split", c, "satisfied"]).size().items():
            expected[split, c, text(level), satisfied] = n
    assert found == expected


def test_pearson_of_every_pair(survey):
    rows = survey.toPandas()
    found = association.pearson_pairs(survey.selectExpr("*", "7 as constant"), ["wifi", "food", "age", "constant"]).collect()
    assert len(found) == 12
    for r in found:
        part = rows[rows.split == r.split].fillna({"wifi": 0})
        expected = 0 if r.column_b == "constant" else np.corrcoef(part[r.column_a].astype(float), part[r.column_b].astype(float))[0, 1]
        assert r.value == pytest.approx(expected, abs=1e-12)


def test_score_distribution_counts_rows_once(survey):
    summary = survey.selectExpr("split", "satisfied", "wifi / 2 as rating_mean", "cast(wifi as double) as rating_median")
    out = histograms.score_distribution(summary)
    assert "count(1)" not in _plan(out)
    known = survey.where("wifi is not null").count()
    assert {r[0]: r[1] for r in out.groupBy("statistic").sum("rows").collect()} == {"mean": known, "median": known}
