"""Profiles, reports and attribution summaries against pandas and NumPy over the same rows."""

import os

import numpy as np
import pandas as pd
import pytest

from cabinlens import presets
from cabinlens.plans import explain, profiling, reports, survey, training


def frame(df):
    """A DataFrame's rows with numbers as doubles."""
    found = df.toPandas()
    return found.astype({c: float for c, t in df.dtypes if t in ("bigint", "double")})


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    return frame(survey.clean_survey(spark, small_dir))


def test_profile_and_missing_values(spark, small_dir, cleaned):
    profile = {(r.split, r.column): r for r in profiling.table_profile(spark, small_dir).collect()}
    missing = {(r.split, r.column): r.missing for r in profiling.missing_counts(spark, small_dir).collect()}
    assert len(profile) == 2 * len(presets.CLEANED_COLS)
    for split, part in cleaned.groupby("split"):
        for c in presets.CLEANED_COLS:
            row, n = profile[split, c], int(part[c].isna().sum())
            assert (row.rows, row.non_null) == (len(part), len(part) - n)
            assert row.column_type == ("string" if c in ("gender", "class") else "bigint")
            assert missing.get((split, c), 0) == n
    assert all(missing.values())


def test_correlation_of_delays(spark, small_dir):
    found = {r.split: r for r in profiling.pair_correlation(spark, small_dir).collect()}
    for split in presets.SPLITS:
        raw = frame(spark.read.parquet(os.path.join(small_dir, f"{split}_raw.parquet")).select(
            "departure_delay_in_minutes", "arrival_delay_in_minutes")).dropna()
        assert found[split].pairs == len(raw) and found[split].r == pytest.approx(np.corrcoef(raw.to_numpy().T)[0, 1])


def bins(values, labels, low, high, k):
    """(bin, label) -> rows, for k equal bins."""
    place = np.minimum(((values - low) / ((high - low) / k)).astype(int), k - 1)
    return pd.Series(1, index=[place, labels]).groupby(level=[0, 1]).sum().to_dict()


def test_histogram_with_chosen_bins(spark, small_dir, cleaned):
    found = profiling.histogram_auto(spark, small_dir).toPandas()
    for (split, feature), rows in found.groupby(["split", "feature"]):
        part = cleaned[cleaned.split == split].dropna(subset=[feature])
        x, n = part[feature].to_numpy(), len(part)
        spread, (q1, q3) = np.ptp(x), np.quantile(x, [0.25, 0.75])
        width = max(min(max(2 * (q3 - q1) / n ** (1 / 3), spread / (2 * n ** 0.5)), spread / (np.log2(n) + 1)), 1)
        k = max(1, int(np.ceil(spread / width)))
        assert rows.bin_end.max() == pytest.approx(x.max()) and rows.bin_start.min() == pytest.approx(x.min())
        assert (rows.bin_end - rows.bin_start).to_numpy() == pytest.approx(spread / k)
        assert {(r.bin, r.satisfied): r.rows for r in rows.itertuples()} == bins(x, part.satisfied.to_numpy(), x.min(), x.max(), k)
        assert rows.groupby("bin").share.sum().to_numpy() == pytest.approx(1)


def test_distribution_of_row_scores(spark, small_dir):
    found = profiling.row_score_distribution(spark, small_dir).toPandas()
    for split, rows in found.groupby("split"):
        raw = spark.read.parquet(os.path.join(small_dir, f"{split}_raw.parquet"))
        ratings = frame(raw.select(*presets.RAW_RENAMES))
        label = (raw.select("satisfaction").toPandas().satisfaction == "satisfied").astype(int).to_numpy()
        means, medians = ratings.mean(axis=1), ratings.median(axis=1)
        own = rows[rows.statistic == "median"]
        assert {(r.bin_start, r.satisfied): r.rows for r in own.itertuples()} == pd.Series(1, index=[medians, label]).groupby(level=[0, 1]).sum().to_dict()
        own, low, high = rows[rows.statistic == "mean"], means.min(), means.max()
        assert own.groupby("satisfied").rows.sum().to_dict() == pd.Series(label).value_counts().to_dict()
        edges = np.linspace(low, high, 21)
        # Means may fall on an edge, where rounding decides, so whole tails are compared with a little room.
        for edge in edges[1:-1]:
            below = own[own.bin_end < edge + 1e-6].rows.sum()
            assert (means < edge - 1e-9).sum() <= below <= (means < edge + 1e-9).sum()


def test_attribution_summaries(spark, small_dir):
    shap = explain.attributions(spark, small_dir, extra=["is_personal_travel"]).toPandas()
    size = shap["shap"].abs()
    means = size.groupby(shap.feature).mean()
    order = means.reset_index().sort_values(["shap", "feature"], ascending=[False, True]).feature.tolist()
    found = sorted(explain.shap_importance(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert [r.feature for r in found] == order
    assert [r.mean_abs_shap for r in found] == pytest.approx(means[order].tolist())
    by_value = {(r.feature, r.value): tuple(r)[2:] for r in explain.shap_by_value(spark, small_dir).collect()}
    grouped = shap.groupby(["feature", "value"])["shap"].agg(["size", "mean", "min", "max"])
    assert {k: pytest.approx(tuple(r)) for k, r in zip(grouped.index, grouped.itertuples(index=False))} == {
        k: v for k, v in by_value.items() if k[1] is not None}
    inside = shap.is_personal_travel == 1
    for r in explain.shap_by_segment(spark, small_dir).collect():
        own = shap.feature == r.feature
        assert (r.mean_abs_in, r.mean_abs_out) == pytest.approx((size[own & inside].mean(), size[own & ~inside].mean()))


def report(scored):
    """accuracy, precision, recall, f1_score, auc and support, from definitions."""
    y, predicted, p = (scored[c].to_numpy(float) for c in ("satisfied", "prediction", "probability"))
    found = []
    for label in (0, 1):
        hits, chosen, actual = ((predicted == label) & (y == label)).sum(), (predicted == label).sum(), (y == label).sum()
        precision, recall = hits / max(chosen, 1), hits / actual
        found.append((actual / len(y), precision, recall, 2 * precision * recall / max(precision + recall, 1e-12)))
    weight, *columns = np.array(found).T
    ranks = pd.Series(p).rank().to_numpy()
    n = int(y.sum())
    auc = (ranks[y == 1].sum() - n * (n + 1) / 2) / (n * (len(y) - n))
    return ((predicted == y).mean(), *(float(weight @ c) for c in columns), auc, len(y))


def values(row):
    return tuple(row[c] for c in training.REPORT_COLUMNS[1:])


def test_equal_rows_are_explained_once(spark, small_dir):
    rows = explain.explained_rows(spark, small_dir, "v3.0").limit(50).localCheckpoint()
    rows = rows.union(rows).union(rows)
    mv, ensemble = presets.model_version("v3.0"), explain.ensemble_of(spark, small_dir, "v3.0")
    shap = explain.counted_attributions(explain.count_inputs(rows, mv.inputs), ensemble, mv.inputs, explain.background_rows(rows)).toPandas()
    assert len(shap) == rows.select(*mv.inputs).distinct().count() * len(mv.inputs)
    assert shap.n_rows.sum() == 150 * len(mv.inputs)
