"""Tests for target labels, features, decision trees and model evaluation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.builders import (
    make_bar,
    column,
    day,
    make_df,
    prices,
    random_walk,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import connect
from tickerloom.jobs.volatility import (
    FIVE_FEATURES,
    ONE_FEATURE,
    MarketModel,
    VolatilityStudy,
)
from tickerloom.operators import evaluation, features, forecasts, trees
from tickerloom.plans import volatility
from tickerloom.plans.volatility_sql import (
    TEMPORAL_SPLIT,
    VOLATILITY_FEATURES,
    VOLATILITY_TARGET,
    VOLUME_WEIGHTED_VOL_CHANGE,
)

KEY = ["symbol", "trade_date"]


def impurity(labels, leaves):
    return sum(
        len(leaf_labels) * leaf_labels.mean() * (1 - leaf_labels.mean())
        for _, leaf_labels in pd.Series(np.asarray(labels)).groupby(np.asarray(leaves))
    )


def brute_force_leaf_probabilities(x_train, y_train, x_eval, depth):
    """Return leaf probabilities from a reference tree that tries every split of every feature."""
    splits = [
        (feature, (low + high) / 2)
        for feature, values in enumerate(map(np.unique, x_train.T))
        for low, high in zip(values, values[1:])
    ]
    if depth == 0 or not splits or y_train.std() == 0:
        return np.full(len(x_eval), y_train.mean())
    feature, threshold = min(
        splits, key=lambda split: impurity(y_train, x_train[:, split[0]] > split[1])
    )
    probs = np.empty(len(x_eval))
    for above in (False, True):
        train_mask = (x_train[:, feature] > threshold) == above
        eval_mask = (x_eval[:, feature] > threshold) == above
        probs[eval_mask] = brute_force_leaf_probabilities(
            x_train[train_mask], y_train[train_mask], x_eval[eval_mask], depth - 1
        )
    return probs


def make_noisy_examples(n_rows=300):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "symbol": "A",
            "place": range(n_rows),
            "a": rng.normal(size=n_rows).round(1),
            "b": rng.normal(size=n_rows),
        }
    )
    pdf["label"] = (pdf.a + 0.7 * pdf.b + rng.normal(0, 0.5, n_rows) > 0).astype(
        "int32"
    )
    return pdf.assign(split_name=np.where(pdf.place < n_rows * 2 // 3, "train", "test"))


def assert_leaf_probabilities_match_training(scored, group_cols):
    train = scored[(scored.split_name == "train") & scored.prob_rise.notna()]
    positive_rates = (
        train.groupby([*group_cols, "prob_rise"]).label.mean().reset_index()
    )
    np.testing.assert_allclose(positive_rates.label, positive_rates.prob_rise)
    assert (
        positive_rates.groupby(group_cols).size().max()
        if group_cols
        else len(positive_rates)
    ) <= 32
    assert (train.prediction == (train.prob_rise > 0.5)).all()


def test_target_dates_extend_past_last_bar_on_weekdays(spark):
    df = features.with_target(
        features.with_rolling_std(
            prices(spark, A=[1.0, 2.0, 3.0, 4.0, 5.0], B=[1.0]), rows=2
        ),
        horizon=2,
    )
    assert column(df, "target_date") == [day(2), day(3), day(4), day(7), day(8), day(1)]
    assert column(df, "label") == [None, None, 0, None, None, None]


def test_features_have_no_lookahead_and_handle_constant_input(spark):
    walk = random_walk(1, 110)
    volume = (
        when(col("symbol") == "FLAT", 5)
        .otherwise(F.abs(F.hash("trade_date")) % 1000)
        .cast("bigint")
    )
    df = features.with_rolling_std(
        prices(spark, LONG=walk, CUT=walk[:80], FLAT=[2.0] * 80).withColumn(
            "volume", volume
        )
    )
    feature_cols = [*features.FIVE_FEATURES, "feature"]
    actual = (
        features.with_five_features(features.with_volume_weighted_change(df))
        .toPandas()
        .set_index(KEY)
        .sort_index()[feature_cols]
    )
    pd.testing.assert_frame_equal(actual.loc["LONG"].head(80), actual.loc["CUT"])
    assert actual.loc["CUT"].iloc[-1].notna().all()
    np.testing.assert_array_equal(
        actual.loc["FLAT"].iloc[-1], [0, 0, 0, np.nan, 0, np.nan]
    )


def test_feature_trend_line_matches_numpy_polyfit(spark, tmp_path):
    close = pd.Series(random_walk(1, 120))
    volume = pd.Series(np.random.default_rng(2).integers(1, 1000, 120))
    raw_bars = [
        make_bar("A", offset, close[offset], volume=int(volume[offset]))
        for offset in range(120)
    ]
    rolling_std = close.pct_change().rolling(21).std()
    min_volume = volume.rolling(8).min()
    weight = 1 / (
        1 - rolling_std * (volume - min_volume) / (volume.rolling(8).max() - min_volume)
    )
    pairs = pd.DataFrame(
        {"x": rolling_std.diff() * weight.rolling(5).max(), "y": rolling_std.shift(-21)}
    ).dropna()
    trend_df = volatility.feature_trend_line(
        spark, write_tables(tmp_path, bars=raw_bars)
    )
    expected = (len(pairs), *np.polyfit(pairs.x, pairs.y, 1), pairs.x.corr(pairs.y))
    assert collect_sorted_rows(
        trend_df, "n_pairs", "slope", "intercept", "correlation"
    ) == [pytest.approx(expected)]


def test_symbol_trees_match_brute_force_in_backtest_and_scoring(spark):
    examples = make_noisy_examples()
    train = examples[examples.split_name == "train"]
    expected = brute_force_leaf_probabilities(
        train[["a", "b"]].to_numpy(),
        train.label.to_numpy(),
        examples[["a", "b"]].to_numpy(),
        3,
    )
    df = spark.createDataFrame(examples)
    edge_cases = [
        ("A", 900, None, 1.0, 1, "train"),
        ("NO TRAINING", 901, 1.0, 1.0, 1, "test"),
        ("ONE ROW", 902, 1.0, 1.0, 1, "train"),
    ]
    df = df.union(make_df(spark, df.schema.toDDL(), edge_cases))

    fitted_trees = trees.fit_symbol_trees(
        df.where("split_name = 'train'"), ["a", "b"], max_depth=3
    )
    for scored_df in (
        trees.backtest_symbol_trees(df, ["a", "b"], max_depth=3),
        trees.score_symbol_trees(df, fitted_trees, ["a", "b"]),
    ):
        assert column(scored_df, "prob_rise", ["place"]) == pytest.approx(
            [*expected, None, None, 1.0]
        )


def test_pooled_tree_finds_exact_best_split_with_coarse_bins(spark, as_if_large):
    examples = make_noisy_examples()
    df = spark.createDataFrame(examples)
    scored_df = trees.fit_pooled_tree(df, ["a", "b"], max_depth=1, max_bins=2).score(df)
    values = examples[["a", "b"]].to_numpy()
    assert column(scored_df, "prob_rise", ["place"]) == pytest.approx(
        brute_force_leaf_probabilities(values, examples.label.to_numpy(), values, 1)
    )
    assert set(
        column(
            trees.fit_pooled_tree(df.limit(0), ["a"]).score(df), "prediction", ["place"]
        )
    ) == {None}


@pytest.mark.parametrize(
    ("query", "by"),
    [
        (volatility.volatility_tree_five_features, ["symbol"]),
        (volatility.volatility_tree_pooled, []),
    ],
)
def test_five_feature_backtests(spark, data_dir, tmp_path, query, by):
    scored = (
        query(spark, data_dir, output_dir=str(tmp_path)).toPandas().sort_values(KEY)
    )
    sql = f"FROM ({TEMPORAL_SPLIT}) JOIN ({VOLATILITY_FEATURES}) USING (symbol, trade_date) ORDER BY symbol, trade_date"
    expected = connect(data_dir).sql(sql).df()
    has_features = expected[["f3", "f4", "f5"]].notna().all(axis=1)
    has_tree = (
        (has_features & (expected.split_name == "train"))
        .groupby(expected.symbol)
        .transform("any")
        if by
        else True
    )
    assert (
        scored[["split_name", "label"]].values.tolist()
        == expected[["split_name", "label"]].values.tolist()
    )
    assert scored.prob_rise.notna().tolist() == (has_features & has_tree).tolist()
    assert_leaf_probabilities_match_training(scored, by)

    evaluated = scored.dropna().assign(hit=lambda pdf: pdf.label == pdf.prediction)
    holdout = evaluated[evaluated.split_name == "test"]
    assert holdout.hit.mean() > holdout.label.value_counts(normalize=True).max()
    quality_df = VolatilityStudy(spark, str(tmp_path), FIVE_FEATURES).quality.read()
    assert column(quality_df, "accuracy", [*by, "split_name"]) == pytest.approx(
        evaluated.groupby([*by, "split_name"]).hit.mean().tolist()
    )


def test_one_feature_backtest_splits_non_null_rows_in_half(spark, data_dir):
    scored = volatility.volatility_tree_one_feature(spark, data_dir).toPandas()
    sql = f"""SELECT symbol, count(*) FROM ({VOLATILITY_TARGET}) JOIN ({VOLUME_WEIGHTED_VOL_CHANGE}) USING (symbol,
        trade_date)
        WHERE label + feature IS NOT NULL GROUP BY 1"""
    expected_splits = {
        symbol: ["train"] * (n // 2) + ["test"] * (n - n // 2)
        for symbol, n in connect(data_dir).sql(sql).fetchall()
    }
    assert (
        scored.sort_values(KEY).groupby("symbol").split_name.agg(list).to_dict()
        == expected_splits
    )
    assert_leaf_probabilities_match_training(scored, ["symbol"])


def test_walk_forward_trains_on_prior_years_excluding_gap(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(120, 1))
    labels = (values[:, 0] + rng.normal(size=120) > 0).astype(int)
    rows = [
        ("A", day(i - 80), None if i == 78 else values[i, 0], int(labels[i]))
        for i in range(120)
    ]
    df = make_df(
        spark, "symbol string, trade_date date, feature double, label int", rows
    )
    scored_df = trees.walk_forward_trees(df, ["feature"], gap=5, max_depth=2)
    assert column(scored_df, "n_train") == [0] * 79 + [75] * 40
    expected = brute_force_leaf_probabilities(values[:75], labels[:75], values[80:], 2)
    assert column(scored_df, "prob_rise") == pytest.approx([*[None] * 79, *expected])


def test_walk_forward_backtest_counts_training_rows_and_reports_per_year(
    spark, data_dir, tmp_path
):
    actual = (
        volatility.volatility_walk_forward(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .sort_values(KEY)
    )
    sql = f"""SELECT symbol, trade_date, feature, label
        FROM ({VOLUME_WEIGHTED_VOL_CHANGE}) JOIN ({VOLATILITY_TARGET}) USING (symbol, trade_date) ORDER BY 1, 2"""
    expected, n_reported = [], 0
    for _, bars in connect(data_dir).sql(sql).df().groupby("symbol"):
        for year, n_rows in (
            bars.groupby(bars.trade_date.dt.year).feature.count().items()
        ):
            n_train = len(bars[bars.trade_date.dt.year < year][:-21].dropna())
            expected += [n_train] * n_rows
            n_reported += bool(n_train and n_rows)
    assert actual.n_train.tolist() == expected and actual.prob_rise.isna().equals(
        actual.n_train == 0
    )
    assert spark.read.parquet(f"{tmp_path}/reports/quality").count() == n_reported > 0


def test_model_quality_reports_confusion_matrix_per_split(spark, data_dir, tmp_path):
    quality_df = volatility.volatility_model_quality(
        spark, data_dir, output_dir=str(tmp_path)
    )
    scored = (
        spark.read.parquet(f"{tmp_path}/predictions")
        .toPandas()
        .dropna(subset="prediction")
    )
    outcomes_by_split = (
        (2 * scored.label + scored.prediction)
        .astype(int)
        .groupby([scored.symbol, scored.split_name])
    )
    expected = [
        (*group_key, *np.bincount(outcomes, minlength=4))
        for group_key, outcomes in outcomes_by_split
    ]
    assert (
        collect_sorted_rows(quality_df, "symbol", "split_name", "tn", "fp", "fn", "tp")
        == expected
    )


def test_deployment_windows_do_not_overlap_training_period(spark, data_dir, tmp_path):
    scored = (
        volatility.volatility_out_of_time(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .sort_values(KEY)
    )
    connection = connect(data_dir)
    connection.sql(
        "CREATE TABLE later AS FROM bars WHERE trade_date >= '2023-12-31'; CREATE OR REPLACE VIEW bars AS FROM later"
    )
    sql = f"FROM ({VOLATILITY_TARGET}) JOIN ({VOLUME_WEIGHTED_VOL_CHANGE}) USING (symbol, trade_date) ORDER BY 1, 2"
    np.testing.assert_allclose(
        scored[["feature", "label"]],
        connection.sql(sql).df()[["feature", "label"]].astype(float),
        atol=1e-14,
    )
    assert scored[scored.feature.isna()].prediction.isna().all()
    latest = VolatilityStudy(spark, str(tmp_path), ONE_FEATURE).latest.read().toPandas()
    assert latest.groupby("symbol").size().max() == 30 and set(latest.status) == {
        "pending",
        "hit",
        "miss",
    }


def test_saved_model_scores_training_rows_and_all_deployment_bars(
    spark, data_dir, tmp_path
):
    def query_filtered_bars(condition, sql):
        connection = connect(data_dir)
        connection.sql(
            f"CREATE TABLE part AS FROM bars WHERE {condition}; CREATE OR REPLACE VIEW bars AS FROM part"
        )
        features_sql = f"FROM ({sql}) JOIN ({VOLATILITY_FEATURES}) USING (symbol, trade_date) ORDER BY 1, 2"
        return connection.sql(features_sql).df()

    scored = volatility.volatility_saved_model_scores(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    train, deploy = (
        scored[scored.split_name == name].sort_values(KEY)
        for name in ("train", "deploy")
    )
    expected_train = (
        query_filtered_bars("trade_date < '2023-12-31'", TEMPORAL_SPLIT)
        .query("split_name == 'train'")
        .dropna()
    )
    expected_deploy = query_filtered_bars(
        "trade_date >= '2023-12-31'", VOLATILITY_TARGET
    )
    assert (
        train[["symbol", "label"]].values.tolist()
        == expected_train[["symbol", "label"]].values.tolist()
    )
    np.testing.assert_array_equal(deploy.label, expected_deploy.label.astype(float))
    assert (
        deploy.prob_rise.notna().tolist()
        == expected_deploy[["f3", "f4", "f5"]].notna().all(axis=1).tolist()
    )
    assert_leaf_probabilities_match_training(scored, [])
    assert set(deploy.prob_rise.dropna()) <= set(train.prob_rise)

    study = VolatilityStudy(spark, str(tmp_path), FIVE_FEATURES)
    evaluated = deploy.dropna()
    accuracy = study.quality.read().where("split_name = 'deploy'").first().accuracy
    assert accuracy == pytest.approx((evaluated.label == evaluated.prediction).mean())
    saved_model = MarketModel.load(study.market_model)
    assert (saved_model.tree.features, saved_model.cutoff) == (
        FIVE_FEATURES.names,
        date(2023, 12, 31),
    )


def test_model_without_training_rows_predicts_null_and_rejects_feature_mismatch(
    spark, tmp_path
):
    deploy_df = prices(spark, A=random_walk(1, 90)).withColumn("volume", lit(100))
    study = VolatilityStudy(spark, str(tmp_path), FIVE_FEATURES)
    with pytest.raises(FileNotFoundError):
        study.apply_market_model(deploy_df)
    study.train_market_model(deploy_df, cutoff=day(0))
    assert column(study.apply_market_model(deploy_df), "prediction") == [None] * 90
    with pytest.raises(ValueError, match="features"):
        VolatilityStudy(spark, str(tmp_path), ONE_FEATURE).apply_market_model(deploy_df)


def test_outlook_maps_latest_predictions_to_business_days(spark, data_dir):
    outlook = (
        volatility.volatility_five_feature_deploy(spark, data_dir)
        .toPandas()
        .sort_values(KEY)
    )
    holidays = [
        row[0]
        for row in connect(data_dir)
        .sql("SELECT holiday_date FROM market_holidays")
        .fetchall()
    ]
    assert (
        outlook.day_no.max() == 21
        and outlook.prediction.notna().all()
        and outlook.trade_date.min() >= date(2023, 1, 16)
    )
    assert (outlook.day_no == outlook.groupby("symbol").cumcount() + 1).all()
    assert (
        outlook.business_date.tolist()
        == np.busday_offset(
            "2024-06-17", outlook.day_no - 1, "forward", holidays=holidays
        ).tolist()
    )


def test_auc_counts_every_pair_with_ties_as_half(spark):
    rng = np.random.default_rng(0)
    scores = np.concatenate([rng.random(60).round(1), 0.5 + rng.random(60) * 1e-7])
    labels = rng.integers(0, 2, 120)
    rows = [
        ("both", int(label), float(score)) for label, score in zip(labels, scores)
    ] + [
        ("one", 1, 0.3),
        ("one", None, 0.1),
    ]
    auc_df = evaluation.roc_auc(
        make_df(spark, "team string, label int, prob_rise double", rows), ["team"]
    )
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    assert collect_sorted_rows(auc_df, "team", "auc") == [
        ("both", pytest.approx((pair_signs.mean() + 1) / 2)),
        ("one", None),
    ]


def test_never_predicted_class_scores_zero(spark):
    scored_df = make_df(
        spark,
        "team string, label int, prediction int",
        [("t", 0, 1), ("t", 1, 1), ("t", None, 0)],
    )
    counts_df = evaluation.confusion_matrix(scored_df, ["team"])
    assert collect_sorted_rows(
        evaluation.classification_report(counts_df, ["team"], None),
        "report_row",
        "precision_score",
    )[0] == ("0", None)
    report_df = evaluation.classification_report(counts_df, ["team"])
    assert collect_sorted_rows(
        report_df, "report_row", "precision_score", "recall_score", "support"
    ) == [
        ("0", 0.0, 0.0, 1),
        ("1", 0.5, 1.0, 1),
        ("macro", 0.25, 0.5, 2),
        ("weighted", 0.25, 0.5, 2),
    ]


def test_invalid_latest_forecast_does_not_fall_back_to_previous(spark):
    forecast_log = [
        (1, "desk", "A", day(0), "test", 0.9),
        (2, "desk", "A", day(0), "test", np.nan),
        (3, "desk", "A", day(1), "test", 0.5),
    ]
    assert collect_sorted_rows(
        forecasts.get_latest_forecasts(make_df(spark, "forecast_log", forecast_log)),
        "forecast_id",
        "prediction",
    ) == [(3, 0)]
