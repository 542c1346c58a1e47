"""Gini decision trees for a 0/1 ``label``: one per instrument, or one for the whole market."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, lit, when
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickerloom.functions.logic import all_not_null
from tickerloom.operators.columns import stack
from tickerloom.operators.forecasts import with_prediction
from tickerloom.operators.ranking import running_sums

MAX_DEPTH = 5
SEED = 42

_LEAF = -1
_TREE_SCHEMA = "symbol string, node_feature array<int>, node_threshold array<double>, node_share array<double>"


def fit_symbol_trees(
    train: DataFrame,
    features: Sequence[str],
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """One exact tree per symbol, from its complete rows, as a table that can be stored and joined.

    A symbol's rows are bounded by the calendar, so each tree grows in one task and the work
    spreads by symbol. Node ``i`` has its children at ``2i + 1`` (values up to the threshold) and
    ``2i + 2``. The seed decides between features that split equally well.
    """
    names = list(features)
    tie_order = np.random.default_rng(seed).permutation(len(names))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = _grow_tree(
            rows[names].to_numpy(float),
            rows["label"].to_numpy(float),
            max_depth,
            tie_order,
        )
        return pd.DataFrame([(rows["symbol"].iat[0], *nodes)])

    return (
        train.select("symbol", "label", *names)
        .dropna()
        .groupBy("symbol")
        .applyInPandas(fit, _TREE_SCHEMA)
    )


def backtest_symbol_trees(
    rows: DataFrame,
    features: Sequence[str],
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit each symbol's tree on its rows with ``split_name`` train, and score all its rows.

    The result is that of ``fit_symbol_trees`` and ``score_symbol_trees``, but the rows are read
    once and keep their partitioning by symbol.
    """
    names = list(features)
    tie_order = np.random.default_rng(seed).permutation(len(names))

    def fit_and_score(series: pa.Table) -> pa.Table:
        values, labels, complete = _as_arrays(series, names)
        trains = (
            complete & ~np.isnan(labels) & (series["split_name"].to_numpy() == "train")
        )
        shares = np.full(len(series), np.nan)
        if trains.any():
            tree = _grow_tree(values[trains], labels[trains], max_depth, tie_order)
            shares[complete] = _predict_tree(values[complete], *tree)
        return series.append_column(
            "prob_rise", pa.array(shares, mask=np.isnan(shares))
        )

    schema = StructType([*rows.schema, StructField("prob_rise", DoubleType())])
    return with_prediction(rows.groupBy("symbol").applyInArrow(fit_and_score, schema))


def walk_forward_trees(
    rows: DataFrame,
    features: Sequence[str],
    gap: int,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Score each symbol's bars of every year with a tree grown on its earlier bars, less the last ``gap``.

    Adds ``n_train``, the complete and labelled rows among those, and ``prob_rise`` and
    ``prediction``, which are null without any. Rows that lack a feature count for the gap but are
    not returned.
    """
    names = list(features)
    tie_order = np.random.default_rng(seed).permutation(len(names))

    def score_years(series: pa.Table) -> pa.Table:
        series = series.sort_by("trade_date")
        values, labels, complete = _as_arrays(series, names)
        years = pc.year(series["trade_date"]).to_numpy()
        n_train = np.zeros(len(series), np.int64)
        shares = np.full(len(series), np.nan)
        for year, n_earlier in zip(*np.unique(years, return_index=True)):
            trains = (
                complete
                & ~np.isnan(labels)
                & (np.arange(len(series)) < n_earlier - gap)
            )
            scored = complete & (years == year)
            if trains.any():
                tree = _grow_tree(values[trains], labels[trains], max_depth, tie_order)
                n_train[scored], shares[scored] = trains.sum(), _predict_tree(
                    values[scored], *tree
                )
        counted = series.append_column("n_train", pa.array(n_train))
        return counted.append_column(
            "prob_rise", pa.array(shares, mask=np.isnan(shares))
        ).filter(complete)

    schema = StructType(
        [
            *rows.schema,
            StructField("n_train", LongType()),
            StructField("prob_rise", DoubleType()),
        ]
    )
    return with_prediction(rows.groupBy("symbol").applyInArrow(score_years, schema))


def _as_arrays(
    series: pa.Table, names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features and labels with NaN for null, and which rows have every feature."""
    values = np.column_stack([series[name].to_numpy() for name in names]).astype(float)
    return (
        values,
        series["label"].to_numpy().astype(float),
        ~np.isnan(values).any(axis=1),
    )


def _predict_tree(
    values: np.ndarray, feature: np.ndarray, threshold: np.ndarray, share: np.ndarray
) -> np.ndarray:
    nodes = np.zeros(len(values), int)
    while (inner := feature[nodes] != _LEAF).any():
        at = nodes[inner]
        nodes[inner] = 2 * at + 1 + (values[inner, feature[at]] > threshold[at])
    return share[nodes]


def _grow_tree(
    values: np.ndarray, labels: np.ndarray, max_depth: int, tie_order: np.ndarray
) -> tuple[np.ndarray, ...]:
    n_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full(n_nodes, _LEAF, np.int32)
    threshold = np.zeros(n_nodes)
    share = np.zeros(n_nodes)
    open_nodes = [(0, values.T[tie_order], labels)]
    while open_nodes:
        node, columns, outcomes = open_nodes.pop()
        share[node] = outcomes.sum() / len(outcomes)
        if (
            2 * node + 1 < n_nodes
            and 0 < share[node] < 1
            and (cut := _find_best_split(columns, outcomes))
        ):
            column, threshold[node] = cut
            feature[node], above = tie_order[column], columns[column] > threshold[node]
            open_nodes.append((2 * node + 1, columns[:, ~above], outcomes[~above]))
            open_nodes.append((2 * node + 2, columns[:, above], outcomes[above]))
    return feature, threshold, share


def _find_best_split(
    columns: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """The column and threshold of the purest cut between two different values, if there are any."""
    order = columns.argsort(axis=1)
    values = np.take_along_axis(columns, order, axis=1)
    ones = labels[order].cumsum(axis=1)
    impurity = _split_impurity(
        np.arange(1, len(labels)), ones[:, :-1], len(labels), ones[0, -1]
    )
    impurity[values[:, :-1] == values[:, 1:]] = np.inf
    column, place = divmod(int(impurity.argmin()), len(labels) - 1)
    low, high = values[column, place : place + 2]
    if low == high:
        return None
    midpoint = low / 2 + high / 2
    return column, midpoint if midpoint < high else low


def _split_impurity(n_left, ones_left, n, ones):
    """Row-weighted Gini impurity of a split, up to a constant factor; for arrays and for columns."""
    n_right, ones_right = n - n_left, ones - ones_left
    return ones_left * (1 - ones_left / n_left) + ones_right * (
        1 - ones_right / n_right
    )


def score_symbol_trees(
    frame: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Add ``prob_rise`` and ``prediction`` from each symbol's tree; null without tree or feature.

    Rows descend the tree in generated JVM code, one step per level.
    """
    node = col("_node")
    feature = col("node_feature")[node]
    value = array(*[col(name).cast("double") for name in features])[feature]
    child = 2 * node + when(value > col("node_threshold")[node], 2).otherwise(1)
    scored = frame.join(trees, "symbol", "left").withColumn(
        "_node", when(all_not_null(features), 0)
    )
    for _ in range(max_depth):
        scored = scored.withColumn(
            "_node", when(feature != _LEAF, child).otherwise(node)
        )
    return with_prediction(
        scored.select(*frame.columns, col("node_share")[node].alias("prob_rise"))
    )


@dataclass(frozen=True)
class Split:
    """Rows whose feature is above the threshold go one way, and the rest the other."""

    feature: str
    threshold: float


def best_single_split(train: DataFrame, features: Sequence[str]) -> Split | None:
    """The purest split of all complete rows, out of every possible one; None if no feature varies."""
    train = train.select("label", *features).dropna()
    n, ones = train.agg(count("*"), F.sum("label")).first()
    per_value = (
        stack(train, ["label"], {name: name for name in features}, "feature")
        .groupBy("feature", "value")
        .agg(count("*").alias("n"), F.sum("label").alias("ones"))
    )
    cuts = running_sums(
        per_value, ["feature"], [asc("value")], n_left=col("n"), ones_left=col("ones")
    )
    impurity = _split_impurity(col("n_left"), col("ones_left"), lit(n), lit(ones))
    best = cuts.where(col("n_left") < n).orderBy(impurity, "feature", "value").first()
    return None if best is None else Split(best["feature"], best["value"])


@dataclass(frozen=True)
class PooledTree:
    """One tree for all symbols. ``model`` is None if there was nothing to train on."""

    features: tuple[str, ...]
    exact_split: Split | None
    model: DecisionTreeRegressionModel | None

    def score(self, frame: DataFrame) -> DataFrame:
        """Add ``prob_rise`` and ``prediction``; null where a feature is missing."""
        if self.model is None:
            return with_prediction(
                frame.withColumn("prob_rise", lit(None).cast("double"))
            )
        scored = self.model.transform(
            _assemble_features(frame, self.features, self.exact_split)
        )
        share = when(all_not_null(self.features), col("_share"))
        return with_prediction(scored.select(*frame.columns, share.alias("prob_rise")))


def fit_pooled_tree(
    train: DataFrame,
    features: Sequence[str],
    max_depth: int = MAX_DEPTH,
    max_bins: int = 256,
    seed: int = SEED,
) -> PooledTree:
    """Grow one tree from the complete rows of all symbols with MLlib. ``train`` is read several times.

    The variance of a 0/1 label is half its Gini impurity, so a regression tree makes the same
    splits and predicts the share of 1s. Unlike MLlib's classifier it does not merge leaves that
    predict the same class. MLlib tries only ``max_bins`` thresholds per feature, so the exact best
    split is offered as one more input, and the tree is never less pure than that split.
    """
    rows = train.select("label", *features).dropna()
    if rows.isEmpty():
        return PooledTree(tuple(features), None, None)
    split = best_single_split(rows, features)
    learner = DecisionTreeRegressor(
        featuresCol="_inputs",
        predictionCol="_share",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return PooledTree(
        tuple(features), split, learner.fit(_assemble_features(rows, features, split))
    )


def _assemble_features(
    frame: DataFrame, features: Sequence[str], split: Split | None
) -> DataFrame:
    side: Column = (
        lit(0) if split is None else (col(split.feature) > split.threshold).cast("int")
    )
    assembler = VectorAssembler(
        inputCols=[*features, "_side"], outputCol="_inputs", handleInvalid="keep"
    )
    return assembler.transform(frame.withColumn("_side", side))
