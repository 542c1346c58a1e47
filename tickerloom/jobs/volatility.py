"""Models that predict whether an instrument's volatility will be higher in 21 bars."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from tickerloom.operators import evaluation, features, forecasts, trees
from tickerloom.operators.bars import filter_by_period
from tickerloom.runtime import materialize
from tickerloom.sources.folders import Folder
from tickerloom.sources.outputs import OutputTable

STATUS_ROWS = 30


@dataclass(frozen=True)
class FeatureSet:
    """A model's input features. If ``required``, rows missing a feature are dropped before the train/test split."""

    names: tuple[str, ...]
    add: Callable[[DataFrame], DataFrame]
    required: bool = False

    def rows(self, prices: DataFrame) -> DataFrame:
        """Compute the features and target for each bar."""
        dataset = features.with_target(self.add(features.with_rolling_std(prices)))
        return dataset.select(
            "symbol", "trade_date", "sd", *self.names, "label", "target_date"
        )

    def split_rows(self, prices: DataFrame, gap: int = 0) -> DataFrame:
        """Split each symbol's labelled bars into train and test halves, dropping ``gap`` bars between them."""
        labelled = self.rows(prices).dropna(
            subset=["label", *self.names] if self.required else ["label"]
        )
        splits = features.temporal_split(labelled, gap=gap)
        return splits.select("symbol", "trade_date", "split_name", *self.names, "label")


ONE_FEATURE = FeatureSet(
    ("feature",), features.with_volume_weighted_change, required=True
)
FIVE_FEATURES = FeatureSet(features.FIVE_FEATURES, features.with_five_features)


def _filter_train_split(dataset: DataFrame) -> DataFrame:
    return dataset.filter(col("split_name") == "train")


@dataclass(frozen=True)
class MarketModel:
    """A decision tree pooled across all symbols and trained only on bars before ``cutoff``."""

    tree: trees.PooledTree
    cutoff: date

    def save(self, output: OutputTable) -> None:
        """Save the MLlib model and its metadata together, replacing any existing model."""
        split = self.tree.exact_split
        metadata = {
            "features": self.tree.features,
            "cutoff": str(self.cutoff),
            "split": split and asdict(split),
        }
        with output.replacement() as folder:
            folder.publish_text("model.json", json.dumps(metadata, indent=2))
            if self.tree.model is not None:
                self.tree.model.save(folder.child("tree").path)

    @classmethod
    def load(cls, output: OutputTable) -> MarketModel:
        """Load a model saved by any Spark session."""
        if not output.exists():
            raise FileNotFoundError(f"No model has been saved in {output.path}")
        folder = Folder(output.spark, output.path)
        metadata = json.loads(folder.read_text("model.json"))
        split = metadata["split"] and trees.Split(**metadata["split"])
        model = (
            DecisionTreeRegressionModel.load(folder.child("tree").path)
            if folder.has("tree")
            else None
        )
        tree = trees.PooledTree(tuple(metadata["features"]), split, model)
        return cls(tree, date.fromisoformat(metadata["cutoff"]))


class VolatilityStudy:
    """Trains and evaluates a model, storing predictions, reports and deployed trees under one root folder.

    The last ``gap`` bars before a test period are excluded from training because their labels would leak test data.
    """

    def __init__(
        self, spark: SparkSession, root: str, feature_set: FeatureSet, gap: int = 0
    ):
        self.inputs, self.gap = feature_set, gap
        self.trees = OutputTable(spark, f"{root}/trees")
        self.market_model = OutputTable(spark, f"{root}/market_model")
        self.predictions = OutputTable(spark, f"{root}/predictions")
        self.quality = OutputTable(spark, f"{root}/reports/quality")
        self.latest = OutputTable(spark, f"{root}/reports/latest_predictions")

    def backtest(self, prices: DataFrame) -> DataFrame:
        """Fit one tree per symbol on its training split, then score and evaluate both splits."""
        scored = trees.backtest_symbol_trees(
            self.inputs.split_rows(prices, self.gap), self.inputs.names
        )
        return self._publish(scored, ["symbol", "split_name"])

    def backtest_pooled(self, prices: DataFrame) -> DataFrame:
        """Fit a pooled tree on the training split of all symbols, then score and evaluate both splits."""
        dataset = materialize(self.inputs.split_rows(prices, self.gap))
        tree = trees.fit_pooled_tree(_filter_train_split(dataset), self.inputs.names)
        return self._publish(tree.score(dataset), ["split_name"])

    def walk_forward(self, prices: DataFrame) -> DataFrame:
        """Retrain each symbol's tree for every year, then score and evaluate that year."""
        dataset = self.inputs.rows(prices).drop("sd", "target_date")
        scored = trees.walk_forward_trees(dataset, self.inputs.names, self.gap)
        return self._publish(
            scored.withColumn("trade_year", year("trade_date")),
            ["symbol", "trade_year"],
        )

    def deploy(self, prices: DataFrame, cutoff: date) -> DataFrame:
        """Train as in a backtest of the bars before ``cutoff``, then score all bars from ``cutoff`` onward.

        No window spans both periods, so post-cutoff data cannot leak into training. The most recent
        bars are scored even though their labels are not yet known.
        """
        history = self.inputs.split_rows(filter_by_period(prices, end=cutoff), self.gap)
        self.trees.replace(
            trees.fit_symbol_trees(_filter_train_split(history), self.inputs.names)
        )
        return self.score(filter_by_period(prices, start=cutoff))

    def score(self, prices: DataFrame) -> DataFrame:
        """Score new bars with the stored trees and write a report of each symbol's latest predictions."""
        dataset = self.inputs.rows(prices).withColumn("split_name", lit("deploy"))
        scored = trees.score_symbol_trees(dataset, self.trees.read(), self.inputs.names)
        scored = self._publish(scored, ["symbol", "split_name"])
        self.latest.replace(
            forecasts.with_status(forecasts.latest_predictions(scored, STATUS_ROWS))
        )
        return scored

    def train_market_model(self, prices: DataFrame, cutoff: date) -> DataFrame:
        """Fit and save a pooled tree on the training split of the bars before ``cutoff``, and return that split."""
        history = self.inputs.split_rows(filter_by_period(prices, end=cutoff), self.gap)
        train_data = materialize(
            _filter_train_split(history).dropna(subset=list(self.inputs.names))
        )
        MarketModel(trees.fit_pooled_tree(train_data, self.inputs.names), cutoff).save(
            self.market_model
        )
        return train_data

    def apply_market_model(
        self, prices: DataFrame, beside: DataFrame | None = None
    ) -> DataFrame:
        """Load the saved tree, then score and evaluate bars from its cutoff onward, including unseen symbols.

        Does not retrain or read earlier bars. Pass the training rows as ``beside`` to score them as well.
        """
        model = MarketModel.load(self.market_model)
        if model.tree.features != self.inputs.names:
            raise ValueError(
                f"The saved model takes the features {model.tree.features}, not {self.inputs.names}"
            )
        holdout = self.inputs.rows(filter_by_period(prices, start=model.cutoff))
        df = holdout.select(
            "symbol",
            "trade_date",
            lit("deploy").alias("split_name"),
            *self.inputs.names,
            "label",
        )
        return self._publish(
            model.tree.score(df if beside is None else df.unionByName(beside)),
            ["split_name"],
        )

    def _publish(self, scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        self.predictions.replace(scored)
        scored = self.predictions.read()
        self.quality.replace(evaluation.model_report(scored, group_cols))
        return scored
