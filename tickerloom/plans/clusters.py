"""Queries that cluster instruments by daily risk and return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.series import INDEX_DAILY
from tickerloom.operators import clustering, indicators, panels, risk
from tickerloom.operators.kmeans import KMeans
from tickerloom.plans import inputs
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.outputs import OutputTable


def market_clusters(
    spark: SparkSession, data_dir: str, *, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Cluster all instruments by risk and return, computed over each instrument's own history."""
    prices = inputs.load_adjusted_closes(spark, data_dir, positive=False)
    profiles = risk.return_profile(
        indicators.with_return(prices, infinite_as_zero=True)
    )
    return clustering.cluster_by_risk(profiles, kmeans=kmeans).drop(
        "n_returns", "n_clusters"
    )


def market_cluster_members(
    spark: SparkSession, data_dir: str, *, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Return the size, centroid and member list of each market cluster."""
    return clustering.cluster_members(market_clusters(spark, data_dir, kmeans=kmeans))


def _index_clusters(spark: SparkSession, data_dir: str, kmeans: KMeans) -> DataFrame:
    prices = inputs.load_adjusted_closes(spark, data_dir, positive=False)
    returns = panels.shared_date_member_returns(
        prices, inputs.load_index_members(spark, data_dir), INDEX_DAILY
    )
    clustered = clustering.cluster_by_risk(
        risk.return_profile(returns, INDEX_DAILY), ["index_code"], kmeans
    )
    return clustered.filter(col("n_clusters") == kmeans.clusters).drop(
        "n_returns", "n_clusters"
    )


def index_asset_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    kmeans: KMeans = KMeans(),
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster each index's constituents over their common trading dates and write the member lists."""
    clustered = _index_clusters(spark, data_dir, kmeans)
    report = OutputTable(
        spark, f"{output_dir or new_scratch_path(spark, 'clusters')}/members"
    )
    report.replace(clustering.paginate_members(clustered, ["index_code"]))
    return clustered


def index_cluster_members(
    spark: SparkSession, data_dir: str, *, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Return the size, centroid and paginated member list of each cluster per index."""
    return clustering.paginate_members(
        _index_clusters(spark, data_dir, kmeans), ["index_code"]
    )
