"""Tests for k-means against known synthetic clusters and a NumPy reference with random restarts."""

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.comparison import connect
from tickerloom.operators.clustering import (
    cluster_by_risk,
    cluster_members,
    paginate_members,
)
from tickerloom.operators.kmeans import KMeans
from tickerloom.plans import clusters
from tickerloom.plans.indices_sql import HOLDINGS_CTE
from tickerloom.plans.inputs_sql import prices
from tickerloom.plans.risk_sql import RISK_RETURN_PROFILE

PROFILES_SCHEMA = "team string, symbol string, ret_std double, ret_mean double"


def best_kmeans_inertia(points, restarts):
    rng = np.random.default_rng(0)
    centroids = np.stack(
        [points[rng.choice(len(points), 4, replace=False)] for _ in range(restarts)]
    )
    for _ in range(30):
        distances = ((points[None, :, None] - centroids[:, None]) ** 2).sum(axis=3)
        assignments = np.eye(4)[distances.argmin(axis=2)]
        centroids = (
            assignments.transpose(0, 2, 1)
            @ points
            / np.maximum(assignments.sum(axis=1), 1)[:, :, None]
        )
    return distances.min(axis=2).sum(axis=1).min()


def assert_good_clustering(clustered_pdf, restarts=300):
    features = clustered_pdf[["ret_std", "ret_mean"]].to_numpy()
    labels = clustered_pdf.cluster_no.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() <= 1.1 * best_kmeans_inertia(points, restarts)


def test_market_clusters_are_near_optimal_and_deterministic(spark, data_dir):
    actual_pdf = (
        clusters.market_clusters(spark, data_dir).toPandas().sort_values("symbol")
    )
    expected_pdf = connect(data_dir).sql(RISK_RETURN_PROFILE).df().sort_values("symbol")
    np.testing.assert_allclose(
        actual_pdf[["ret_mean", "ret_std"]], expected_pdf[["ret_mean", "ret_std"]]
    )
    assert_good_clustering(actual_pdf)
    members_df = clusters.market_cluster_members(spark, data_dir)
    assert (
        dict(collect_sorted_rows(members_df, "cluster_no", "members"))
        == actual_pdf.groupby("cluster_no").symbol.agg(",".join).to_dict()
    )


def test_index_clusters_use_dates_common_to_all_members(spark, data_dir, tmp_path):
    actual_pdf = clusters.index_asset_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    sql = f"""WITH {HOLDINGS_CTE}, {prices("adj_close", "true")}
        SELECT index_code, symbol, trade_date, p FROM members JOIN prices USING (symbol)"""
    member_prices = connect(data_dir).sql(sql).df()
    assert set(actual_pdf.index_code) == set(member_prices.index_code)
    for code, index_prices in member_prices.groupby("index_code"):
        filled_prices = index_prices.pivot(
            index="trade_date", columns="symbol", values="p"
        ).ffill()
        returns = (
            filled_prices.pct_change(fill_method=None)
            .replace([np.inf, -np.inf], 0)
            .dropna()
        )
        index_pdf = actual_pdf[actual_pdf.index_code == code].sort_values("symbol")
        np.testing.assert_allclose(
            index_pdf[["ret_mean", "ret_std"]],
            returns.agg(["mean", "std"]).T,
            atol=1e-15,
        )
        assert_good_clustering(index_pdf)
    expected_members = (
        actual_pdf.sort_values("symbol")
        .groupby(["index_code", "cluster_no"])
        .symbol.agg(",".join)
    )
    for members_df in (
        spark.read.parquet(f"{tmp_path}/members"),
        clusters.index_cluster_members(spark, data_dir),
    ):
        assert collect_sorted_rows(
            members_df, "index_code", "cluster_no", "members"
        ) == [(*key, symbols) for key, symbols in expected_members.items()]


def make_profiles_df(spark, points):
    return make_df(
        spark,
        PROFILES_SCHEMA,
        [("all", f"S{i:05}", *point) for i, point in enumerate(points.tolist())],
    )


def test_large_overlapping_clusters_are_near_optimal_and_independent_of_partitioning(
    spark,
):
    rng = np.random.default_rng(1)
    true_centroids = np.array([[0, 0], [3, 1], [1, 3], [5, 5]])[
        rng.choice(4, 52_000, p=[0.4, 0.3, 0.2, 0.1])
    ]
    profiles_df = make_profiles_df(
        spark, true_centroids + rng.normal(0, 0.8, true_centroids.shape)
    )
    actual_pdf, rerun_pdf = (
        cluster_by_risk(
            profiles_df.repartition(n_partitions), kmeans=KMeans(seedings=1)
        )
        .toPandas()
        .sort_values("symbol")
        for n_partitions in (8, 3)
    )
    assert_good_clustering(actual_pdf, restarts=10)
    assert actual_pdf.cluster_no.tolist() == rerun_pdf.cluster_no.tolist()


def test_finds_small_distant_cluster_without_broadcasting_centroids(spark, as_if_large):
    rng = np.random.default_rng(1)
    true_labels = rng.choice(4, 3000, p=[0.7, 0.2, 0.09, 0.01])
    points = np.array([[0, 0], [3, 5], [7, -2], [30, 9]])[true_labels] + rng.normal(
        0, 0.3, (3000, 2)
    )
    actual_pdf = (
        cluster_by_risk(make_profiles_df(spark, points), kmeans=KMeans(seedings=1))
        .toPandas()
        .sort_values("symbol")
    )
    assert actual_pdf.cluster_no.tolist() == true_labels.tolist()


def test_pruning_stable_points_does_not_change_assignments(spark):
    profiles_df = make_profiles_df(
        spark, np.random.default_rng(2).normal(size=(200, 2)) ** 3
    )
    pruned, unpruned = (
        collect_sorted_rows(
            cluster_by_risk(profiles_df, kmeans=KMeans(border_points=n_points))
        )
        for n_points in (4, 200)
    )
    assert pruned == unpruned


def test_raises_when_kmeans_does_not_converge(spark):
    profiles_df = make_profiles_df(spark, np.random.default_rng(0).random((3000, 2)))
    with pytest.raises(RuntimeError, match="still moving"):
        cluster_by_risk(profiles_df, kmeans=KMeans(border_points=4, max_passes=1))


def test_fewer_than_k_distinct_points_each_form_a_cluster(spark):
    rows = [
        ("two", "B", 1.0, 0.0),
        ("two", "A", 1.0, 0.0),
        ("two", "C", 0.5, 0.0),
        ("one", "A", 1.0, 1.0),
    ]
    assert cluster_by_risk(make_df(spark, PROFILES_SCHEMA, []), ["team"]).isEmpty()
    clustered_df = cluster_by_risk(make_df(spark, PROFILES_SCHEMA, rows), ["team"])
    members_df = cluster_members(clustered_df, by=["team"])
    assert collect_sorted_rows(
        members_df, "team", "cluster_no", "n_members", "members"
    ) == [
        ("one", 0, 1, "A"),
        ("two", 0, 1, "C"),
        ("two", 1, 2, "A,B"),
    ]


def test_member_lists_stay_sorted_across_pages(spark):
    rows = [(symbol, 0, 1.0, float(i)) for i, symbol in enumerate("DBECA")]
    clustered_df = make_df(
        spark, "symbol string, cluster_no int, ret_std double, ret_mean double", rows
    )
    pages_df = paginate_members(clustered_df, page_size=2)
    assert collect_sorted_rows(pages_df, "page_no", "members", "n_members") == [
        (1, "A,B", 5),
        (2, "C,D", 5),
        (3, "E", 5),
    ]
    assert collect_sorted_rows(cluster_members(clustered_df, page_size=2)) == [
        (0, 5, 2.0, 1.0, "A,B,C,D,E")
    ]
