"""Cluster instruments by risk and return, and list each cluster's members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    ceil,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    to_json,
)

from tickerloom.operators.distributions import standardize
from tickerloom.operators.joins import with_totals
from tickerloom.operators.kmeans import KMeans
from tickerloom.operators.ranking import running_sums
from tickerloom.runtime import materialize

PAGE_SIZE = 1000


def cluster_by_risk(
    profiles: DataFrame, by: Sequence[str] = (), kmeans: KMeans = KMeans()
) -> DataFrame:
    """Cluster symbols on the z-scores of ``ret_std`` and ``ret_mean``, within each group.

    Adds ``cluster_no``, numbered from 0 in ascending order of mean risk, and the group's ``n_clusters``,
    which is lower than requested only if the group has too few distinct points.
    """
    z_scores = standardize(
        materialize(profiles), {"_x": "ret_std", "_y": "ret_mean"}, by
    )
    points = materialize(
        z_scores.withColumn("_group", to_json(struct(*by)) if by else lit(""))
    )
    return materialize(
        kmeans.assign(points).select(*profiles.columns, "cluster_no", "n_clusters")
    )


def paginate_members(
    clustered: DataFrame, by: Sequence[str] = (), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each cluster's sorted, comma-separated ``members``, adding the cluster size and centroid."""
    cluster_key = [*by, "cluster_no"]
    pages = with_totals(
        _build_pages(clustered, cluster_key, page_size),
        cluster_key,
        ["page_no"],
        **_size_and_centroid(),
    )
    return pages.select(*cluster_key, *_size_and_centroid(), "page_no", "members")


def cluster_members(
    clustered: DataFrame, by: Sequence[str] = (), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like ``paginate_members``, but concatenate each cluster's pages into one row.

    The sort is distributed, but the member list is a single string. Use ``paginate_members`` for
    clusters with many millions of members.
    """
    cluster_key = [*by, "cluster_no"]
    sorted_pages = sort_array(collect_list(struct("page_no", "members")))["members"]
    aggregates = {**_size_and_centroid(), "members": array_join(sorted_pages, ",")}
    pages = _build_pages(clustered, cluster_key, page_size)
    return pages.groupBy(*cluster_key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def _build_pages(
    clustered: DataFrame, cluster_key: Sequence[str], page_size: int
) -> DataFrame:
    return (
        running_sums(clustered, cluster_key, [asc("symbol")], _place=lit(1))
        .groupBy(*cluster_key, ceil(col("_place") / page_size).alias("page_no"))
        .agg(
            count("*").alias("_count"),
            F.sum("ret_mean").alias("_mean_sum"),
            F.sum("ret_std").alias("_std_sum"),
            array_join(sort_array(collect_list("symbol")), ",").alias("members"),
        )
    )


def _size_and_centroid() -> dict[str, Column]:
    size = F.sum("_count")
    return {
        "n_members": size,
        "centre_mean": F.sum("_mean_sum") / size,
        "centre_std": F.sum("_std_sum") / size,
    }
