"""Distributed 2D k-means that fits many groups of any size at once.

MLlib fits one model per call, so multiple restarts for each of many indices would take thousands of
passes. Here both the group and the run are grouping keys, so one pass over the points updates all runs.

Runs are initialized with k-means|| (Bahmani et al., 2012): a few rounds sample candidates far from the
existing ones, each candidate is weighted by the points nearest to it, and the candidates are clustered.

Lloyd's algorithm then runs on all points, skipping those whose assignment is stable. By the triangle
inequality, a point's assignment cannot change while no centroid moves by more than its margin: half the
difference between its two smallest distances. Each pass therefore aggregates the points with wide margins
and retains only a limited number of border points, those with the narrowest. Iterating on the border points
and aggregates is equivalent to iterating on all points while the bound holds. Only runs whose centroids
move beyond it need another pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    log,
    pmod,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.operators.joins import skew_join
from tickerloom.operators.revisions import deduplicate_by_key
from tickerloom.runtime import materialize

# Distances up to this value are treated as floating-point error.
_TOLERANCE = 1e-12

_STEPS_PER_PASS = 300

# The largest per-group limit that Spark applies within each task before the shuffle.
_MAX_BORDER_POINTS = 1_000

_CENTROIDS_TYPE = pa.list_(pa.struct({"x": "double", "y": "double"}))
_RUNS_SCHEMA = pa.schema(
    {
        "_group": "string",
        "_run": "int32",
        "_centres": _CENTROIDS_TYPE,
        "_cost": "double",
        "_settled": "bool",
    }
)


@dataclass(frozen=True)
class KMeans:
    """Run Lloyd's algorithm to convergence ``starts`` times and keep the run with the lowest cost on all points.

    Initialization samples ``draws`` random candidates, then as many again in each of ``rounds`` rounds. A single
    k-means++ initialization often converges to a poor local optimum, so each run uses the best of ``seedings``.
    The first pass retains ``border_points`` points per run, and each later pass four times as many, up to
    1,000. An error is raised if any run has not converged after ``max_passes``.
    """

    clusters: int = 4
    starts: int = 10
    seedings: int = 8
    seed: int = 42
    draws: int = 48
    rounds: int = 1
    border_points: int = 48
    max_passes: int = 1_000

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_no`` (zero-based, by ascending centroid ``_x``) and the group's ``n_clusters``.

        ``points`` must have ``_group``, ``_x``, ``_y`` and a ``symbol`` that is unique within the group.
        A group gets fewer clusters than requested only if it has too few distinct points.
        """
        if min(self.draws, self.border_points) < self.clusters:
            raise ValueError(
                "draws and border_points must be at least the number of clusters"
            )
        grouped = points.groupBy("_group", "_x", "_y")
        distinct_points = materialize(
            grouped.agg(F.min("symbol").alias("symbol"), count("*").alias("_weight"))
        )
        runs = self._settle(distinct_points, self._seeded_runs(distinct_points))
        best_runs = deduplicate_by_key(
            runs, ["_group"], struct(-col("_cost").cast("float"), -col("_run"))
        )
        joined = _beside(points, best_runs.select("_group", "_centres"), self.clusters)
        return joined.select(
            *points.columns,
            _nearest_centroid().alias("cluster_no"),
            size("_centres").alias("n_clusters"),
        )

    def _seeded_runs(self, points: DataFrame) -> DataFrame:
        """Return each run's initial centroids. Candidates are sampled with exponential keys, weighted by cost contribution."""

        def join_candidates(candidates: DataFrame) -> DataFrame:
            coordinates = struct(col("_x").alias("x"), col("_y").alias("y"))
            centroids = candidates.groupBy("_group").agg(
                sort_array(collect_list(coordinates)).alias("_centres")
            )
            return _beside(points, centroids)

        candidates = _bottom_k_points(
            points, ["_group"], self._delay(0) / col("_weight"), self.draws
        )
        for round_no in range(1, self.rounds + 1):
            min_distance = array_min("_distances")
            sampling_key = self._delay(round_no) / (
                col("_weight") * min_distance * min_distance
            )
            sampled = _bottom_k_points(
                join_candidates(candidates).where(min_distance > _TOLERANCE),
                ["_group"],
                sampling_key,
                self.draws,
            )
            candidates = candidates.union(sampled.select(*candidates.columns))
        candidate_stats = (
            join_candidates(candidates)
            .groupBy("_group", _nearest_centroid().alias("_cell"))
            .agg(*_moments())
        )
        n_clusters = self.clusters
        n_runs = self.starts
        n_trials = self.seedings
        seed = self.seed
        return candidate_stats.groupBy("_group").applyInArrow(
            lambda group: _initialize_centroids(
                group, n_clusters, n_runs, n_trials, seed
            ),
            from_arrow_schema(_RUNS_SCHEMA),
        )

    def _settle(self, points: DataFrame, initial_runs: DataFrame) -> DataFrame:
        runs = materialize(initial_runs)
        is_active = ~col("_settled")
        for pass_no in range(self.max_passes):
            observation = Observation()
            n_border = min(self.border_points * 4**pass_no, _MAX_BORDER_POINTS)
            joined = _beside(
                points,
                runs.where(is_active).select("_group", "_run", "_centres"),
                self.clusters,
            )
            updated_runs = _run_lloyd_pass(joined, n_border).union(
                runs.where(~is_active)
            )
            runs = materialize(
                updated_runs.observe(observation, count_if(is_active).alias("n_moving"))
            )
            if not observation.get["n_moving"]:
                return runs
        raise RuntimeError(
            f"K-means centres were still moving after {self.max_passes} passes"
        )

    def _delay(self, round_no: int) -> Column:
        """Return an exponential random variate per point, deterministic across tasks and retries."""
        return -log(
            (pmod(xxhash64("symbol", lit(round_no), lit(self.seed)), lit(2**40)) + 0.5)
            / 2**40
        )


def _run_lloyd_pass(point_distances: DataFrame, n_border: int) -> DataFrame:
    """Update each run from its cluster aggregates and border points. Both are reduced before the shuffle."""
    run_keys = ["_group", "_run"]
    sorted_distances = sort_array("_distances")
    margin = coalesce(
        (get(sorted_distances, 1) - sorted_distances[0]) / 2, lit(float("inf"))
    )
    assigned = point_distances.withColumns(
        {"_cell": _nearest_centroid(), "_margin": margin}
    )
    totals = assigned.groupBy(*run_keys, "_centres", "_cell").agg(*_moments())
    border = _bottom_k_points(assigned, run_keys, col("_margin"), n_border).drop(
        "symbol"
    )
    grouped = totals.unionByName(border, allowMissingColumns=True).groupBy("_group")
    return grouped.applyInArrow(_advance_runs, from_arrow_schema(_RUNS_SCHEMA))


def _beside(
    points: DataFrame, centroids: DataFrame, max_centroids: int | None = None
) -> DataFrame:
    """Join each point to every ``_centres`` array of its group and add its ``_distances`` to those centroids.

    If ``max_centroids`` bounds the array length, the distances are unrolled so that Spark can use codegen.
    """

    def distance_to(centroid: Column) -> Column:
        return sqrt((centroid["x"] - col("_x")) ** 2 + (centroid["y"] - col("_y")) ** 2)

    if max_centroids:
        unrolled = array(
            *[distance_to(get("_centres", i)) for i in range(max_centroids)]
        )
        distances = F.slice(unrolled, 1, size("_centres"))
    else:
        distances = transform("_centres", distance_to)
    return skew_join(points, centroids, ["_group"], spread=["symbol"]).withColumn(
        "_distances", distances
    )


def _nearest_centroid() -> Column:
    return (array_position("_distances", array_min("_distances")) - 1).cast("int")


def _bottom_k_points(
    points: DataFrame, by: list[str], sort_key: Column, k: int
) -> DataFrame:
    """Return the ``k`` points with the smallest ``sort_key`` per group, without centroid and distance columns."""
    keyed = points.withColumn("_value", sort_key).drop("_centres", "_distances")
    ranked = keyed.withColumn(
        "_place", row_number().over(Window.partitionBy(*by).orderBy("_value", "symbol"))
    )
    return ranked.where(col("_place") <= k).drop("_value", "_place")


def _moments() -> list[Column]:
    """Return aggregates for the points' total weight, weighted mean and weighted sum of squared norms."""
    weight = col("_weight")
    x = col("_x")
    y = col("_y")
    means = [
        (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis) for axis in ("_x", "_y")
    ]
    return [
        F.sum(weight).alias("_weight"),
        *means,
        F.sum(weight * (x * x + y * y)).alias("_squares"),
    ]


def _weighted_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the points as complex numbers, along with their weights."""
    return (
        table["_x"].to_numpy() + 1j * table["_y"].to_numpy(),
        table["_weight"].to_numpy(),
    )


def _build_run_record(
    group: pa.Table, run_id: int, centroids: np.ndarray, cost: float, is_converged: bool
) -> dict:
    coordinates = [
        {"x": centroid.real, "y": centroid.imag} for centroid in np.sort(centroids)
    ]
    return dict(
        zip(
            _RUNS_SCHEMA.names,
            (group["_group"][0].as_py(), run_id, coordinates, cost, is_converged),
        )
    )


def _initialize_centroids(
    candidate_stats: pa.Table, n_clusters: int, n_runs: int, n_trials: int, seed: int
) -> pa.Table:
    """Choose initial centroids for a group's runs with k-means++, deduplicating runs with identical centroids."""
    (points, weights), rng, runs = (
        _weighted_points(candidate_stats.sort_by("_cell")),
        np.random.default_rng(seed),
        {},
    )
    trials = points[
        (rng.exponential(size=(n_runs * n_trials, len(points))) / weights).argmin(
            axis=1
        )
    ][:, None]
    for _ in range(n_clusters - 1):
        min_distances = abs(points[:, None] - trials[:, None]).min(axis=2)
        if not (min_distances > _TOLERANCE).any(axis=1).all():
            break
        sampled_indices = (
            weights * min_distances**2 / rng.exponential(size=min_distances.shape)
        ).argmax(axis=1)
        trials = np.column_stack([trials, points[sampled_indices]])
    trials, costs, _ = _run_lloyd(points, weights, trials)
    for run_id, best_trial in enumerate(costs.reshape(n_runs, n_trials).argmin(axis=1)):
        centroids = np.sort(trials[run_id * n_trials + best_trial])
        runs.setdefault(
            centroids.tobytes(),
            _build_run_record(candidate_stats, run_id, centroids, 0.0, False),
        )
    return pa.Table.from_pylist(list(runs.values()), _RUNS_SCHEMA)


def _advance_runs(group: pa.Table) -> pa.Table:
    """Iterate each run of a group to convergence on its border points and aggregated interior points."""
    runs = []
    for run_id in sorted(pc.unique(group["_run"]).to_pylist()):
        rows = group.filter(pc.equal(group["_run"], run_id)).sort_by(
            [("_x", "ascending"), ("_y", "ascending")]
        )
        totals, border = rows.filter(rows["_margin"].is_null()), rows.filter(
            rows["_margin"].is_valid()
        )
        (means, sizes), (points, weights) = _weighted_points(totals), _weighted_points(
            border
        )
        membership = totals["_cell"].to_numpy()[:, None] == border["_cell"].to_numpy()
        n_interior = sizes - membership @ weights
        interior_sums = sizes * means - membership @ (weights * points)
        points = np.append(
            points, interior_sums[n_interior > 0] / n_interior[n_interior > 0]
        )
        weights = np.append(weights, n_interior[n_interior > 0])

        prev_centroids = np.array(
            [
                centroid["x"] + 1j * centroid["y"]
                for centroid in totals["_centres"][0].as_py()
            ]
        )
        (centroids,), (cost,), is_fixed_point = _run_lloyd(
            points, weights, prev_centroids[None]
        )
        bound = pc.max(border["_margin"]).as_py() if n_interior.any() else np.inf
        interior_cost = (
            pc.sum(totals["_squares"]).as_py() - weights @ abs(points) ** 2
            if n_interior.any()
            else 0.0
        )
        is_converged = is_fixed_point and bool(
            abs(centroids - prev_centroids).max() <= bound + _TOLERANCE
        )
        runs.append(
            _build_run_record(
                group, run_id, centroids, cost + interior_cost, is_converged
            )
        )
    return pa.Table.from_pylist(runs, _RUNS_SCHEMA)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run Lloyd's algorithm for each row of ``centroids``. Return final centroids, costs and whether all converged.

    The centroid of an empty cluster is moved to the point farthest from its assigned centroid.
    """
    for _ in range(_STEPS_PER_PASS):
        distances = abs(points[:, None] - centroids[:, None])
        min_distances, membership = distances.min(axis=2), distances.argmin(axis=2)[
            ..., None
        ] == np.arange(centroids.shape[1])
        sizes, sums = (
            np.einsum("p,rpc->rc", values, membership)
            for values in (weights, weights * points)
        )
        means = np.where(
            sizes > 0,
            sums / np.maximum(sizes, 1),
            points[min_distances.argmax(axis=1)][:, None],
        )
        if np.array_equal(means, centroids):
            return centroids, min_distances**2 @ weights, True
        centroids = means
    return centroids, min_distances**2 @ weights, False
