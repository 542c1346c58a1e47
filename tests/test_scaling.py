"""Tests for large-data and skew handling, and for the structure of the main query plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from tests.builders import make_df, collect_sorted_rows
from tickerloom import runtime
from tickerloom.operators.components import connected_components
from tickerloom.operators.indicators import with_return
from tickerloom.operators.joins import skew_join
from tickerloom.operators.panels import join_members
from tickerloom.operators.ranking import rank_by
from tickerloom.plans import inputs, prices, risk, volatility


def physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_are_consecutive_across_partitions_with_ties_and_nulls(
    spark, as_if_large, by
):
    rng = np.random.default_rng(0)
    teams = ["hot", "hot", "cold", None]
    scores = [0.0, 0.0, None, 1.5, -2.0]
    rows = [
        (teams[rng.integers(4)], f"S{i:03}", scores[rng.integers(5)])
        for i in range(200)
    ]
    ranked_df = rank_by(
        make_df(spark, "team string, symbol string, score double", rows),
        "score",
        "place",
        descending=True,
        by=by,
    )

    expected, group_counts = {}, {}
    for team, symbol, _ in sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
    ):
        group = team if by else "all"
        expected[symbol] = group_counts[group] = group_counts.get(group, 0) + 1
    assert dict(collect_sorted_rows(ranked_df, "symbol", "place")) == expected


def test_rank_by_limits_to_top_n(spark):
    scores_df = make_df(
        spark, "symbol string, score double", [("A", 2.0), ("B", None), ("C", 1.0)]
    )
    assert collect_sorted_rows(
        rank_by(scores_df, "score", "place", top=2), "place", "symbol"
    ) == [(1, "C"), (2, "A")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left = make_df(
        spark,
        "key string, id int",
        [
            (key, i)
            for i, key in enumerate(["hot"] * 30 + ["lost"] * 20 + ["cold", None])
        ],
    )
    right = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("spare", 4), (None, 5)],
    )
    assert collect_sorted_rows(
        skew_join(left, right, ["key"], ["id"], how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_skew_join_spreads_hot_key_across_partitions(spark, as_if_large):
    left = spark.range(3000).withColumn("key", least("id", lit(1)))
    right = spark.range(2).toDF("key")
    joined_df = skew_join(left, right, ["key"], ["id"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2500
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (7, 7),
        (300, 300),
        (301, None),
    ]
    roots = dict(
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
    )
    assert roots == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys(range(101, 200), 100),
    }


@pytest.mark.parametrize(
    "query", [risk.risk_summary, risk.risk_histograms, volatility.feature_summary]
)
def test_query_shuffles_once_to_deduplicate_bars_and_once_by_symbol(
    spark, data_dir, query
):
    plan = physical_plan(query(spark, data_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert (
        "partial_max_by" in plan and "open_price" not in plan and "Python" not in plan
    )


def test_date_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThanOrEqual(trade_date,2013-01-01)" in physical_plan(
        prices.bars_scan(spark, data_dir)
    )


def test_non_member_bars_are_filtered_before_any_shuffle(spark, data_dir):
    members_df = make_df(spark, "universe string, symbol string", [("u", "A")])
    result_df = join_members(with_return(inputs.closes(spark, data_dir)), members_df)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    below_aggregate = plan[plan.index("Aggregate") :]
    assert "Join LeftSemi" in below_aggregate and "Window" not in below_aggregate


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        inner_file, *_ = runtime.materialize(outer_df).inputFiles()
        assert Path(inner_file.removeprefix("file:")).exists()
    assert not Path(inner_file.removeprefix("file:")).exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        runtime.get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_cluster_session({}))
