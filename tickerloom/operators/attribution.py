"""Attribution of a weighted group's volatility to its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_samp, stddev_samp, try_divide

from tickerloom.functions.returns import annualized
from tickerloom.functions.series import SeriesSpec
from tickerloom.operators.panels import shared_date_member_returns
from tickerloom.runtime import materialize


def risk_attribution(
    prices: DataFrame, members: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Decompose each group's annualized volatility into an additive ``contribution_pct`` per member.

    Only members with a ``weight_pct`` and at least one price are included, and ``weight_share`` is
    normalized over them. The group return is the weighted sum of their returns on the ``n_days`` dates
    where all have one, with prices forward-filled over gaps. A contribution is the weight share times
    the member's covariance with the group, divided by the group's standard deviation. It is null if
    the group return is constant. Groups with fewer than two dates produce no rows.

    Members are joined to the group return rather than to each other, so the cost is linear in the
    number of members, not quadratic. Large groups are partitioned by date and then by member.
    """
    member_key = list(series.by)
    date_key = [*series.panel, series.order]
    weights = members.select(
        *member_key, col("weight_pct").cast("double").alias("weight")
    ).dropna()
    returns = materialize(
        shared_date_member_returns(prices, weights, series).join(weights, member_key)
    )
    weight = col("weight")
    ret = col("ret")
    group_ret = col("group_return")
    group_returns = returns.groupBy(*date_key).agg(
        F.sum(weight).alias("group_weight"),
        (F.sum(weight * ret) / F.sum(weight)).alias("group_return"),
    )
    share = F.max(weight) / F.max("group_weight")
    group_std = stddev_samp(group_ret)
    return (
        returns.join(group_returns, date_key)
        .groupBy(*member_key)
        .agg(
            count("*").alias("n_days"),
            share.alias("weight_share"),
            (100 * annualized(stddev_samp(ret))).alias("volatility_pct"),
            (100 * annualized(group_std)).alias("group_volatility_pct"),
            (
                100
                * annualized(share * try_divide(covar_samp(ret, group_ret), group_std))
            ).alias("contribution_pct"),
        )
        .filter(col("n_days") >= 2)
    )
