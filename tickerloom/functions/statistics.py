"""Least-squares regression, significance tests and higher moments, using map-side partial aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    kurtosis,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    skewness,
    sqrt,
    struct,
    try_divide,
    when,
)

# P-values below this are reported as 0.
P_VALUE_FLOOR = 1e-8

# An unexplained variance fraction this small is rounding error, so the fit is treated as perfect.
_PERFECT_FIT_TOLERANCE = 1e-14

_CONTINUED_FRACTION_TERMS = 120
_GAMMA_SHIFT = 20


def sample_skewness(value: Column | str) -> Column:
    """Aggregate to bias-corrected skewness (G1); null for fewer than three values or zero variance."""
    n = count(value).cast("double")
    return when(n >= 3, skewness(value) * sqrt(n * (n - 1)) / (n - 2))


def sample_excess_kurtosis(value: Column | str) -> Column:
    """Aggregate to bias-corrected excess kurtosis (G2); null for fewer than four values or zero variance."""
    n = count(value).cast("double")
    return when(n >= 4, ((n + 1) * kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def regression_sums(y: Column | str, x: Column | str) -> Column:
    """Aggregate non-null pairs into the count, means and centred sums used by ``LinearFit``."""
    return struct(
        regr_count(y, x).alias("n"),
        regr_avgx(y, x).alias("mean_x"),
        regr_avgy(y, x).alias("mean_y"),
        regr_sxx(y, x).alias("sxx"),
        regr_syy(y, x).alias("syy"),
        regr_sxy(y, x).alias("sxy"),
    )


@dataclass(frozen=True)
class LinearFit:
    """A least-squares linear fit derived from a ``regression_sums`` column. Undefined statistics are null."""

    sums: Column

    @property
    def n(self) -> Column:
        """The number of non-null (x, y) pairs."""
        return self.sums["n"]

    @property
    def slope(self) -> Column:
        """The change in y per unit of x; null if x is constant."""
        return try_divide(self.sums["sxy"], self.sums["sxx"])

    @property
    def intercept(self) -> Column:
        """The fitted value at x = 0."""
        return self.sums["mean_y"] - self.slope * self.sums["mean_x"]

    def at(self, x: Column) -> Column:
        """Return the fitted value at ``x``."""
        return self.sums["mean_y"] + self.slope * (x - self.sums["mean_x"])

    @property
    def correlation(self) -> Column:
        """The Pearson correlation coefficient; null if either variable is constant."""
        corr = try_divide(
            self.sums["sxy"], sqrt(self.sums["sxx"]) * sqrt(self.sums["syy"])
        )
        return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)

    @property
    def r2(self) -> Column:
        """R-squared: the fraction of variance in y explained by the fit."""
        return F.pow(self.correlation, 2)

    @property
    def std_err(self) -> Column:
        """The standard error of the slope; exactly 0 for a perfect fit or a constant y."""
        residual_ss = self.sums["syy"] - self.slope * self.sums["sxy"]
        residual_ss = when(
            residual_ss <= _PERFECT_FIT_TOLERANCE * self.sums["syy"], 0.0
        ).otherwise(residual_ss)
        return sqrt(try_divide(residual_ss, self.sums["sxx"] * (self.n - 2)))


def student_t_p_value(t_stat: str, dof: str, floor: float = P_VALUE_FLOOR) -> Column:
    """Compute the two-sided p-value of a Student's t statistic; 0 below ``floor``, null if ``t_stat`` is null.

    ``t_stat`` and ``dof`` are SQL expressions. With ``v`` degrees of freedom, the p-value is the
    regularized incomplete beta function ``I(v / (v + t^2); v/2, 1/2)``. It is evaluated directly or
    through its complement, depending on which continued fraction converges.
    """
    prefactor = f"exp({_log_gamma_half_step('a')} - a * log1p(ratio)) * sqrt(ratio / (1 + ratio) / pi())"
    direct = f"{prefactor} / (a * {_beta_continued_fraction('a', '0.5D', '(1 / (1 + ratio))')})"
    complement = f"1 - 2 * {prefactor} / {_beta_continued_fraction('0.5D', 'a', '(ratio / (1 + ratio))')}"
    p_value = _let(
        "p",
        f"if(ratio * (a + 1) > 1.5D, {direct}, {complement})",
        f"if(p < {floor}D, 0D, p)",
    )
    bound_expr = _let(
        "a", f"({dof}) / 2D", _let("ratio", f"pow({t_stat}, 2) / ({dof})", p_value)
    )
    return expr(f"if(({t_stat}) IS NOT NULL AND ({dof}) > 0, {bound_expr}, NULL)")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _beta_continued_fraction(a: str, b: str, x: str) -> str:
    """Build SQL that evaluates continued fraction 26.5.8 of Abramowitz and Stegun by backward recurrence."""
    odd = f"({a} + m) * ({a} + {b} + m) * {x} / (({a} + 2 * m) * ({a} + 2 * m + 1))"
    even = f"(m + 1) * ({b} - m - 1) * {x} / (({a} + 2 * m + 1) * ({a} + 2 * m + 2))"
    return f"aggregate(sequence({_CONTINUED_FRACTION_TERMS}, 0), 1D, (rest, m) -> 1 - {odd} / (1 + {even} / rest))"


def _log_gamma_half_step(a: str) -> str:
    """Build SQL for ``lgamma(a + 1/2) - lgamma(a)`` using a shifted Stirling series and downward recurrence."""
    series = "ln(z) / 2 - 1 / (8 * z) + 1 / (192 * pow(z, 3)) - 1 / (640 * pow(z, 5)) + 17 / (14336 * pow(z, 7))"
    shifted = _let("z", f"{a} + {_GAMMA_SHIFT}", series)
    return f"aggregate(sequence(0, {_GAMMA_SHIFT - 1}), {shifted}, (so_far, k) -> so_far - log1p(0.5D / ({a} + k)))"
