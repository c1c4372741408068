"""Survival functions (upper-tail p-values) as expressions for small tables of test results."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum_series(n_terms: int, term: Callable[[Column], Column]) -> Column:
    indices = F.sequence(F.lit(1), F.lit(n_terms))
    return F.aggregate(indices, F.lit(0.0), lambda acc, k: acc + term(k))


def kolmogorov_tail(x: Column) -> Column:
    """Return ``P(K > x)`` for the limiting Kolmogorov distribution.

    Uses the theta series for ``x < 1`` and the alternating series otherwise. Each converges to
    machine precision within eight terms on its range.
    """
    alternating = _sum_series(
        8, lambda k: F.pow(-1.0, k - 1) * F.exp(-2.0 * F.pow(k * x, 2))
    )
    theta = _sum_series(
        8, lambda k: F.exp(-F.pow(F.try_divide((2 * k - 1) * math.pi, x), 2) / 8)
    )
    return (
        F.when(x <= 0, 1.0)
        .when(x < 1, 1.0 - F.try_divide(theta * math.sqrt(2 * math.pi), x))
        .otherwise(2.0 * alternating)
    )


def _log_gamma(a: Column) -> Column:
    """Compute the log-gamma function using Stirling's series.

    The series is evaluated at ``a + 16``, where it is accurate to rounding error, then shifted
    back with the gamma recurrence.
    """
    z = a + 16
    correction = (
        F.pow(z, -1) / 12
        - F.pow(z, -3) / 360
        + F.pow(z, -5) / 1260
        - F.pow(z, -7) / 1680
    )
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + correction
    return stirling - _sum_series(16, lambda k: F.log(a + k - 1))


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return ``P(X > statistic)`` for a chi-squared variable with ``dof`` degrees of freedom.

    Computes the regularised upper incomplete gamma function, using a power series for
    ``statistic < dof + 2`` and a continued fraction otherwise. Both use backward recurrence.
    """
    a, x = dof / 2.0, statistic / 2.0
    indices_desc = F.sequence((200 + 10 * F.sqrt(a)).cast("int"), F.lit(1))
    series = F.aggregate(
        indices_desc, F.lit(1.0), lambda acc, k: 1.0 + acc * x / (a + k)
    )
    fraction = F.aggregate(
        indices_desc,
        F.lit(0.0),
        lambda acc, k: F.try_divide(k * (a - k), x + 2 * k + 1 - a + acc),
    )
    prefactor = F.exp(a * F.log(x) - x - _log_gamma(a))
    return (
        F.when((dof == 0) | (statistic <= 0), 1.0)
        .when(x < a + 1, 1.0 - F.try_divide(prefactor * series, a))
        .otherwise(F.try_divide(prefactor, x + 1 - a + fraction))
    )
