"""Tail probabilities of the test statistics.

Chi-square and normal tails are the regularised upper incomplete gamma
function Q(a, x), evaluated in the JVM by the commons-math library that ships
with Spark. The exact Mann-Whitney distribution for small groups is counted
in Python, once per result row.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_GAMMA = "org.apache.commons.math3.special.Gamma"


def upper_gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma Q(a, x) for a > 0, x >= 0."""
    q = F.call_function("reflect", F.lit(_GAMMA), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double")).cast("double")
    return F.when(x <= 0, F.lit(1.0)).otherwise(q)


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution; 1.0 when dof is 0."""
    return F.when(dof <= 0, F.lit(1.0)).otherwise(upper_gamma_q(dof / F.lit(2.0), stat / F.lit(2.0)))


def normal_two_sided(z: Column) -> Column:
    """min(1, erfc(z / sqrt 2)) = Q(1/2, z^2 / 2) for z > 0, else 1."""
    return F.when(z.isNull(), F.lit(None).cast("double")).when(z <= 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), upper_gamma_q(F.lit(0.5), z * z / F.lit(2.0)))
    )


@lru_cache
def _partition_terms(m: int) -> tuple[int, list[int]]:
    """A period L and the coefficients of (1 - q^L)^(m+1) / ((1 - q)(1 - q)(1 - q^2)...(1 - q^m)), a polynomial."""
    period = math.lcm(*range(1, m + 1))
    terms = [1] + [0] * ((m + 1) * period)
    for i in (1, *range(1, m + 1)):
        for j in range(len(terms) - 1, period - 1, -1):
            terms[j] -= terms[j - period]
        for j in range(i, len(terms)):
            terms[j] += terms[j - i]
    return period, terms


def partitions_up_to(t: int, m: int) -> int:
    """Number of partitions of 0, 1, ... t into parts of at most m, in time that does not depend on t."""
    period, terms = _partition_terms(m)
    return sum(terms[j] * math.comb((t - j) // period + m, m) for j in range(t % period, min(t + 1, len(terms)), period))


def arrangements_up_to(u: int, m: int, n: int) -> int:
    """Number of arrangements of m and n untied values whose U is at most u.

    The generating function of U is (1 - q^(n+1))...(1 - q^(n+m)) over
    (1 - q)...(1 - q^m). Its numerator has at most 2^m terms, each of which
    shifts the number of partitions: inclusion and exclusion of parts that are
    too long. Memory does not grow with n.
    """
    shifts = Counter({0: 1})
    for i in range(1, m + 1):
        for shift, sign in list(shifts.items()):
            if shift + n + i <= u:
                shifts[shift + n + i] -= sign
    return sum(sign * partitions_up_to(u - shift, m) for shift, sign in shifts.items())


def exact_two_sided_p(u: float, m: int, n: int) -> float:
    """Exact two-sided p of U for groups of m and n with no ties, the smaller of at most a few rows."""
    m, n = sorted((int(m), int(n)))
    least = math.floor(min(u, m * n - u) + 1e-9)
    return min(1.0, 2 * arrangements_up_to(least, m, n) / math.comb(m + n, m))


@pandas_udf(T.DoubleType())
def exact_u_p(u: pd.Series, n0: pd.Series, n1: pd.Series, use: pd.Series) -> pd.Series:
    out = []
    for uu, a, b, ok in zip(u, n0, n1, use):
        out.append(exact_two_sided_p(float(uu), int(a), int(b)) if ok else None)
    return pd.Series(out, dtype="float64")
