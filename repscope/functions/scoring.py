"""The per-post score rule, as Spark column expressions.

P, N and Z are the numbers of positive, negative and neutral tokens left after
stop-word removal.  The first matching row applies:

==========================  =====================
condition                   score
==========================  =====================
P = N (including 0 = 0)     0
P > N and P = Z             50
P > N and Z = 0             100
P > N                       round((P / Z) * 100, 2)
P < N and N = Z             -50
P < N and Z = 0             -100
P < N                       round(-(N / Z) * 100, 2)
==========================  =====================

The minority count only decides the sign; the score is unbounded above 100.
Division is in double and happens before the multiplication, and rounding is
half away from zero on the double's shortest decimal form (``F.round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BRANCHES = ("tie", "pos_half", "pos_full", "pos_ratio", "neg_half", "neg_full", "neg_ratio")


def score(p: Column, n: Column, z: Column) -> Column:
    """The score of a post from its positive, negative and neutral counts."""
    pd, nd, zd = p.cast("double"), n.cast("double"), z.cast("double")
    return (
        F.when(p == n, F.lit(0.0))
        .when((p > n) & (p == z), F.lit(50.0))
        .when((p > n) & (z == 0), F.lit(100.0))
        .when(p > n, F.round((pd / zd) * 100.0, 2))
        .when(n == z, F.lit(-50.0))
        .when(z == 0, F.lit(-100.0))
        .otherwise(F.round(-(nd / zd) * 100.0, 2))
    )


def branch(p: Column, n: Column, z: Column) -> Column:
    """Name of the score-rule branch that produced a post's score."""
    return (
        F.when(p == n, F.lit("tie"))
        .when((p > n) & (p == z), F.lit("pos_half"))
        .when((p > n) & (z == 0), F.lit("pos_full"))
        .when(p > n, F.lit("pos_ratio"))
        .when(n == z, F.lit("neg_half"))
        .when(z == 0, F.lit("neg_full"))
        .otherwise(F.lit("neg_ratio"))
    )


def py_score(p: int, n: int, z: int) -> float:
    """Python twin of :func:`score` for tests (decimal half-up on repr)."""
    from decimal import ROUND_HALF_UP, Decimal

    def r2(x: float) -> float:
        return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    if p == n:
        return 0.0
    if p > n:
        if p == z:
            return 50.0
        if z == 0:
            return 100.0
        return r2((p / z) * 100)
    if n == z:
        return -50.0
    if z == 0:
        return -100.0
    return r2(-(n / z) * 100)
