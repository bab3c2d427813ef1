"""SQL text helpers for the reference queries kept beside each model.

Each model carries a plain-SQL statement of what it computes, written for
DuckDB over tables registered under their own names. The tests run those
statements and compare them with the Spark results. These helpers write the
pieces that would otherwise be long and repeated.
"""

from __future__ import annotations

_SPLIT = 134217729.0


def _split(v: float) -> tuple[float, float]:
    t = v * _SPLIT
    hi = t - (t - v)
    return hi, v - hi


def rnd(expr: str, digits: int = 0) -> str:
    """Half-away-from-zero rounding on the double's exact value.

    The same two-product test as ``numeric.round_half_away``; a lambda binds
    the operand once so nested rounding does not repeat it.
    """
    p = float(10**digits)
    ph, pl = _split(p)
    a = "abs(x)"
    y = f"({a} * {p!r})"
    t = f"({a} * {_SPLIT!r})"
    ah = f"({t} - ({t} - {a}))"
    al = f"({a} - {ah})"
    err = f"((({ah} * {ph!r} - {y}) + {ah} * {pl!r} + {al} * {ph!r}) + {al} * {pl!r})"
    fl = f"floor({y})"
    frac = f"({y} - {fl})"
    up = f"(CASE WHEN {frac} > 0.5 OR ({frac} = 0.5 AND {err} >= 0) THEN 1.0 ELSE 0.0 END)"
    k = f"(CASE WHEN {y} >= 4503599627370496.0 THEN {y} ELSE {fl} + {up} END)"
    body = f"(CASE WHEN {k} = 0 THEN 0.0 ELSE sign(x) * {k} / {p!r} END)"
    return f"list_transform([CAST(({expr}) AS DOUBLE)], lambda x: {body})[1]"


def pct(num: str, den: str) -> str:
    """100 x num / den as a double; NULL on a zero or NULL divisor."""
    return f"(CAST(({num}) AS DOUBLE) * 100.0 / NULLIF(CAST(({den}) AS DOUBLE), 0))"


def ratio(num: str, den: str) -> str:
    return f"(CAST(({num}) AS DOUBLE) / NULLIF(CAST(({den}) AS DOUBLE), 0))"


def cents(expr: str) -> str:
    return f"CAST(round(({expr}) * 100.0) AS BIGINT)"


def money_sum(expr: str) -> str:
    """Exact sum of a two-decimal money expression, as a double."""
    return f"(CAST(SUM({cents(expr)}) AS DOUBLE) / 100.0)"


def money_sum_if(cond: str, expr: str) -> str:
    return f"(CAST(SUM({cents(expr)}) FILTER (WHERE {cond}) AS DOUBLE) / 100.0)"


def money_avg(expr: str) -> str:
    return f"(CAST(SUM({cents(expr)}) AS DOUBLE) / NULLIF(COUNT({expr}), 0) / 100.0)"


def count_if(cond: str) -> str:
    return f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT)"


def trim_spaces(expr: str) -> str:
    return f"regexp_replace(({expr}), '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')"


def fixed_avg(expr: str, digits: int) -> str:
    scale = float(10**digits)
    return (f"(CAST(SUM(CAST(round(({expr}) * {scale!r}) AS BIGINT)) AS DOUBLE)"
            f" / NULLIF(COUNT({expr}), 0) / {scale!r})")


def exact_zscore(v: str, n: str, s1: str, s2: str) -> str:
    """SQL twin of ``numeric.exact_zscore``: integer moments, one square root."""
    num = f"CAST(({n}) * ({v}) - ({s1}) AS DOUBLE)"
    spread = (f"CAST(CAST({n} AS DECIMAL(38,0)) * ({s2}) - CAST({s1} AS DECIMAL(38,0)) * CAST({s1} AS DECIMAL(38,0))"
              f" AS DOUBLE)")
    sd = f"sqrt({spread} * CAST({n} AS DOUBLE) / CAST(({n}) - 1 AS DOUBLE))"
    return f"(CASE WHEN ({n}) >= 2 AND {spread} > 0 THEN {num} / {sd} END)"
