"""Numeric column helpers shared by every model.

All helpers build JVM-side Column expressions, so they stay inside
whole-stage code generation; none of them triggers an action.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1, used to compute the exact rounding
# error of a double product (Dekker's two-product).
_SPLIT = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_round_sql(x: str, p: str) -> str:
    """Spark SQL text of the exact rounding of ``x`` at scale ``p`` = 10**digits.

    ``p`` has at most 26 significant bits (digits <= 7), so in Dekker's
    two-product only the operand needs splitting: ``err`` is the exact
    residual ``|x| * p - y``, and its sign settles the scaled value landing
    exactly on a half.
    """
    a = f"abs({x})"
    y = f"({a} * {p})"
    t = f"({a} * {_SPLIT!r}D)"
    ah = f"({t} - ({t} - {a}))"
    al = f"({a} - {ah})"
    err = f"(({ah} * {p} - {y}) + {al} * {p})"
    fl = f"CAST(floor({y}) AS DOUBLE)"
    frac = f"({y} - {fl})"
    up = f"(CASE WHEN {frac} > 0.5D OR ({frac} = 0.5D AND {err} >= 0.0D) THEN 1.0D ELSE 0.0D END)"
    k = f"(CASE WHEN {y} >= 4503599627370496.0D THEN {y} ELSE {fl} + {up} END)"
    return f"(signum({x}) * {k} / {p} + 0.0D)"


def round_half_away(c: Column | str, digits: int = 0, inline: bool | None = None) -> Column:
    """Round to ``digits`` places, half away from zero, on the double's exact value.

    ``F.round`` rounds the shortest decimal text of a double, so 0.015 becomes
    0.02 although the stored binary value is 0.01499999...; this helper decides
    ties on the exact binary value instead. It scales by 10**digits, recovers
    the exact error of that product with Dekker's two-product, and only
    consults the error when the scaled double lands exactly on a half.
    Negative zero is normalised to 0.0.

    A column name (or ``inline=True``) gets the arithmetic written out over
    that column, which whole-stage code generation compiles; a compound
    expression is bound once through a lambda instead of being repeated
    inside the arithmetic, which keeps plans small.
    """
    if isinstance(c, str):
        return round_sql(f"`{c}`", digits)
    if not 0 <= digits <= 7:
        raise ValueError("digits must be between 0 and 7")
    if inline:
        return _round_column(c.cast("double"), digits)
    return F.transform(F.array(c.cast("double")), lambda v: _round_column(v, digits))[0]


def round_sql(expr: str, digits: int = 0) -> Column:
    """``round_half_away`` of a Spark SQL expression given as text (parsed once in the JVM)."""
    if not 0 <= digits <= 7:
        raise ValueError("digits must be between 0 and 7")
    return F.expr(_exact_round_sql(f"CAST(({expr}) AS DOUBLE)", f"{float(10**digits)!r}D"))


def _round_column(x: Column, digits: int) -> Column:
    p = float(10**digits)
    a = F.abs(x)
    y = a * F.lit(p)
    t = a * F.lit(_SPLIT)
    ah = t - (t - a)
    al = a - ah
    err = (ah * F.lit(p) - y) + al * F.lit(p)
    fl = F.floor(y).cast("double")
    frac = y - fl
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    k = F.when(y >= 4503599627370496.0, y).otherwise(fl + up.cast("double"))
    return F.signum(x) * k / F.lit(p) + F.lit(0.0)


class Rounded:
    """An output column of ``select_rounded``: ``expr`` rounded to ``digits`` places as ``name``."""

    def __init__(self, expr: Column | str, digits: int, name: str) -> None:
        if not 0 <= digits <= 7:
            raise ValueError("digits must be between 0 and 7")
        self.expr, self.digits, self.name = _col(expr), digits, name


_PACKED = "_rounding_inputs"


def select_rounded(df, *items):
    """``df.select(*items)`` where ``Rounded`` items are rounded half away from
    zero on the exact value, all through one shared lambda.

    The values to round are packed with their scales into one array column,
    and a single higher-order expression rounds every element, so the plan
    carries one copy of the exact-rounding arithmetic instead of one per
    column. Meant for aggregated rows; per-row staging rounds named columns
    with ``round_half_away``.
    """
    rs = [it for it in items if isinstance(it, Rounded)]
    if not rs:
        return df.select(*items)
    arr = F.array(*[F.struct(it.expr.cast("double").alias("v"), F.lit(float(10**it.digits)).alias("p"))
                    for it in rs])
    packed = df.select("*", arr.alias(_PACKED))
    rounded = F.expr(f"transform({_PACKED}, s -> {_exact_round_sql('s.v', 's.p')})")
    staged = packed.select("*", rounded.alias("_rounded_values"))
    out, k = [], 0
    for it in items:
        if isinstance(it, Rounded):
            out.append(F.col("_rounded_values")[k].alias(it.name))
            k += 1
        else:
            out.append(it)
    return staged.select(*out)


def exact_moments(v: Column, w) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares of an integer-valued column over window ``w``.

    Integer sums (the squares as ``decimal(38,0)``) are exact, so statistics
    built from them do not depend on the order rows reach the window, which
    a floating-point running mean does.
    """
    return (F.count(v).over(w), F.sum(v).over(w),
            F.sum(v.cast("decimal(38,0)") * v.cast("decimal(38,0)")).over(w))


def exact_zscore(v: Column, n: Column, s1: Column, s2: Column) -> Column:
    """(v - mean) / sample standard deviation from exact integer moments.

    Computed as (n v - s1) / sqrt((n s2 - s1^2) n / (n - 1)); NULL when fewer
    than two values or no spread.
    """
    num = (n * v - s1).cast("double")
    spread = (n.cast("decimal(38,0)") * s2 - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")).cast("double")
    sd = F.sqrt(F.try_divide(spread * n.cast("double"), (n - F.lit(1)).cast("double")))
    return F.when((n >= 2) & (spread > 0), num / sd)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 x num / den``; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def cents(c: Column | str) -> Column:
    """A money amount as whole cents (long), for exact, order-independent sums."""
    return F.round(_col(c) * F.lit(100.0)).cast("long")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a two-decimal money column, returned as a double.

    Summing doubles gives results that depend on the order rows arrive in,
    which differs between partitions and runs. Summing whole cents as longs
    is exact, associative and as fast as a double sum. NULL when there are
    no non-NULL values.
    """
    return F.sum(cents(c)) / F.lit(100.0)


def money_sum_if(cond: Column, c: Column | str) -> Column:
    """Exact money sum over rows where ``cond`` holds; NULL when none match."""
    return F.sum(F.when(cond, cents(c))) / F.lit(100.0)


def money_avg(c: Column | str) -> Column:
    """Mean of a two-decimal money column from its exact sum."""
    return F.try_divide(F.sum(cents(c)).cast("double"), F.count(_col(c)).cast("double")) / F.lit(100.0)


def money_avg_if(cond: Column, c: Column | str) -> Column:
    v = F.when(cond, _col(c))
    return F.try_divide(F.sum(cents(v)).cast("double"), F.count(v).cast("double")) / F.lit(100.0)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as not true), as a long."""
    return F.count(F.when(cond, F.lit(1)))


# The Unicode space separators (category Zs): U+0020, U+00A0, U+1680,
# U+2000-U+200A, U+202F, U+205F and U+3000. Tabs and line breaks are not among them.
SPACE_SEPARATORS = "".join(map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]))


def trim_spaces(c: Column | str) -> Column:
    """Strip outer Unicode space separators (U+0020, U+00A0, ...); tabs stay.

    A character-set trim, which avoids running a regular expression per row.
    """
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c))


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Signed count of minute boundaries between two zone-less timestamps.

    10:00:59 -> 10:01:01 is 1 (a boundary is crossed) although only two seconds
    pass. NULL if either side is NULL.
    """
    m = F.lit(60_000_000)
    a = ntz_micros(start)
    b = ntz_micros(end)
    return (((b - F.pmod(b, m)) - (a - F.pmod(a, m))) / m).cast("long")


def fiscal_quarter_label(ts: Column | str) -> Column:
    """'FY' + calendar year + 'Q' + quarter, e.g. FY2024Q1."""
    t = _col(ts)
    return F.format_string("FY%dQ%d", F.year(t), F.quarter(t))


def fiscal_month_label(ts: Column | str) -> Column:
    """Year and month as yyyy-MM."""
    t = _col(ts)
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def fixed_avg(c: Column | str, digits: int) -> Column:
    """Exact mean of a column holding values with ``digits`` decimals.

    The values are summed as scaled longs, so the mean does not depend on
    the order in which partitions are combined. NULLs are skipped; NULL when
    there are no values.
    """
    scale = float(10**digits)
    v = _col(c)
    total = F.sum(F.round(v * F.lit(scale)).cast("long")).cast("double")
    return F.try_divide(total, F.count(v).cast("double")) / F.lit(scale)
