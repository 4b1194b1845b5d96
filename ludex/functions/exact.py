"""Exact decimal arithmetic for means, return on investment and scores.

Catalogue averages are exact decimals rounded half away from zero: four
more fractional digits than the input (``decimal(23,4)`` for integers,
``decimal(23,6)`` for two-decimal prices and percentages).  Spark's ``avg``
divides at a fixed internal scale and then casts, which rounds twice; for
groups above ~10^5 rows that can move the last digit.  :func:`exact_mean`
therefore builds the mean from the exact sum and count and corrects the
quotient with integer arithmetic, all as ordinary Catalyst expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_div_half_away(num: Column, den: Column) -> Column:
    """round_half_away(num / den) for a non-negative ``num`` and positive ``den``.

    Computed as ``floor((2*num + den) / (2*den))`` with exact decimal
    arithmetic: subtracting the remainder first makes the division exact,
    so there is no intermediate rounding.  A zero ``den`` gives NULL.
    """
    den = F.nullif(den.cast(_WIDE), F.lit(0).cast(_WIDE))
    a = (num.cast(_WIDE) * 2 + den).cast(_WIDE)
    b = (den * 2).cast(_WIDE)
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def round_ratio(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to a whole ``decimal(38,0)``; NULL when n is 0."""
    q = round_div_half_away(F.abs(total), n)
    return F.when(total < 0, -q).otherwise(q)


def exact_ratio(total: Column, n: Column, in_scale: int, extra: int = 4) -> Column:
    """Exact ``total / n`` at ``in_scale + extra`` decimals, from aggregated parts.

    ``total`` is an exact decimal sum at ``in_scale`` and ``n`` the number of
    values it covers.  NULL when ``n`` is 0.  Returns ``decimal(23, in_scale+extra)``.
    Use it directly for weighted means over pre-aggregated rows.
    """
    out_scale = in_scale + extra
    # Integer numerator in units of 10^-out_scale; exact because total has in_scale digits.
    units = (F.abs(total) * F.lit(10**out_scale)).cast(_WIDE)
    q = round_div_half_away(units, n)
    signed = F.when(total < 0, -q).otherwise(q)
    return (signed * F.lit(Decimal(1).scaleb(-out_scale))).cast(T.DecimalType(23, out_scale))


@dataclass(frozen=True)
class Mean:
    """An exact mean to compute in :func:`aggregate`.

    Integers use ``in_scale=0`` (result ``decimal(23,4)``); two-decimal
    prices and percentages use ``in_scale=2`` (``decimal(23,6)``).  When
    ``weight`` is given, each row counts ``weight`` times (for rows that
    were pre-aggregated).  When ``parts`` is given, ``col`` is ignored and
    the pair names already-aggregated (sum, count) columns to merge.
    """

    col: Column | str | None
    in_scale: int = 0
    extra: int = 4
    weight: Column | str | None = None
    parts: tuple[str, str] | None = None


def exact_mean(c: Column | str, in_scale: int, extra: int = 4) -> Mean:
    """Spec for an exact mean of ``c``; use inside :func:`aggregate`."""
    return Mean(c, in_scale, extra)


def aggregate(grouped: GroupedData, keys: Sequence[str], spec: Sequence[tuple[str, Column | Mean]]) -> DataFrame:
    """``grouped.agg`` where exact means are split into sum and count.

    The aggregation buffers hold only sums and counts (partial aggregation
    and map-side combine work as usual); the exact rounding runs in the
    projection after the aggregate, where Spark eliminates common
    subexpressions and keeps the code inside whole-stage codegen.
    Output columns: ``keys`` then the names of ``spec`` in order.
    """
    aggs: list[Column] = []
    finals: list[Column] = []
    for i, (name, item) in enumerate(spec):
        if isinstance(item, Mean):
            value = None if item.col is None else _col(item.col).cast(T.DecimalType(19, item.in_scale))
            if item.parts is not None:
                total, n = F.sum(item.parts[0]), F.sum(item.parts[1])
            elif item.weight is None:
                total, n = F.sum(value), F.count(value)
            else:
                w = _col(item.weight)
                total = F.sum(value * w)
                n = F.sum(F.when(value.isNotNull(), w).otherwise(F.lit(0)))
            aggs += [total.alias(f"__s{i}"), n.alias(f"__n{i}")]
            finals.append(exact_ratio(F.col(f"__s{i}"), F.col(f"__n{i}"), item.in_scale, item.extra).alias(name))
        else:
            aggs.append(item.alias(name))
            finals.append(F.col(name))
    return grouped.agg(*aggs).select(*[F.col(k) for k in keys], *finals)


def roi(revenue: Column | str, budget: Column | str) -> Column:
    """Return on development budget in percent, ``decimal(10,2)``.

    A NULL or zero budget gives 0.00, even for NULL revenue; otherwise NULL
    revenue gives NULL.  ``(revenue - budget) / budget * 100`` is rounded
    half away from zero at two decimals; a magnitude of 10^8 or more does
    not fit and fails the job (ANSI cast).
    """
    r = _col(revenue).cast(_WIDE)
    b = _col(budget).cast(_WIDE)
    num = F.abs(r - b) * F.lit(10000).cast(_WIDE)
    q = round_div_half_away(num, F.abs(b))
    negative = (r - b < 0) != (b < 0)
    cents = F.when(negative, -q).otherwise(q)
    value = (cents * F.lit(Decimal("0.01"))).cast(T.DecimalType(10, 2))
    return F.when(b.isNull() | (b == 0), F.lit(Decimal("0.00")).cast(T.DecimalType(10, 2))).otherwise(
        value
    )


def score_ladder(c: Column | str, steps: Sequence[tuple[int, int]], default: int = 0) -> Column:
    """Points of the highest inclusive threshold reached; NULL or below all gives ``default``.

    ``steps`` are ``(threshold, points)`` pairs, highest threshold first.
    """
    col = _col(c)
    out = None
    for threshold, points in steps:
        out = (F.when(col >= threshold, points) if out is None else out.when(col >= threshold, points))
    return out.otherwise(default) if out is not None else F.lit(default)


def score_lookup(c: Column | str, points: dict[str, int], default: int = 0) -> Column:
    """Points for an exact label; any other label or NULL gives ``default``."""
    col = _col(c)
    out = None
    for label, value in points.items():
        out = F.when(col == label, value) if out is None else out.when(col == label, value)
    return out.otherwise(default) if out is not None else F.lit(default)


def band(c: Column | str, centre: Column, lo: str, hi: str) -> Column:
    """``centre*lo <= c <= centre*hi`` with exact decimal factors; NULL fails."""
    col = _col(c)
    lo_bound = centre * F.lit(Decimal(lo))
    hi_bound = centre * F.lit(Decimal(hi))
    return F.coalesce((col >= lo_bound) & (col <= hi_bound), F.lit(False))


def partial_aggregate(grouped: GroupedData, keys: Sequence[str], spec: Sequence[tuple[str, Column | Mean]]) -> DataFrame:
    """First phase of a two-phase aggregation: additive parts only.

    Plain items must be additive (counts, sums); a :class:`Mean` becomes its
    ``<name>__s`` sum and ``<name>__n`` count.  With numeric keys and
    numeric buffers this plans as a hash aggregate with map-side combine.
    """
    aggs: list[Column] = []
    for name, item in spec:
        if isinstance(item, Mean):
            value = _col(item.col).cast(T.DecimalType(19, item.in_scale))
            if item.weight is None:
                aggs += [F.sum(value).alias(f"{name}__s"), F.count(value).alias(f"{name}__n")]
            else:
                w = _col(item.weight)
                aggs += [
                    F.sum(value * w).alias(f"{name}__s"),
                    F.sum(F.when(value.isNotNull(), w).otherwise(F.lit(0))).alias(f"{name}__n"),
                ]
        else:
            aggs.append(item.alias(name))
    out = grouped.agg(*aggs)
    return out.select(*keys, *[c for c in out.columns if c not in keys])


def merge_partials(
    grouped: GroupedData,
    keys: Sequence[str],
    spec: Sequence[tuple[str, Column | Mean]],
    extra: Sequence[tuple[str, Column]] = (),
    finish: bool = True,
) -> DataFrame:
    """Second phase: sum the parts of :func:`partial_aggregate` and finish exact means.

    ``extra`` aggregates (such as a display name) come first after ``keys``.
    With ``finish=False`` the mean parts are kept for a further merge.
    """
    aggs = [c.alias(n) for n, c in extra]
    finals = [F.col(n) for n, _ in extra]
    for name, item in spec:
        if isinstance(item, Mean):
            aggs += [F.sum(f"{name}__s").alias(f"{name}__s"), F.sum(f"{name}__n").alias(f"{name}__n")]
            if finish:
                finals.append(exact_ratio(F.col(f"{name}__s"), F.col(f"{name}__n"), item.in_scale, item.extra).alias(name))
            else:
                finals += [F.col(f"{name}__s"), F.col(f"{name}__n")]
        else:
            aggs.append(F.sum(name).alias(name))
            finals.append(F.col(name))
    return grouped.agg(*aggs).select(*[F.col(k) for k in keys], *finals)


ROI_FUNCTION = "ludex_roi"
ROI_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {ROI_FUNCTION}(revenue BIGINT, budget BIGINT) RETURNS DECIMAL(10,2)
RETURN CASE
  WHEN budget IS NULL OR budget = 0 THEN CAST(0 AS DECIMAL(10,2))
  WHEN revenue IS NULL THEN CAST(NULL AS DECIMAL(10,2))
  ELSE CAST(
    (CASE WHEN (revenue - budget < 0) <> (budget < 0) THEN -1 ELSE 1 END)
    * ((2 * abs(CAST(revenue AS DECIMAL(38,0)) - budget) * 10000 + abs(budget))
       - pmod(2 * abs(CAST(revenue AS DECIMAL(38,0)) - budget) * 10000 + abs(budget), 2 * abs(CAST(budget AS DECIMAL(38,0)))))
    / (2 * abs(CAST(budget AS DECIMAL(38,0)))) * 0.01 AS DECIMAL(10,2))
END
"""


def register_sql_functions(spark) -> None:
    """Make ``ludex_roi(revenue, budget)`` and ``ludex_fold_key(text)`` callable from SQL."""
    from ludex.functions import names

    names.register(spark)
    if not spark.catalog.functionExists(ROI_FUNCTION):
        spark.sql(ROI_FUNCTION_SQL)
