"""Data-quality rules evaluated as aggregate expressions.

A :class:`Rule` pairs an aggregate ``observed`` expression over the frame
being checked with an ``expected`` value (a literal, or a column of a
one-row totals frame) and a comparison.  :func:`evaluate` computes every
rule of one frame in a single aggregation pass, attaches the one-row
totals by a broadcast cross join, and unpivots the result into one report
row per rule: ``check, observed, expected, passed``.

As in the checks this mirrors, a NULL is not a violation of a range or
identity rule; pattern and allowed-value rules count NULL as invalid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_COLUMNS = ["check", "observed", "expected", "passed"]


@dataclass(frozen=True)
class Rule:
    """One check: ``observed`` (an aggregate) compared with ``expected``.

    ``op`` is one of ``eq`` (within ``tol``), ``le`` (observed <= expected
    + tol), ``ge`` (observed >= expected - tol) or ``rel`` (within a
    relative tolerance ``tol`` of expected).
    """

    check: str
    observed: Column
    expected: Column | float | int
    op: str = "eq"
    tol: float = 0.0


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _passed(o: Column, e: Column, op: str, tol: float) -> Column:
    if op == "eq":
        return F.abs(o - e) <= F.lit(tol)
    if op == "le":
        return o <= e + F.lit(tol)
    if op == "ge":
        return o >= e - F.lit(tol)
    if op == "rel":
        return F.abs(o - e) <= F.abs(e) * F.lit(tol)
    raise ValueError(f"unknown comparison {op!r}")


def evaluate(df: DataFrame, rules: Sequence[Rule], totals: DataFrame | None = None) -> DataFrame:
    """One report row per rule, from one aggregation over ``df``.

    ``totals`` is a one-row frame whose columns the rules' expected values
    may reference; it is broadcast (one row).
    """
    observed = df.agg(*[r.observed.cast("double").alias(f"_o{i}") for i, r in enumerate(rules)])
    if totals is not None:
        observed = observed.crossJoin(F.broadcast(totals))
    rows = []
    for i, r in enumerate(rules):
        o = F.col(f"_o{i}")
        e = _as_col(r.expected).cast("double")
        rows.append(
            F.struct(
                F.lit(r.check).alias("check"),
                o.alias("observed"),
                e.alias("expected"),
                F.coalesce(_passed(o, e, r.op, r.tol), F.lit(False)).alias("passed"),
            )
        )
    return observed.select(F.inline(F.array(*rows)))


def rows_count() -> Column:
    return F.count(F.lit(1))


def not_empty() -> Rule:
    """At least one row."""
    return Rule("not_empty", rows_count(), 1, "ge")


def has_columns(df: DataFrame, required: Sequence[str], name: str = "columns") -> Rule:
    """Required columns exist (extra ones are allowed); observed = missing columns."""
    missing = [c for c in required if c not in df.columns]
    return Rule(name, F.lit(len(missing)), 0)


def row_count(expected, name: str = "row_count", offset: int = 0) -> Rule:
    """Row count equals ``expected + offset``."""
    return Rule(name, rows_count(), _as_col(expected) + F.lit(offset))


def distinct_count(column: str, expected, name: str | None = None) -> Rule:
    """Distinct non-NULL values of ``column`` equal ``expected``."""
    return Rule(name or f"distinct_{column}", F.count_distinct(column), expected)


def sum_rule(column: str | Column, expected, mode: str = "eq", tol: float = 0.0, name: str | None = None,
             cents: bool = True) -> Rule:
    """Reconciles a sum: exact, within ``tol``, or as an upper bound (``mode='le'``).

    Money is rounded to cents first when ``cents``.
    """
    c = F.col(column) if isinstance(column, str) else column
    total = F.coalesce(F.sum(c), F.lit(0))
    if cents:
        total = F.bround(total.cast("double"), 2)
    label = name or f"sum_{column if isinstance(column, str) else 'value'}"
    return Rule(label, total, expected, mode, tol)


def _budget(name: str, bad: Column, max_bad: int, max_share: float | None) -> Rule:
    """At most ``max_bad`` bad rows, or with ``max_share``, at most that share of all rows."""
    if max_share is None:
        return Rule(name, F.count_if(bad), max_bad, "le")
    return Rule(name, F.coalesce(F.try_divide(F.count_if(bad), rows_count()), F.lit(0.0)), max_share, "le")


def out_of_range(
    value: Column, lo=None, hi=None, max_bad: int = 0, name: str = "range", max_share: float | None = None
) -> Rule:
    """Values outside inclusive bounds, against a budget of ``max_bad`` rows or of a share of the rows."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (value < _as_col(lo))
    if hi is not None:
        cond = cond | (value > _as_col(hi))
    return _budget(name, F.coalesce(cond, F.lit(False)), max_bad, max_share)


def negatives(column: str, max_bad: int = 0, name: str | None = None, max_share: float | None = None) -> Rule:
    """Count of values below zero (NULL is no violation)."""
    return out_of_range(F.col(column), lo=0, max_bad=max_bad, name=name or f"negative_{column}", max_share=max_share)


def ratio_identity(value: str, num: str, den: str, tol: float = 1e-6, name: str = "ratio_identity") -> Rule:
    """Where ``den > 0``, ``value`` equals ``num / den`` within ``tol``."""
    ratio = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    bad = (F.col(den) > 0) & (F.abs(F.col(value).cast("double") - ratio) > tol)
    return Rule(name, F.count_if(F.coalesce(bad, F.lit(False))), 0)


def pattern(column: str, regex: str, name: str | None = None) -> Rule:
    """Values fully matching ``regex``; NULL counts as invalid."""
    ok = F.coalesce(F.col(column).rlike(rf"\A(?:{regex})\z"), F.lit(False))
    return Rule(name or f"pattern_{column}", F.count_if(~ok), 0)


def pattern_offenders(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Distinct values of ``column`` that do not fully match ``regex`` (NULL included)."""
    ok = F.coalesce(F.col(column).rlike(rf"\A(?:{regex})\z"), F.lit(False))
    return df.where(~ok).select(column).distinct()


def identity_offenders(df: DataFrame, key: str, value: str, num: str, den: str, tol: float = 1e-6) -> DataFrame:
    """Keys of rows breaking ``value = num / den`` (where ``den > 0``); limit it for examples."""
    ratio = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    bad = (F.col(den) > 0) & (F.abs(F.col(value).cast("double") - ratio) > tol)
    return df.where(F.coalesce(bad, F.lit(False))).select(key, value, num, den)


def allowed_values(column: str, values: Sequence, name: str | None = None) -> Rule:
    """Values within a set; NULL is a violation."""
    ok = F.coalesce(F.col(column).isin(*values), F.lit(False))
    return Rule(name or f"allowed_{column}", F.count_if(~ok), 0)


def null_cells(df: DataFrame, name: str = "null_cells") -> Rule:
    """NULL (or NaN, for floating columns) cells over all columns."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        bad = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(c)
        parts.append(F.count_if(bad))
    total = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        total = total + p
    return Rule(name, total, 0)


def class_count(label: str, expected: int = 2, name: str = "label_balance") -> Rule:
    """Number of distinct non-NULL classes present."""
    return Rule(name, F.count_distinct(label), expected)
