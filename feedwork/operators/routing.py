"""Routing records to named outputs.

A route is a column computed per row, so routing costs no shuffle: the
outputs are either filters on the column or one write partitioned by it
(one pass, many outputs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwork.functions.casefold import equals_ignore_case

# The three route names of the tag router and the outputs they lead to.
TAG_ROUTES = {"activityTag": "activity", "orderTag": "order", "customerTag": "customer"}


def route_column(tag: Column | str, routes: dict[str, str]) -> Column:
    """The route of the first name (in ``routes`` order) equal to ``tag``
    ignoring case; null when none matches."""
    expr = None
    for name, route in routes.items():
        cond = equals_ignore_case(tag, name)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr if expr is not None else F.lit(None).cast("string")


def route_by_tag(df: DataFrame, tag: str = "tag", routes: dict[str, str] | None = None,
                 out: str = "route") -> DataFrame:
    """Add the ``out`` column; unmatched rows keep a null route."""
    return df.withColumn(out, route_column(tag, routes or TAG_ROUTES))


def routed(df: DataFrame, out: str = "route") -> DataFrame:
    """Rows that some route takes."""
    return df.where(F.col(out).isNotNull())


def unrouted(df: DataFrame, out: str = "route") -> DataFrame:
    """Rows that no route takes."""
    return df.where(F.col(out).isNull())


def parity_label(value: Column | str, even: str = "even", odd: str = "odd") -> Column:
    """``even`` when the value is divisible by 2 (0 and negatives included),
    ``odd`` otherwise, null for null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull(), F.lit(None)).when(v % 2 == 0, F.lit(even)).otherwise(F.lit(odd))


def split_by_parity(df: DataFrame, value: str = "value", out: str = "output",
                    main: str = "main", even: str = "even", odd: str = "odd") -> DataFrame:
    """Every row on the ``main`` output plus a copy on the parity output.

    Done as one generator over each row (no union, no second scan): a row
    yields ``[main]`` or ``[main, parity]``.
    """
    parity = parity_label(value, even, odd)
    outputs = F.when(parity.isNull(), F.array(F.lit(main))).otherwise(F.array(F.lit(main), parity))
    return df.withColumn(out, F.explode(outputs))
