"""Key/value reshaping of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value(df: DataFrame, key: Column | str, value: Column | str, keep: list[str] | None = None) -> DataFrame:
    """``*keep, key, value``: attach a constant key (pass ``F.lit(...)``),
    move an existing column first as the key, or keep two fields. Order or
    time columns that a later step needs must be listed in ``keep``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*(keep or []), k.alias("key"), v.alias("value"))


def distinct_rows(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """The set of values of ``exprs`` over ``df``, compared by value (a null
    forms its own value). A partial/final aggregate: each task reduces its
    rows before the shuffle, so a value held by a third of all rows costs
    one row per task."""
    return df.select(*exprs).distinct()
