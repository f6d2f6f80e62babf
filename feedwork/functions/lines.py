"""Parsing of the two comma-separated feeds into typed columns.

Both parsers are pure column expressions, so a feed is parsed in the same
whole-stage-generated pass that reads it, and the same expression serves
batch and streaming plans.

A line's shape is checked with one anchored regular expression over the
whole line; the fields are then cut with ``split`` and cast. That is several
times cheaper than checking each field with its own expression, and it lets
a filter on validity stay cheap when the optimizer copies it next to the
projection of the fields. Range checks (32 or 64 bits) are left to
``try_cast``, which turns an out-of-range number into null.

Integer fields are an optional sign and ASCII digits with nothing else;
Spark's own cast would also accept surrounding spaces, which the shape
expressions rule out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (\z: no trailing newline).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# A decimal number with optional sign, point and exponent, or NaN / Infinity.
DECIMAL_NUMBER = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
# Characters up to U+0020, stripped from both ends of a reading value.
BLANKS = "".join(chr(c) for c in range(0x21))

# store,amount[,anything]: the amount is signed ASCII digits.
SALE_LINE = r"(?s)\A[^,]*,[+-]?[0-9]+(,.*)?\z"
# sensor,seconds,value[,anything]: seconds are signed ASCII digits; the value
# is a decimal number, NaN or Infinity, with blanks allowed around it.
READING_LINE = (r"(?s)\A[^,]*,[+-]?[0-9]+,[\x00-\x20]*" + DECIMAL_NUMBER
                + r"[\x00-\x20]*(,.*)?\z")

# Timestamps count microseconds in 64 bits.
LAST_SECOND = 2**63 // 1_000_000 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(line: Column | str) -> Column:
    return F.split(_col(line), ",", -1)


# -- sales ------------------------------------------------------------------

def sale_store(line: Column | str) -> Column:
    return F.get(_parts(line), 0)


def sale_amount(line: Column | str) -> Column:
    """The amount of a well-shaped line (null when out of 32-bit range)."""
    return F.get(_parts(line), 1).try_cast("int")


def sale_seq(line: Column | str) -> Column:
    """The sequence number, or null when the third field is absent or not a
    64-bit integer."""
    field = F.get(_parts(line), 2)
    return F.when(field.rlike(SIGNED_DIGITS), field.try_cast("bigint"))


def sale_is_valid(line: Column | str) -> Column:
    """True when the line is ``store,amount[,...]`` with a 32-bit amount."""
    line = _col(line)
    return F.coalesce(line.rlike(SALE_LINE) & sale_amount(line).isNotNull(), F.lit(False))


def parse_sale(line: Column | str) -> Column:
    """``struct<store string, amount int, seq bigint, valid boolean>``; the
    typed fields are null on invalid lines."""
    valid = sale_is_valid(line)
    return F.struct(
        F.when(valid, sale_store(line)).alias("store"),
        F.when(valid, sale_amount(line)).alias("amount"),
        F.when(valid, sale_seq(line)).alias("seq"),
        valid.alias("valid"),
    )


# -- readings ---------------------------------------------------------------

def reading_sensor(line: Column | str) -> Column:
    return F.get(_parts(line), 0)


def reading_seconds(line: Column | str) -> Column:
    """Epoch seconds of a well-shaped line (null when out of 64-bit range)."""
    return F.get(_parts(line), 1).try_cast("bigint")


def reading_value(line: Column | str) -> Column:
    """The value of a well-shaped line, stripped of blanks at both ends."""
    return F.trim(F.get(_parts(line), 2), F.lit(BLANKS)).try_cast("double")


def reading_is_valid(line: Column | str) -> Column:
    """True when the line is ``sensor,seconds,value[,...]`` with 64-bit
    seconds and a decimal, NaN or Infinity value."""
    line = _col(line)
    return F.coalesce(
        line.rlike(READING_LINE) & reading_seconds(line).isNotNull() & reading_value(line).isNotNull(),
        F.lit(False))


def parse_reading(line: Column | str) -> Column:
    """``struct<sensor_id string, ts_s bigint, value double, valid boolean>``;
    the typed fields are null on invalid lines."""
    valid = reading_is_valid(line)
    return F.struct(
        F.when(valid, reading_sensor(line)).alias("sensor_id"),
        F.when(valid, reading_seconds(line)).alias("ts_s"),
        F.when(valid, reading_value(line)).alias("value"),
        valid.alias("valid"),
    )


def event_time(seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp; null beyond what a timestamp can hold."""
    seconds = _col(seconds)
    return F.when(seconds.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))
