"""Case-blind string equality, character by character.

Two strings are equal ignoring case when they have the same length and each
pair of characters is equal, or has equal single-character upper-case forms,
or equal single-character lower-case forms. This is the per-character rule
of Java's ``equalsIgnoreCase``; it differs from comparing ``lower(a)`` with
``lower(b)``: dotless ``ı`` matches ``i`` (both upper-case to ``I``), and
characters whose case mapping is several characters long match only
themselves.

Because the names compared against are known when the plan is built, each
name is compiled into an anchored regular expression with one character
class per position. ``rlike`` then runs inside the JVM with no Python in the
row path.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _simple_upper(ch: str) -> str:
    up = ch.upper()
    return up if len(up) == 1 else ch


# Python exposes full case mappings only. Where a character's full lower-case
# form is several characters but its simple (one-character) form differs from
# the character itself, the simple form is listed here: U+0130 LATIN CAPITAL
# LETTER I WITH DOT ABOVE lower-cases to "i".
_SIMPLE_LOWER_OVERRIDES = {"\u0130": "i"}


def _simple_lower(ch: str) -> str:
    if ch in _SIMPLE_LOWER_OVERRIDES:
        return _SIMPLE_LOWER_OVERRIDES[ch]
    low = ch.lower()
    return low if len(low) == 1 else ch


@lru_cache(maxsize=1)
def _case_classes() -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """Map each single-character upper / lower form to the code points that
    have it."""
    by_upper: dict[str, list[str]] = {}
    by_lower: dict[str, list[str]] = {}
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        up, low = _simple_upper(ch), _simple_lower(ch)
        if up != ch:
            by_upper.setdefault(up, []).append(ch)
        if low != ch:
            by_lower.setdefault(low, []).append(ch)
    return by_upper, by_lower


@lru_cache(maxsize=4096)
def case_variants(ch: str) -> frozenset[str]:
    """Every character equal to ``ch`` ignoring case, ``ch`` included."""
    by_upper, by_lower = _case_classes()
    up, low = _simple_upper(ch), _simple_lower(ch)
    out = {ch, up, low}
    out.update(by_upper.get(up, ()))
    out.update(by_lower.get(low, ()))
    # keep only those that really satisfy the rule against ch
    return frozenset(c for c in out
                     if c == ch or _simple_upper(c) == up or _simple_lower(c) == low)


def _java_class_member(ch: str) -> str:
    cp = ord(ch)
    return f"\\x{{{cp:X}}}"


def ignore_case_pattern(name: str) -> str:
    """An anchored Java regular expression matching exactly the strings equal
    to ``name`` ignoring case."""
    parts = []
    for ch in name:
        members = "".join(_java_class_member(c) for c in sorted(case_variants(ch)))
        parts.append(f"[{members}]")
    return r"\A" + "".join(parts) + r"\z"


def equals_ignore_case(col: Column | str, name: str) -> Column:
    """True when ``col`` equals ``name`` ignoring case (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ignore_case_pattern(name))


def python_equals_ignore_case(a: str | None, b: str | None) -> bool:
    """The same rule in plain Python, for checking the compiled patterns."""
    if a is None or b is None or len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if _simple_upper(x) == _simple_upper(y):
            continue
        if _simple_lower(x) == _simple_lower(y):
            continue
        return False
    return True


__all__ = ["equals_ignore_case", "ignore_case_pattern", "case_variants",
           "python_equals_ignore_case"]
