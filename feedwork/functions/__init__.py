"""Column expressions used by the operators and jobs."""

from feedwork.functions.aggregates import has_nan, merge_nan_min, nan_min
from feedwork.functions.casefold import equals_ignore_case, ignore_case_pattern
from feedwork.functions.lines import parse_reading, parse_sale

__all__ = [
    "has_nan", "merge_nan_min", "nan_min",
    "equals_ignore_case", "ignore_case_pattern",
    "parse_reading", "parse_sale",
    
]
