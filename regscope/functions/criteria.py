"""Search criteria: validation, predicates and the filled-inputs mask.

A criterion that is missing, NULL or '' is blank and constrains nothing.
Non-blank criteria combine with AND. An exact criterion equals the stored
attribute (case, white space and Unicode kept); a ``contains`` criterion is a
case-insensitive literal substring. A NULL attribute never matches.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import ATTRIBUTES

# Bit of each attribute in a criteria mask.
MASK_BITS = {"mit_number": 1, "mit_title": 2, "mit_notation": 4, "mi_modification": 8}

MATCH_MODES = ("exact", "contains")


def normalize_criteria(criteria: Mapping[str, str | None] | None, attrs=ATTRIBUTES) -> dict[str, str]:
    """The non-blank criteria; raises ``ValueError`` for a name outside ``attrs``."""
    criteria = dict(criteria or {})
    unknown = sorted(set(criteria) - set(attrs))
    if unknown:
        raise ValueError(f"unknown search attribute(s): {', '.join(unknown)}")
    for name, value in criteria.items():
        if value is not None and not isinstance(value, str):
            raise ValueError(f"criterion {name} must be a string, got {type(value).__name__}")
    return {name: value for name, value in criteria.items() if value not in (None, "")}


def contains_ci(attr: Column, text: Column) -> Column:
    """lower(attr) contains lower(text) literally; NULL attributes give NULL."""
    return F.instr(F.lower(attr), F.lower(text)) > 0


def criteria_predicate(criteria: Mapping[str, str], match: str = "exact") -> Column | None:
    """AND of the criteria, or None when every criterion is blank."""
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}")
    terms = []
    for name, value in criteria.items():
        if match == "exact":
            terms.append(F.col(name) == F.lit(value))
        else:
            terms.append(contains_ci(F.col(name), F.lit(value)))
    return reduce(lambda a, b: a & b, terms) if terms else None


def mask_expr(attrs=ATTRIBUTES) -> Column:
    """Sum of the bits of the attributes whose column is not ''."""
    return reduce(lambda a, b: a + b,
                  [F.when(F.col(a) != "", F.lit(MASK_BITS[a])).otherwise(F.lit(0)) for a in attrs]).cast("int")
