"""Text folding and white-space tests used by the profiling jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (Java regex syntax).
_WS = r"\p{IsWhite_Space}"
_WS_RUN = _WS + "+"


def fold_yo(text: Column) -> Column:
    """Lower case with 'ё' written as 'е'."""
    return F.translate(F.lower(text), "ё", "е")


def normalize_title(text: Column) -> Column:
    """fold_yo, trimmed, inner white-space runs made one space."""
    folded = fold_yo(text)
    trimmed = F.regexp_replace(folded, f"^{_WS_RUN}|{_WS_RUN}$", "")
    return F.regexp_replace(trimmed, _WS_RUN, " ")


def is_blank_only(text: Column) -> Column:
    """Non-empty and made of white space only."""
    return (F.length(text) > 0) & text.rlike(f"^{_WS_RUN}$")


def is_padded(text: Column) -> Column:
    """Has a non-white-space character and starts or ends with white space."""
    return text.rlike(r"\P{IsWhite_Space}") & text.rlike(f"^{_WS}|{_WS}$")


def has_text(text: Column) -> Column:
    """Has a character other than white space; NULL for NULL."""
    return text.rlike(r"\P{IsWhite_Space}")


def without_spaces_and_dashes(text: Column) -> Column:
    return F.regexp_replace(text, rf"[{_WS}-]+", "")
