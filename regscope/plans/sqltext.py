"""Rendering of SQL texts that state a job's result for DuckDB."""

from __future__ import annotations

from collections.abc import Mapping
from string import Template

from .. import ATTRIBUTES


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def render(template: str, criteria: Mapping[str, str | None] | None = None, **params) -> str:
    """Fill ``$name`` placeholders; ``criteria`` fills one per attribute ('' when blank)."""
    values = {a: sql_literal((criteria or {}).get(a) or "") for a in ATTRIBUTES}
    values.update({k: sql_literal(v) for k, v in params.items()})
    return Template(template).substitute(values)
