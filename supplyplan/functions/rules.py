"""Ordered rule lists compiled to one ``CASE`` expression.

Planning rules come in two flavours: first-match lists (SQL ``CASE``) and
last-match lists (a series of masked overwrites, where a later rule wins).
Both compile to a single ``when`` chain, so a rule list costs one expression
evaluation per row instead of one pass per rule. A rule whose inputs are
null does not match, because a null condition is not true.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A condition and the label it assigns."""

    condition: Column
    label: object


def match_rules(rules: Sequence[Rule], default, mode: Literal["first", "last"]) -> Column:
    """Label of the first (or last) rule whose condition is true, else ``default``."""
    if mode not in ("first", "last"):
        raise ValueError("mode must be 'first' or 'last'")
    ordered = list(rules) if mode == "first" else list(reversed(rules))
    default_col = default if isinstance(default, Column) else F.lit(default)
    if not ordered:
        return default_col
    expr = None
    for rule in ordered:
        label = rule.label if isinstance(rule.label, Column) else F.lit(rule.label)
        cond = F.coalesce(rule.condition, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default_col)
