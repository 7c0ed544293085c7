"""User keys and title helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(name: Column) -> Column:
    """A user name with every character other than a letter, digit or '_' replaced by '_'."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}_]", "_")


def first_names(names: Column, k: int = 3) -> Column:
    """The first ``k`` names of a list joined by ', '."""
    return F.array_join(F.slice(names, 1, k), ", ")


def normalized_action(action: Column) -> Column:
    """Action kinds compare trimmed and lower-cased."""
    return F.lower(F.trim(action))
