"""Normalization of user-entered text. Trimming removes only U+0020, so tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName


def upper_key(text: ColumnOrName) -> Column:
    """Trim and uppercase text to build the match key for places, names and emails."""
    return F.upper(F.trim(text))


def normalize_search_term(text: ColumnOrName) -> Column:
    """Trim and lowercase a search term for comparison."""
    return F.lower(F.trim(text))


def title_key(text: ColumnOrName) -> Column:
    """Trimmed and title-cased, with words split at spaces only (``Winston-salem``)."""
    return F.initcap(F.trim(text))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the raw first and last names with a space; null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def distinct_tags(tags: ColumnOrName) -> Column:
    """Trim and deduplicate an array of tags, dropping null and empty entries."""
    trimmed = F.transform(tags, lambda tag: F.trim(tag))
    return F.array_distinct(F.filter(trimmed, lambda tag: tag != ""))
