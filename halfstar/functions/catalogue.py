"""Column expressions for the catalogue's title and genres strings. Values are not trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, split, substring, when

# Placeholder the catalogue uses for a film without genres.
NO_GENRES = "(no genres listed)"


def extract_release_year(title_col: str = "title") -> Column:
    """Extract the year from a title like ``Kiln (1997)``: four ASCII digits before the last character, else null."""
    digits = substring(title_col, -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))


def split_genres(genres_col: str = "genres") -> Column:
    """Split a ``|``-delimited genres string into an array, keeping empty and duplicate elements."""
    return split(genres_col, r"\|")


def distinct_genres(genres_col: str = "genres") -> Column:
    """Return the distinct, non-empty genres in a genres string."""
    return array_distinct(array_remove(split_genres(genres_col), ""))
