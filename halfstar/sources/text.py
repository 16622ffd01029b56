"""Parsers for ``::``-delimited text files with no header or quoting.

Rating lines are ``user_id::item_id::rating::rated_epoch`` and catalogue lines ``item_id::title::genres``.
The parsers accept any batch or streaming DataFrame with a ``raw_line`` column and never fail on a malformed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    size,
    split,
    substring_index,
    trim,
    when,
)

SEPARATOR = "::"

# Field validation patterns. Surrounding spaces are allowed; 18 digits always fit in a BIGINT.
_ID_PATTERN = r" *[0-9]{1,18} *"
_RATING_PATTERN = r" *0*(?:[1-5](?:\.0+)?|[0-4]\.50*) *"
_OPTIONAL_EPOCH_PATTERN = r" *+[0-9]{0,18} *"
_RATING_LINE_PATTERN = SEPARATOR.join(
    [_ID_PATTERN, _ID_PATTERN, _RATING_PATTERN, _OPTIONAL_EPOCH_PATTERN]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``file_name, raw_line``. Large files are split across partitions."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS raw_line"
    )


def classify_rating_line() -> Column:
    """Classify ``raw_line`` as 'ok' or by its first validation error.

    The errors, in order, are 'blank', 'field_count', 'bad_id', 'bad_rating' and 'bad_time'.
    """
    fields = split("raw_line", SEPARATOR)
    return (
        when(is_valid_rating_line(), "ok")
        .when(trim("raw_line") == "", "blank")
        .when(size(fields) != 4, "field_count")
        .when(
            ~(
                _matches_fully(get(fields, 0), _ID_PATTERN)
                & _matches_fully(get(fields, 1), _ID_PATTERN)
            ),
            "bad_id",
        )
        .when(~_matches_fully(get(fields, 2), _RATING_PATTERN), "bad_rating")
        .otherwise("bad_time")
    )


def is_valid_rating_line() -> Column:
    """Check whether ``raw_line`` has exactly four valid fields."""
    return _matches_fully(col("raw_line"), _RATING_LINE_PATTERN)


def parse_rating_fields() -> list[Column]:
    """Parse a valid ``raw_line`` into typed columns. An empty timestamp becomes null."""
    id_fields, value_fields = (
        f"substring_index(raw_line, '{SEPARATOR}', {count})" for count in (2, -2)
    )
    return [
        expr(
            f"try_cast(substring_index(raw_line, '{SEPARATOR}', 1) AS BIGINT) AS user_id"
        ),
        expr(
            f"try_cast(substring_index({id_fields}, '{SEPARATOR}', -1) AS BIGINT) AS item_id"
        ),
        expr(
            f"try_cast(substring_index({value_fields}, '{SEPARATOR}', 1) AS DOUBLE) AS rating"
        ),
        expr(
            f"try_cast(nullif(trim(substring_index(raw_line, '{SEPARATOR}', -1)), '') AS BIGINT) AS rated_epoch"
        ),
    ]


def parse_ratings(lines: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Parse the valid lines into typed rating columns, preceded by ``passthrough_cols``."""
    return lines.filter(is_valid_rating_line()).select(
        *passthrough_cols, *parse_rating_fields()
    )


def get_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_ratings`` drops, with the rejection reason in ``fault``."""
    return lines.filter(~is_valid_rating_line()).withColumn(
        "fault", classify_rating_line()
    )


def parse_catalogue(
    lines: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the lines with a valid ID into ``item_id, title, genres``, preceded by ``passthrough_cols``.

    Lines are split on the first two separators only, and missing fields default to an empty string.
    """
    split_lines = lines.filter(_has_item_id()).withColumn(
        "fields", split("raw_line", SEPARATOR, 3)
    )
    return split_lines.selectExpr(
        *passthrough_cols,
        "try_cast(fields[0] AS BIGINT) AS item_id",
        "coalesce(get(fields, 1), '') AS title",
        "coalesce(get(fields, 2), '') AS genres",
    )


def get_rejected_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_catalogue`` drops, with the rejection reason in ``fault``."""
    return lines.filter(~_has_item_id()).selectExpr(
        "*", "IF(trim(raw_line) = '', 'blank', 'bad_id') AS fault"
    )


def _has_item_id() -> Column:
    return _matches_fully(substring_index("raw_line", SEPARATOR, 1), _ID_PATTERN)


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
