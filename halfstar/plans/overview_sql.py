"""DuckDB reference queries for the overview jobs."""

from halfstar.plans.inputs_sql import (
    PROD_YEAR_EXPR,
    SHAPE_STATS_EXPRS,
    SUMMARY_STATS_EXPRS,
    histogram_query,
    utc_time,
)

_COLUMN_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "rated_epoch": "bigint",
    "title": "string",
    "genres": "string",
}

DATASET_COUNTS = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM ratings"""

DATE_RANGES = f"""
SELECT min({PROD_YEAR_EXPR}) AS from_year, max({PROD_YEAR_EXPR}) AS to_year,
       {utc_time("min(rated_epoch)")} AS first_rated_at, {utc_time("max(rated_epoch)")} AS last_rated_at
FROM ratings LEFT JOIN catalogue USING (item_id)"""

TABLE_STRUCTURE = " UNION ALL ".join(
    f"""
SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
       count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct
FROM ratings LEFT JOIN catalogue USING (item_id)"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
)

TITLE_PREVIEW = """
SELECT (row_number() OVER (ORDER BY user_id, item_id, rated_epoch NULLS LAST, rating))::INTEGER AS place,
       user_id, item_id, rating, title
FROM ratings LEFT JOIN catalogue USING (item_id)
QUALIFY place <= 6"""

COLUMN_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {SUMMARY_STATS_EXPRS}, count(*) - count(x) AS n_null
FROM (SELECT {name} AS x FROM ratings)"""
    for name in ("user_id", "item_id", "rating", "rated_epoch")
)

RATING_LEVELS = """
SELECT (row_number() OVER (ORDER BY rating))::INTEGER AS place, rating, count(*) AS n FROM ratings GROUP BY rating"""

RATING_MOMENTS = f"""
SELECT count(*) AS n, avg(x) AS mean_rating, median(x) AS median_rating,
       (SELECT rating FROM ratings GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS mode_rating, {SHAPE_STATS_EXPRS}
FROM (SELECT rating AS x, rating - avg(rating) OVER () AS d FROM ratings)"""

RATING_HISTOGRAM = histogram_query("SELECT rating AS x FROM ratings", 10)

ROUNDED_RATING_HISTOGRAM = histogram_query(
    "SELECT round_even(rating, 0) AS x FROM ratings", 5
)
