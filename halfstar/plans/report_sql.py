"""DuckDB reference query for the report's headline metrics."""

from halfstar.plans.overview_sql import DATASET_COUNTS, DATE_RANGES

EXPLORATION_REPORT = f"""
SELECT *
FROM ({DATASET_COUNTS})
POSITIONAL JOIN ({DATE_RANGES})
POSITIONAL JOIN (SELECT avg(rating) AS mean_rating, median(rating) AS median_rating FROM ratings)"""
