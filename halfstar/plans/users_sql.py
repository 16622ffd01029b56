"""DuckDB reference queries for the per-user jobs."""

from halfstar.operators.smoothing_sql import loess_cte
from halfstar.plans.inputs_sql import (
    SHAPE_STATS_EXPRS,
    USER_MEANS_CTE,
    histogram_query,
    utc_time,
    utc_year,
)

TENURE_CTE = """
tenure AS (
    SELECT *, sqrt((rated_epoch - first_epoch) / 86400) AS sqrt_days
    FROM (SELECT *, min(rated_epoch) OVER (PARTITION BY user_id) AS first_epoch FROM ratings)
)"""


def _drift_query(condition: str) -> str:
    return f"""
WITH {TENURE_CTE},
points AS (
    SELECT user_id AS curve, rated_epoch, sqrt_days AS x, count(*) AS n, avg(rating) AS y
    FROM tenure WHERE rated_epoch IS NOT NULL AND {condition} GROUP BY ALL
),
{loess_cte(1, 2)}
SELECT curve AS user_id, rated_epoch, n, x AS sqrt_days, smooth FROM points JOIN smoothed USING (curve, x)"""


DISTINCT_USERS = "SELECT DISTINCT user_id FROM ratings"

USER_SUMMARY = f"""
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       {utc_time("min(rated_epoch)")} AS first_rated_at
FROM ratings GROUP BY user_id"""

MOST_ACTIVE_USERS = f"""
WITH {USER_MEANS_CTE} SELECT row_number() OVER (ORDER BY n DESC, user_id) AS place, user_id, n FROM user_means"""

USER_ACTIVITY_DISTRIBUTION = f"""
WITH {USER_MEANS_CTE}
SELECT n AS n_ratings, count(*) AS n_users, (row_number() OVER (ORDER BY count(*) DESC, n))::INTEGER AS commonest_place
FROM user_means GROUP BY n"""

USER_MEAN_HISTOGRAM = histogram_query(
    f"WITH {USER_MEANS_CTE} SELECT mean_rating AS x FROM user_means", 30, density=True
)

USER_MEAN_NORMAL_CURVE = f"""
WITH {USER_MEANS_CTE},
fit AS (
    SELECT avg(mean_rating) AS m, stddev_samp(mean_rating) AS s, min(mean_rating) AS lo, max(mean_rating) AS hi
    FROM user_means
)
SELECT point_no, lo + point_no * (hi - lo) / 100 AS x,
       exp(-(x - m) * (x - m) / (2 * s * s)) / s / sqrt(2 * pi()) AS density
FROM (SELECT *, unnest(range(101))::INTEGER AS point_no FROM fit WHERE lo < hi)"""

USER_MEAN_MOMENTS = f"""
WITH {USER_MEANS_CTE}
SELECT count(*) AS n, avg(x) AS mean_of_means, {SHAPE_STATS_EXPRS}
FROM (SELECT mean_rating AS x, mean_rating - avg(mean_rating) OVER () AS d FROM user_means)"""

USER_TENURE = f"""
WITH {TENURE_CTE}
SELECT user_id, item_id, rating, rated_epoch, {utc_time("first_epoch")} AS first_rated_at, sqrt_days FROM tenure"""

COHORT_TENURE_PROFILE = f"""
WITH {TENURE_CTE}
SELECT {utc_year("first_epoch")} AS cohort_year, floor(sqrt_days)::INTEGER AS tenure_step,
       count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM tenure WHERE rated_epoch IS NOT NULL GROUP BY 1, 2"""

TOP_USER_RATING_DRIFT = _drift_query(
    "user_id IN (SELECT user_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2)"
)

ALL_USER_RATING_DRIFT = _drift_query("true")
