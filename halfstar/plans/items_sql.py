"""DuckDB reference queries for the item-level jobs."""

from halfstar.plans.inputs_sql import ITEM_MEANS_CTE, SHAPE_STATS_EXPRS, histogram_query


def _leaderboards_query(min_count: int) -> str:
    return f"""
WITH {ITEM_MEANS_CTE}
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY direction * mean_rating, item_id))::INTEGER AS place,
       item_id, title, mean_rating, n
FROM (SELECT *, unnest(['best', 'worst']) AS board, unnest([-1, 1]) AS direction FROM item_means)
LEFT JOIN catalogue USING (item_id)
WHERE n >= {min_count}
QUALIFY place <= 10"""


RATED_TITLES = (
    "SELECT DISTINCT item_id, title FROM ratings LEFT JOIN catalogue USING (item_id)"
)

ITEM_RATING_MOMENTS = f"""
SELECT item_id, count(*) AS n, avg(x) AS mean_rating, median(x) AS median_rating,
       first(x ORDER BY frequency DESC, x) AS mode_rating, {SHAPE_STATS_EXPRS}
FROM (
    SELECT item_id, rating AS x, rating - avg(rating) OVER (PARTITION BY item_id) AS d,
           count(*) OVER (PARTITION BY item_id, rating) AS frequency
    FROM ratings
)
GROUP BY item_id"""

ITEM_POPULARITY_HISTOGRAM = histogram_query(
    "SELECT count(*) AS x FROM ratings GROUP BY item_id", 50
)

ITEM_POPULARITY_LOG_HISTOGRAM = histogram_query(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY item_id", 200, edge="pow(10, {})"
)

ITEM_ACTIVITY_DISTRIBUTION = f"""
WITH {ITEM_MEANS_CTE}
SELECT n AS n_ratings, count(*) AS n_items,
       (row_number() OVER (ORDER BY n))::INTEGER AS lowest_place,
       (row_number() OVER (ORDER BY count(*) DESC, n))::INTEGER AS commonest_place
FROM item_means GROUP BY n"""

MOST_RATED_ITEMS = f"""
WITH {ITEM_MEANS_CTE}
SELECT (row_number() OVER (ORDER BY n DESC, item_id))::INTEGER AS place, item_id, title, n
FROM item_means LEFT JOIN catalogue USING (item_id)
QUALIFY place <= 10"""

APPROX_BLOCKBUSTERS = f"""
WITH {ITEM_MEANS_CTE}
SELECT item_id, n AS approx_n, (sum(n) OVER ())::BIGINT AS n_total FROM item_means QUALIFY 200 * n >= n_total"""

BEST_AND_WORST_ITEMS = _leaderboards_query(1)

BEST_AND_WORST_ITEMS_SUPPORTED = _leaderboards_query(20)

RATING_BY_POPULARITY_BAND = f"""
WITH {ITEM_MEANS_CTE}
SELECT length(n::VARCHAR)::INTEGER AS band, count(*) AS n_items, sum(n)::BIGINT AS n_ratings,
       avg(mean_rating) AS mean_of_means, stddev_samp(mean_rating) AS sd_of_means,
       count(*) FILTER (mean_rating < (SELECT sum(rating) / count(*) FROM ratings)) AS n_below
FROM item_means GROUP BY 1"""
