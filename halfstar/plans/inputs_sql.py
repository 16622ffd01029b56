"""SQL fragments shared by the DuckDB reference queries. Each input table is a view of the same name."""

PROD_YEAR_EXPR = (
    r"try_cast(nullif(regexp_extract(title, '(?s)([0-9]{4}).$', 1), '') AS INTEGER)"
)

FILM_GENRES_CTE = """
film_genres AS (
    SELECT DISTINCT item_id, genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM catalogue)
    WHERE genre <> ''
)"""

ITEM_MEANS_CTE = """
item_means AS (SELECT item_id, count(*) AS n, sum(rating) / count(*) AS mean_rating FROM ratings GROUP BY 1)"""

USER_MEANS_CTE = """
user_means AS (SELECT user_id, count(*) AS n, sum(rating) / count(*) AS mean_rating FROM ratings GROUP BY 1)"""

VALID_EVENTS_CTE = """
valid_events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
)"""


def utc_time(epoch: str) -> str:
    """Return a SQL expression that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp({epoch} * 1000000)"


def utc_year(epoch: str = "rated_epoch") -> str:
    """Return a SQL expression that extracts the UTC year from epoch seconds."""
    return f"year({utc_time(epoch)})::INTEGER"


def bias_model_ctes(train_table: str = "ratings", lam: str = "4.775::DOUBLE") -> str:
    """Build the CTEs ``item_bias(item_id, mu, n_item, b_i)`` and ``user_bias(user_id, n_user, b_u)``."""
    return f"""
item_bias AS (
    SELECT item_id, mu, count(*) AS n_item, (sum(rating) - count(*) * mu) / (count(*) + {lam}) AS b_i
    FROM (SELECT *, (SELECT sum(rating) / count(*) FROM {train_table}) AS mu FROM {train_table})
    GROUP BY item_id, mu
),
user_bias AS (
    SELECT user_id, count(*) AS n_user, sum(rating - mu - b_i) / (count(*) + {lam}) AS b_u
    FROM {train_table} JOIN item_bias USING (item_id)
    GROUP BY user_id
)"""


def histogram_query(
    source_query: str, bins: int, edge: str = "{}", density: bool = False
) -> str:
    """Build a complete query for the histogram of column ``x`` in ``source_query``."""
    lo, hi = (
        edge.format(
            f"CASE WHEN width = 0 THEN least_x ELSE (bin {sign} 0.5) * width END"
        )
        for sign in "-+"
    )
    return f"""
WITH measured AS (
    SELECT x, min(x) OVER () AS least_x, (max(x) OVER () - min(x) OVER ()) / {bins - 1} AS width
    FROM (SELECT x::DOUBLE AS x FROM ({source_query}) WHERE x IS NOT NULL)
),
counted AS (
    SELECT CASE WHEN width = 0 THEN 0
                ELSE greatest(ceil(x / width - 0.5 - 1e-8), floor(least_x / width + 0.5 + 1e-8))
           END::BIGINT AS bin,
           least_x, width, count(*) AS found
    FROM measured GROUP BY ALL
),
bins AS (SELECT least_x, width, unnest(range(min(bin), max(bin) + 1)) AS bin FROM counted GROUP BY least_x, width)
SELECT bin, {lo} AS lo, {hi} AS hi, coalesce(found, 0) AS n
       {", coalesce(found, 0) / nullif(sum(found) OVER () * width, 0) AS density" if density else ""}
FROM bins LEFT JOIN counted USING (bin, least_x, width)"""


# Standard deviation, skewness and kurtosis of column ``x``. Requires ``d``, the deviation of ``x`` from its mean.
SHAPE_STATS_EXPRS = """
    stddev_samp(x) AS sd,
    CASE WHEN min(x) < max(x) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
    CASE WHEN min(x) < max(x) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 END AS kurtosis"""

# Five-number summary and mean of column ``x``.
SUMMARY_STATS_EXPRS = """
    min(x::DOUBLE) AS min_value, quantile_cont(x::DOUBLE, 0.25) AS q1, quantile_cont(x::DOUBLE, 0.5) AS median_value,
    avg(x::DOUBLE) AS mean_value, quantile_cont(x::DOUBLE, 0.75) AS q3, max(x::DOUBLE) AS max_value"""
