"""DuckDB reference queries for the genre jobs."""

from halfstar.operators.smoothing_sql import loess_cte
from halfstar.plans.inputs_sql import FILM_GENRES_CTE, ITEM_MEANS_CTE, utc_year

_BOX_STATS_CTES = f"""
{FILM_GENRES_CTE},
genre_ratings AS (SELECT genre, rating FROM ratings JOIN film_genres USING (item_id)),
boxes AS (
    SELECT genre, quantile_cont(rating, 0.25) AS q1, median(rating) AS median_rating, quantile_cont(rating, 0.75) AS q3
    FROM genre_ratings GROUP BY genre
),
boxed AS (
    SELECT *, rating BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM genre_ratings JOIN boxes USING (genre)
)"""

GENRE_VOCABULARY = f"""
WITH {FILM_GENRES_CTE}
SELECT genre, count(*) AS n_items FROM film_genres SEMI JOIN ratings USING (item_id) GROUP BY genre"""

GENRE_STATS = f"""
WITH {FILM_GENRES_CTE}
SELECT genre, count(*) AS n, avg(rating) AS mean_rating FROM ratings JOIN film_genres USING (item_id) GROUP BY genre"""

RATINGS_BY_GENRE = """
SELECT ratings.*, unnest(coalesce(string_split(genres, '|'), [NULL])) AS genre
FROM ratings LEFT JOIN catalogue USING (item_id)"""

RATINGS_BY_GENRE_SEARCH = f"""
SELECT ratings.*, genre
FROM ratings JOIN catalogue USING (item_id) JOIN ({GENRE_VOCABULARY}) ON contains(genres, genre)"""

GENRE_SEARCH_STATS = f"""
SELECT genre, count(*) AS n, avg(rating) AS mean_rating FROM ({RATINGS_BY_GENRE_SEARCH}) GROUP BY genre"""

GENRE_POPULARITY_SMOOTH = f"""
WITH stats AS (SELECT * FROM ({GENRE_STATS}) WHERE genre <> '(no genres listed)'),
points AS (SELECT 0 AS curve, stats.n::DOUBLE AS x, count(*) AS n, avg(mean_rating) AS y FROM stats GROUP BY 1, 2),
{loess_cte(4, 5)}
SELECT genre, n, mean_rating, smooth FROM stats JOIN smoothed ON x = n"""

GENRE_BOX_STATS = f"""
WITH {_BOX_STATS_CTES}
SELECT genre, (row_number() OVER (ORDER BY sum(rating) / count(*), genre))::INTEGER AS place, count(*) AS n,
       min(rating) FILTER (inside) AS whisker_lo, q1, median_rating, q3, max(rating) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers, avg(rating) AS mean_rating,
       (SELECT avg(rating) FROM ratings) AS global_mean
FROM boxed GROUP BY genre, q1, median_rating, q3"""

GENRE_BOX_OUTLIERS = f"WITH {_BOX_STATS_CTES} SELECT genre, rating, count(*) AS n FROM boxed WHERE NOT inside GROUP BY ALL"

GENRE_LEADERBOARDS = f"""
WITH {FILM_GENRES_CTE}, {ITEM_MEANS_CTE}
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, item_id))::INTEGER AS place,
       item_id, title, mean_rating, n
FROM item_means JOIN film_genres USING (item_id) JOIN catalogue USING (item_id)
WHERE n >= 20
QUALIFY place <= 10"""

GENRE_VOLUME_TRENDS = f"""
WITH {FILM_GENRES_CTE},
dated AS (SELECT *, {utc_year()} AS rate_year FROM ratings),
volumes AS (
    SELECT genre, rate_year, count(*) AS n, avg(rating) AS mean_rating
    FROM dated JOIN film_genres USING (item_id)
    WHERE rate_year > (SELECT min(rate_year) FROM dated) AND rate_year < (SELECT max(rate_year) FROM dated)
    GROUP BY ALL
),
lines AS (
    SELECT genre, regr_slope(n, rate_year) AS slope, regr_intercept(n, rate_year) AS intercept
    FROM volumes GROUP BY genre HAVING count(*) > 1
)
SELECT volumes.*, slope, intercept + slope * rate_year AS fitted FROM volumes LEFT JOIN lines USING (genre)"""

GENRE_REGEX_FILTER = """
SELECT pattern_no, ratings.*, genres
FROM ratings JOIN catalogue USING (item_id)
JOIN (
    VALUES (1, 'Opera|Noir'), (2, '(^|[|])Opera([|]|$)'), (3, '[Ff]arce.*Quest'), (4, '^[^|]*$'),
           (5, '(no genres listed)')
) patterns(pattern_no, pattern) ON regexp_matches(genres, pattern, 's')"""
