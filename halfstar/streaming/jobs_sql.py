"""DuckDB SQL equivalents of the streaming jobs, computing each final table in one batch over the full input."""

from halfstar.plans.ingest_sql import VALIDATED_LINES_CTES
from halfstar.plans.inputs_sql import (
    FILM_GENRES_CTE,
    VALID_EVENTS_CTE,
    bias_model_ctes,
    utc_time,
)

_ARRIVAL_DATE_EXPR = "make_timestamp(epoch_us(received_at))::DATE"

STREAM_LOAD_RATINGS = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, user_id, item_id, rating, rated_epoch FROM judged_lines WHERE verdict = 'ok'"""

STREAM_UPSERT_RATINGS = f"""
WITH {VALID_EVENTS_CTE}
SELECT *
FROM (
    SELECT *, NULL::BIGINT AS event_id FROM ratings
    UNION ALL SELECT user_id, item_id, rating, rated_epoch, event_id FROM valid_events
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_epoch DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
)"""

STREAM_ITEM_STATS = f"""
WITH {VALID_EVENTS_CTE}
SELECT item_id, title, count(*) AS n, avg(rating) AS mean_rating, count(*) >= 20 AS supported
FROM valid_events LEFT JOIN catalogue USING (item_id)
GROUP BY item_id, title"""

STREAM_DAILY_VOLUME = f"""
WITH {VALID_EVENTS_CTE}
SELECT {utc_time("rated_epoch")}::DATE AS rate_date, count(*) AS n, avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(received_at) > (rated_epoch + 86400) * 1000000) AS n_late
FROM valid_events WHERE rated_epoch IS NOT NULL
GROUP BY 1"""

STREAM_GENRE_WINDOWS = f"""
WITH {VALID_EVENTS_CTE}, {FILM_GENRES_CTE}
SELECT {_ARRIVAL_DATE_EXPR} - age AS window_start, genre, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT *, unnest(range(7))::INTEGER AS age FROM valid_events) JOIN film_genres USING (item_id)
GROUP BY 1, 2"""

STREAM_USER_EFFECTS = f"""
WITH {VALID_EVENTS_CTE}, {bias_model_ctes()}
SELECT user_id, count(event_id) AS n_new, count(*) AS n, sum(rating - mu - b_i) / (count(*) + 4.775) AS b_u
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM valid_events) JOIN item_bias USING (item_id)
GROUP BY user_id HAVING n_new > 0"""

STREAM_DAILY_RMSE = f"""
WITH {VALID_EVENTS_CTE}, {bias_model_ctes()}
SELECT {_ARRIVAL_DATE_EXPR} AS arrival_date, count(b_i + b_u) AS n_scored, count(*) - count(b_i + b_u) AS n_unscored,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse,
       sqrt(avg((rating - mu) ^ 2) FILTER (b_u IS NOT NULL)) AS naive_rmse
FROM valid_events LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id)
GROUP BY 1"""
