"""DuckDB reference queries for the holdout jobs."""

from halfstar.plans.inputs_sql import SUMMARY_STATS_EXPRS, VALID_EVENTS_CTE


def _holdout_ctes(name: str, source: str, first_draw: int, last_draw: int) -> str:
    """Return CTEs defining ``name``: each source row once per ``draw_no``, with ``stratum``, ``drawn`` and ``held``."""
    return f"""
{name}_strata AS (
    SELECT user_id, item_id, rating, rated_epoch, unnest(range({first_draw}, {last_draw + 1}))::INTEGER AS draw_no,
           greatest(1, len([b FOR b IN breaks IF b < rating]))::INTEGER AS stratum
    FROM (
        SELECT *, (SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) FROM {source}) AS breaks
        FROM {source}
    )
),
{name}_drawn AS (
    SELECT *, row_number() OVER (
                  PARTITION BY draw_no, stratum
                  ORDER BY md5(concat_ws('|', 1, draw_no, user_id, item_id, rated_epoch, trunc(2 * rating)::BIGINT)),
                           rating
              ) <= (count(*) OVER (PARTITION BY draw_no, stratum) + 9) // 10 AS drawn
    FROM {name}_strata
),
{name} AS MATERIALIZED (
    SELECT *, drawn AND bool_or(NOT drawn) OVER (PARTITION BY draw_no, user_id)
                    AND bool_or(NOT drawn) OVER (PARTITION BY draw_no, item_id) AS held
    FROM {name}_drawn
)"""


SPLIT_CTES = f"""
{_holdout_ctes("first_split", "ratings", 0, 0)},
sides AS (SELECT *, CASE WHEN held THEN 'validation' ELSE 'train' END AS split FROM first_split),
train AS (SELECT user_id, item_id, rating, rated_epoch FROM sides WHERE NOT held),
validation AS (SELECT user_id, item_id, rating, rated_epoch FROM sides WHERE held)"""

REPEATS_CTES = f"{SPLIT_CTES}, {_holdout_ctes('repeats', 'train', 1, 10)}"

HOLDOUT_SPLIT = f"""
WITH {SPLIT_CTES}
SELECT user_id, item_id, rating, rated_epoch, title, genres, stratum, drawn, split
FROM sides LEFT JOIN catalogue USING (item_id)"""

SPLIT_PROFILE = f"WITH {SPLIT_CTES} " + " UNION ALL ".join(
    f"""
SELECT split, '{name}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_null,
       count(DISTINCT x) AS n_distinct, {SUMMARY_STATS_EXPRS}
FROM (SELECT split, {name} AS x FROM sides) GROUP BY split"""
    for name in ("user_id", "item_id", "rating", "rated_epoch")
)

REPEATED_HOLDOUTS = f"""
WITH {REPEATS_CTES}
SELECT draw_no AS repeat_no, count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held) AS n_test,
       count(*) FILTER (drawn AND NOT held) AS n_moved, avg(rating) FILTER (held) AS mean_test_rating
FROM (SELECT range::INTEGER AS draw_no FROM range(1, 11)) LEFT JOIN repeats USING (draw_no)
GROUP BY draw_no"""

COLD_START_REPAIR = f"""
WITH {VALID_EVENTS_CTE}
SELECT *, CASE WHEN user_seen AND item_seen THEN 'validation' ELSE 'train' END AS split
FROM (
    SELECT event_id, user_id, item_id, rating,
           user_id IN (SELECT user_id FROM ratings) AS user_seen, item_id IN (SELECT item_id FROM ratings) AS item_seen
    FROM valid_events
)"""
