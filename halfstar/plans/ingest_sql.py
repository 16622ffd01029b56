"""DuckDB reference queries for the ingestion and audit jobs."""

from halfstar.plans.inputs_sql import PROD_YEAR_EXPR, utc_time, utc_year

VALIDATED_LINES_CTES = r"""
fields AS (SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '::')] AS f FROM rating_lines),
judged_lines AS (
    SELECT line_id, file_name,
           try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(nullif(f[4], '') AS BIGINT) AS rated_epoch,
           CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                WHEN 2 * rating NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'bad_rating'
                WHEN NOT regexp_full_match(f[4], '[0-9]{0,18}') THEN 'bad_time'
                ELSE 'ok'
           END AS verdict
    FROM fields
)"""

LOAD_RATINGS = f"""
WITH {VALIDATED_LINES_CTES}
SELECT user_id, item_id, rating, rated_epoch FROM judged_lines WHERE verdict = 'ok'"""

RATING_LINE_AUDIT = f"WITH {VALIDATED_LINES_CTES} SELECT file_name, verdict, count(*) AS n FROM judged_lines GROUP BY ALL"

LOAD_CATALOGUE = f"""
WITH films AS (
    SELECT try_cast(trim(f[1], ' ') AS BIGINT) AS item_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT string_split(raw_line, '::') AS f FROM catalogue_lines)
    WHERE regexp_full_match(trim(f[1], ' '), '[0-9]{{1,18}}')
)
SELECT *, {PROD_YEAR_EXPR} AS prod_year FROM films"""

RATINGS_ENRICHED = f"""
SELECT user_id, item_id, rating, title, genres, {PROD_YEAR_EXPR} AS prod_year,
       {utc_time("rated_epoch")} AS rated_at, {utc_year()} AS rate_year
FROM ratings LEFT JOIN catalogue USING (item_id)"""

RATINGS_INTEGRITY_AUDIT = f"""
WITH listed AS (SELECT * FROM ratings JOIN catalogue USING (item_id))
SELECT 'repeated_row' AS finding, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id)) FROM ratings
UNION ALL SELECT 'unrated_item', count(*) FROM catalogue ANTI JOIN ratings USING (item_id)
UNION ALL SELECT 'missing_time', count(*) FROM ratings WHERE rated_epoch IS NULL
UNION ALL SELECT 'unlisted_item', count(*) FROM ratings ANTI JOIN catalogue USING (item_id)
UNION ALL SELECT 'missing_year', count(*) FROM listed WHERE {PROD_YEAR_EXPR} IS NULL
UNION ALL SELECT 'missing_genres', count(*) FROM listed WHERE genres IS NULL OR genres IN ('', '(no genres listed)')"""
