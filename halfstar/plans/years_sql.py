"""DuckDB reference queries for the per-year jobs."""

from halfstar.plans.inputs_sql import PROD_YEAR_EXPR, histogram_query, utc_year

_FULL_YEARS_CTES = f"""
years AS (SELECT {utc_year()} AS rate_year, count(*) AS n FROM ratings GROUP BY 1),
full_years AS (
    SELECT * FROM years
    WHERE rate_year > (SELECT min(rate_year) FROM years) AND rate_year < (SELECT max(rate_year) FROM years)
)"""

RATINGS_BY_PRODUCTION_YEAR = f"""
SELECT {PROD_YEAR_EXPR} AS prod_year, count(*) AS n
FROM ratings JOIN catalogue USING (item_id)
WHERE prod_year IS NOT NULL
GROUP BY 1"""

TOP_PRODUCTION_YEARS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, prod_year))::INTEGER AS place, *
FROM ({RATINGS_BY_PRODUCTION_YEAR})
QUALIFY place <= 10"""

PRODUCTION_YEAR_ZOOM = f"SELECT * FROM ({RATINGS_BY_PRODUCTION_YEAR}) WHERE prod_year BETWEEN 1990 AND 2000"

RATINGS_BY_YEAR = f"""
WITH {_FULL_YEARS_CTES}
SELECT (row_number() OVER (ORDER BY n DESC, rate_year NULLS LAST))::INTEGER AS place, * FROM years"""

RATING_YEAR_HISTOGRAM = histogram_query(f"SELECT {utc_year()} AS x FROM ratings", 30)

YEARLY_VOLUME_RATIO = f"""
WITH {_FULL_YEARS_CTES}
SELECT *, 100 * round_even(ratio, 0)::BIGINT AS ratio_pct
FROM (SELECT count(*) AS n_years, max(n) AS max_n, min(n) AS min_n, max(n) / min(n) AS ratio FROM full_years)"""

YEARLY_VOLUME_TREND = f"""
WITH {_FULL_YEARS_CTES},
line AS (
    SELECT regr_slope(n, rate_year) AS slope, regr_intercept(n, rate_year) AS intercept
    FROM full_years HAVING count(*) > 1
)
SELECT rate_year, n, intercept + slope * rate_year AS fitted, slope, intercept FROM full_years LEFT JOIN line ON true"""
