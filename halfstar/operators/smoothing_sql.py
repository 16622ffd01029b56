"""Reference implementation of LOESS in DuckDB SQL. It runs in quadratic time, so use it only to validate small tables."""


def loess_cte(span_numerator: int, span_denominator: int) -> str:
    """Return CTEs that compute ``smoothed(curve, x, smooth)`` from ``points(curve, x, n, y)`` with distinct x per curve."""
    return f"""
neighbours AS (
    SELECT curve, here.x, here.y AS own_y, other.x - here.x AS u, other.n, other.y,
           sum(other.n) OVER (PARTITION BY curve, here.x ORDER BY abs(other.x - here.x)) AS n_within,
           greatest(1, {span_numerator} * sum(other.n) OVER (PARTITION BY curve, here.x) // {span_denominator}) AS n_wanted
    FROM points here JOIN points other USING (curve)
),
weighted AS (
    SELECT *, CASE WHEN abs(u) < h THEN n * (1 - (abs(u) / h) ^ 3) ^ 3 ELSE 0 END AS w
    FROM (SELECT *, min(abs(u)) FILTER (n_within >= n_wanted) OVER (PARTITION BY curve, x) AS h FROM neighbours)
),
smoothed AS (
    SELECT curve, x,
           CASE WHEN sum(w * u * u) = 0 THEN own_y
                ELSE (sum(w * u * u) * sum(w * y) - sum(w * u) * sum(w * u * y))
                     / (sum(w) * sum(w * u * u) - sum(w * u) ^ 2)
           END AS smooth
    FROM weighted GROUP BY curve, x, own_y
)"""
