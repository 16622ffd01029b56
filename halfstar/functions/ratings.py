"""Column expressions for ratings and prediction errors. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double

# The rating scale: 0.5 to 5 stars in steps of 0.5.
VALID_RATINGS = tuple(step / 2 for step in range(1, 11))


def is_valid_rating(rating: str = "rating") -> Column:
    """Check whether the rating is in ``VALID_RATINGS``. A null rating yields false rather than null."""
    return expr(
        f"coalesce({rating} IN ({', '.join(map(double, VALID_RATINGS))}), false)"
    )


def regularised_mean(residual: str, reg_param: float) -> Column:
    """Aggregate to a mean with ``reg_param`` added to the row count, which shrinks small groups towards zero."""
    return expr(f"sum({residual}) / (count(*) + {double(reg_param)})")


def rmse(actual: str, predicted: str) -> Column:
    """Aggregate to the root mean squared error over rows with a prediction, or null if there are none."""
    return expr(f"sqrt(avg(pow({actual} - ({predicted}), 2)))")
