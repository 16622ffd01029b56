"""DuckDB reference query for the study's evaluation metrics."""

from halfstar.plans.inputs_sql import bias_model_ctes
from halfstar.plans.tuning_sql import TUNING_CTES

TUNE_AND_EVALUATE = f"""
WITH {TUNING_CTES}, {bias_model_ctes("train", "(SELECT avg(lam) FROM tuning)")}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_validation,
       (SELECT avg(lam) FROM tuning) AS lam, (SELECT avg(rmse) FROM tuning) AS tuning_rmse,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS validation_rmse, sqrt(avg((rating - mu) ^ 2)) AS naive_rmse
FROM validation JOIN item_bias USING (item_id) JOIN user_bias USING (user_id)"""
