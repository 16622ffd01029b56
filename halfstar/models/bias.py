"""Baseline bias model that predicts a rating as the global mean plus an item effect plus a user effect.

    mu  = mean(rating)
    b_i = sum(rating - mu)       / (n + lambda)   over the item's n ratings
    b_u = sum(rating - mu - b_i) / (n + lambda)   over the user's n ratings

The model is fitted without iteration, item effects first. Lambda shrinks the effects of items and users
with few ratings towards zero. Predictions are neither clipped nor rounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double
from halfstar.functions.ratings import rmse, regularised_mean
from halfstar.operators.activity import aggregate_ratings
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import create_small_dataframe
from halfstar.sources.store import Store

# Regularisation strength used when lambda is not tuned.
DEFAULT_LAMBDA = 4.775

_STORED_SCHEMAS = {
    "parameters": "mu DOUBLE, lam DOUBLE, n_items BIGINT, n_users BIGINT",
    "item_effects": "item_id BIGINT, n BIGINT, b_i DOUBLE",
    "user_effects": "user_id BIGINT, n BIGINT, b_u DOUBLE",
}


@dataclass(frozen=True)
class ItemModel:
    """The global mean and item effects. ``items`` has ``item_id, n, b_i``; ``mu`` is None if there are no ratings."""

    mu: float | None
    lam: float | None
    items: Lookup

    @property
    def item_residual(self) -> str:
        """SQL expression for a rating minus the global mean and the item effect."""
        return f"(rating - {double(self.mu)} - b_i)"

    def user_effects(self, train: DataFrame) -> DataFrame:
        """Compute the regularised user effects as ``user_id, n, b_u``."""
        joined = join_lookups(
            train.select("user_id", "item_id", "rating"),
            self.items.with_head("n", "b_i"),
            how="inner",
        )
        return joined.groupBy("user_id").agg(
            expr("count(*) AS n"),
            regularised_mean(self.item_residual, self.lam).alias("b_u"),
        )


@dataclass(frozen=True)
class BiasModel(ItemModel):
    """A fitted model with both item and user effects. ``users`` has ``user_id, n, b_u``."""

    users: Lookup

    @property
    def prediction(self) -> str:
        """SQL expression for the predicted rating. Requires the ``b_i`` and ``b_u`` columns."""
        return f"({double(self.mu)} + b_i + b_u)"

    @property
    def effects(self) -> tuple[Lookup, Lookup]:
        """Lookup tables for ``b_i`` and ``b_u``."""
        return self.items.select("b_i"), self.users.select("b_u")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``pred`` column. It is null for unknown users or items; there is no cold-start fallback."""
        effects = (lookup.narrowed_to(pairs) for lookup in self.effects)
        return join_lookups(pairs, *effects).selectExpr(
            *pairs.columns, f"{self.prediction} AS pred"
        )

    def residuals(
        self, ratings: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``user_id, item_id, residual`` for the ratings whose user and item are known."""
        # If the output is shuffled by user anyway, the same shuffle can serve the join for all user effects.
        users = (
            self.users.select("b_u")
            if tuple(cluster_by) == self.users.keys
            else self.users.with_head("n", "b_u")
        )
        effects = self.items.with_head("n", "b_i"), users
        joined = join_lookups(
            ratings.select("user_id", "item_id", "rating"),
            *effects,
            how="inner",
            cluster_by=cluster_by,
        )
        return joined.selectExpr(
            "user_id", "item_id", f"rating - {self.prediction} AS residual"
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row of metrics: ``n_scored, n_unscored, rmse, naive_rmse``.

        ``naive_rmse`` is the RMSE of predicting the global mean. Both RMSEs cover only the scored rows.
        """
        return predictions.agg(
            expr("count(pred) AS n_scored"),
            expr("count(*) - count(pred) AS n_unscored"),
            rmse("rating", "pred").alias("rmse"),
            rmse("rating", f"IF(pred IS NULL, NULL, {double(self.mu)})").alias(
                "naive_rmse"
            ),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Export the model as the tables ``parameters``, ``item_effects`` and ``user_effects``."""
        row = (self.mu, self.lam, self.items.n_rows, self.users.n_rows)
        parameters = create_small_dataframe(
            self.items.table.sparkSession, [row], _STORED_SCHEMAS["parameters"]
        )
        return {
            "parameters": parameters,
            "item_effects": self.items.table,
            "user_effects": self.users.table,
        }

    def save(self, store: Store, name: str = "model") -> None:
        """Write the model's tables to the store as one bundle."""
        store.write_bundle(name, self.tables())

    @classmethod
    def load(cls, store: Store, name: str = "model") -> BiasModel:
        """Load the latest model saved under ``name``."""
        tables = store.read_bundle(name, _STORED_SCHEMAS)
        ((mu, lam, n_items, n_users),) = tables["parameters"].collect()
        items = Lookup(tables["item_effects"], ("item_id",), n_items)
        return cls(
            mu, lam, items, Lookup(tables["user_effects"], ("user_id",), n_users)
        )


def fit_items(train: DataFrame, lam: float | None = DEFAULT_LAMBDA) -> ItemModel:
    """Fit the global mean and the item effects in a single scan."""
    item_totals = aggregate_ratings(train, "item_id").drop("mean_rating")
    return fit_items_from_totals(
        Lookup.staged(item_totals, "item_id", mu="sum(total) / sum(n)"), lam
    )


def fit_items_from_totals(
    item_totals: Lookup, lam: float | None = DEFAULT_LAMBDA
) -> ItemModel:
    """Fit the item effects from an ``item_id, n, total`` lookup whose ``totals`` include the global mean ``mu``."""
    mu = item_totals.totals["mu"]
    return ItemModel(
        mu,
        lam,
        item_totals.select(
            "n", f"(total - n * {double(mu)}) / (n + {double(lam)}) AS b_i"
        ),
    )


def fit(train: DataFrame, lam: float | None = DEFAULT_LAMBDA) -> BiasModel:
    """Fit the full model in two scans. If ``lam`` is None, all effects are null."""
    item_model = fit_items(train, lam)
    return BiasModel(
        item_model.mu,
        lam,
        item_model.items,
        Lookup.staged(item_model.user_effects(train), "user_id"),
    )
