"""A persisted bias model that is updated incrementally and stays equivalent to a full refit.

An item effect decomposes into two terms that are independent of the global mean:

    b_i = level - mu * weight,   level = total / (n + lambda),   weight = n / (n + lambda)

The sums of ``level`` and ``weight`` over each user's ratings are stored, so every effect can be recomputed
from them when the mean changes. When a batch updates an item, however, the sums of all users who previously
rated it must be corrected. Those users are looked up in an append-only ledger with one row per rating.

Updates therefore have two phases. ``merge`` appends a batch's ledger rows and item totals, at a cost
proportional to the batch size. ``settle`` applies all pending batches to the effects. It scans the
historical ledger once, regardless of the number of batches, and rewrites the effect tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.functions.numbers import double
from halfstar.models.bias import DEFAULT_LAMBDA, BiasModel
from halfstar.operators.activity import sum_by_key, aggregate_ratings
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import (
    defaults,
    create_small_dataframe,
    estimate_partitions,
    small_input_partitions,
)
from halfstar.sources.store import Store

_SCHEMAS = {
    "parameters": "mu DOUBLE, lam DOUBLE",
    "items": "item_id BIGINT, n BIGINT, total DOUBLE, effect DOUBLE",
    "users": "user_id BIGINT, n BIGINT, total DOUBLE, level DOUBLE, weight DOUBLE, effect DOUBLE",
}
_MERGED_SCHEMAS = {
    "ledger": "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE",
    "item_totals": "item_id BIGINT, n BIGINT, total DOUBLE",
}
# Maximum number of updated item ids to push down as a filter on the ledger scan.
_MAX_PUSHDOWN_ITEMS = 1000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass(frozen=True)
class RefreshableModel:
    """A model persisted in ``store`` as one version of ``name`` per merged batch, plus snapshots of the effects."""

    store: Store
    lam: float = DEFAULT_LAMBDA
    name: str = "refreshed_model"

    @property
    def settled(self) -> str:
        """The name of the effect snapshots, where version ``n`` holds the effects after the first ``n`` merges."""
        return f"{self.name}_effects"

    def exists(self) -> bool:
        """Return whether any batch has been merged. Raise ``ValueError`` if the stored effects use a different lambda."""
        if self.store.has(self.settled):
            stored_lam = (
                self.store.read_bundle(self.settled, _SCHEMAS)["parameters"].first().lam
            )
            if stored_lam != self.lam:
                raise ValueError(
                    f"the stored model has lambda {stored_lam}, not {self.lam}"
                )
        return self.store.has(self.name)

    def unmerged(self, events: DataFrame) -> DataFrame:
        """Return the events that are not part of any committed merge."""
        merged = self._merged("ledger").filter("event_id IS NOT NULL")
        return events.join(merged.select("event_id"), "event_id", "left_anti")

    def merge(self, batch: DataFrame) -> None:
        """Append a batch of ``event_id, user_id, item_id, rating`` rows, which must all be new; see ``unmerged``."""
        ledger = batch.select("event_id", "user_id", "item_id", "rating")
        # Sort by item so that scans for a few items can skip most of the ledger using Parquet statistics.
        sorted_ledger = ledger.sortWithinPartitions("item_id")
        item_totals = aggregate_ratings(batch, "item_id").drop("mean_rating")
        with small_input_partitions(self.store.spark):
            self.store.write_bundle(
                self.name, {"ledger": sorted_ledger, "item_totals": item_totals}
            )

    def settle(self) -> None:
        """Write a snapshot of the effects as of the latest merge, unless one already exists."""
        n_applied, n_merged = (
            self.store.latest(name) or 0 for name in (self.settled, self.name)
        )
        if n_applied != n_merged:
            with small_input_partitions(self.store.spark):
                self._settle(n_applied, n_merged)

    def _settle(self, n_applied: int, n_merged: int) -> None:
        lam = double(self.lam)
        ratings = self._merged("ledger", n_applied + 1).selectExpr(
            "user_id", "item_id", "1L AS n", "rating AS total"
        )
        item_partials = [
            self._merged("item_totals", n_applied + 1).selectExpr(
                "*", "n AS n_new", "total AS total_new"
            )
        ]
        user_partials = []
        if n_applied:
            snapshot = self.store.read_bundle(self.settled, _SCHEMAS)
            previous_ratings = self._earlier_ratings(n_applied, item_partials[0])
            ratings = ratings.union(
                previous_ratings.selectExpr(
                    "user_id", "item_id", "0L AS n", "0D AS total"
                )
            )
            item_partials.append(snapshot["items"].drop("effect"))
            user_partials.append(snapshot["users"].drop("effect"))

        metric_exprs = {
            "mu": "sum(total) / sum(n)",
            "n_touched": "count(n_new)",
            "n_ratings": "coalesce(sum(n), 0)",
        }
        items = Lookup.staged(
            sum_by_key(["item_id"], *item_partials), "item_id", **metric_exprs
        )
        mu = items.totals["mu"]
        updated_items = Lookup(
            items.table.filter("n_new IS NOT NULL"),
            items.keys,
            items.totals["n_touched"],
        ).with_head(
            "n",
            f"total / (n + {lam}) AS level",
            f"n / (n + {lam}) AS weight",
            f"try_divide(total - total_new, n - n_new + {lam}) AS old_level",
            f"try_divide(n - n_new, n - n_new + {lam}) AS old_weight",
        )
        # A new rating adds its item's level and weight to the user's sums. A previous rating adds only the change.
        user_deltas = join_lookups(ratings, updated_items, how="inner").selectExpr(
            *("user_id", "n", "total"),
            "level - IF(n = 0, old_level, 0D) AS level",
            "weight - IF(n = 0, old_weight, 0D) AS weight",
        )
        users = sum_by_key(["user_id"], user_deltas, *user_partials)
        residual_sum = f"(total - level - (n - weight) * {double(mu)})"
        tables = {
            "users": users.selectExpr("*", f"{residual_sum} / (n + {lam}) AS effect"),
            "items": items.select(
                "n", "total", f"(total - n * {double(mu)}) / (n + {lam}) AS effect"
            ).table,
            "parameters": create_small_dataframe(
                self.store.spark, [(mu, self.lam)], _SCHEMAS["parameters"]
            ),
        }
        n_partitions = estimate_partitions(self.store.spark, items.totals["n_ratings"])
        with defaults(self.store.spark, {_INITIAL_PARTITIONS_KEY: str(n_partitions)}):
            self.store.write_bundle(self.settled, tables, n_merged)

    def current(self) -> BiasModel:
        """Apply any pending batches and return the up-to-date model."""
        self.settle()
        snapshot = self.store.read_bundle(self.settled, _SCHEMAS)
        items = Lookup.measured(snapshot["items"], "item_id").select(
            "n", "effect AS b_i"
        )
        users = Lookup.measured(snapshot["users"], "user_id").select(
            "n", "effect AS b_u"
        )
        return BiasModel(*snapshot["parameters"].first(), items, users)

    def effects(self) -> DataFrame:
        """Apply any pending batches and return the effects as ``kind, entity_id, n, mu, effect``."""
        self.settle()
        snapshot = self.store.read_bundle(self.settled, _SCHEMAS)
        mu = double(snapshot["parameters"].first().mu)
        items, users = (
            snapshot[f"{kind}s"].selectExpr(
                f"'{kind}' AS kind",
                f"{kind}_id AS entity_id",
                "n",
                f"{mu} AS mu",
                "effect",
            )
            for kind in ("item", "user")
        )
        return items.unionByName(users)

    def _merged(self, table_name: str, start_version: int = 0) -> DataFrame:
        return self.store.read_all(
            self.name, table_name, _MERGED_SCHEMAS[table_name], start_version
        )

    def _earlier_ratings(self, n_merges: int, updated_items: DataFrame) -> DataFrame:
        """Read the ledger of the first ``n_merges`` batches, filtered to ``updated_items`` if there are few enough."""
        paths = [
            f"{path}/ledger"
            for version, path in self.store.versions(self.name).items()
            if version <= n_merges
        ]
        ledger = self.store.spark.read.schema(_MERGED_SCHEMAS["ledger"]).parquet(*paths)
        item_ids = [
            row.item_id
            for row in updated_items.select("item_id")
            .distinct()
            .take(_MAX_PUSHDOWN_ITEMS + 1)
        ]
        return (
            ledger.filter(ledger.item_id.isin(item_ids))
            if len(item_ids) <= _MAX_PUSHDOWN_ITEMS
            else ledger
        )
