"""Streaming jobs. Each processes the available input, updates its table in ``output`` and returns that table.

Rerunning a job with the same ``output`` resumes from its checkpoint. Results are independent of
batch boundaries, arrival order, redeliveries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double
from halfstar.functions.times import (
    SECONDS_PER_DAY,
    epoch_to_utc_date,
    timestamp_to_utc_date,
)
from halfstar.models import bias
from halfstar.operators.activity import sum_by_key, aggregate_ratings
from halfstar.operators.exploration import MIN_SUPPORT
from halfstar.operators.genres import explode_by_genre
from halfstar.operators.joins import join_lookups
from halfstar.sources import feed, text
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, SCHEMAS, read_table, stream_table
from halfstar.streaming.runner import AVAILABLE_NOW, Pace, on_cached_batch, run_stream
from halfstar.streaming.upserts import UpsertTable

WINDOW_DAYS = 7
LATE_AFTER_SECONDS = SECONDS_PER_DAY


def stream_load_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid rating lines to a typed table and quarantine invalid ones, with exactly-once semantics."""
    store = Store.at(spark, output)
    name = "streamed_ratings"

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        tables = {
            "ratings": text.parse_ratings(lines, ["line_id"]),
            "quarantine": text.get_rejected_rating_lines(lines),
        }
        store.write_bundle(name, tables, batch_id)

    run_stream(
        stream_table(spark, data_dir, "rating_lines", pace.files_per_batch),
        store,
        name,
        append_batch,
        pace,
    )
    return store.read_all(name, "ratings", f"line_id BIGINT, {SCHEMAS['ratings']}")


def stream_upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest rating per user and film, starting from historical ratings; quarantine invalid events.

    The latest ``rated_epoch`` takes precedence. Ties prefer events over historical rows, then the higher
    event ID, then the higher rating. This merge is order-independent and idempotent, so the stream is stateless.
    """
    store = Store.at(spark, output)
    schema = f"{SCHEMAS['ratings']}, event_id BIGINT"
    table = UpsertTable(
        store,
        "current_ratings",
        schema,
        ["user_id", "item_id"],
        ["rated_epoch", "event_id", "rating"],
    )
    table.start_with(
        read_table(spark, data_dir, "ratings").selectExpr(
            "*", "bigint(NULL) AS event_id"
        )
    )

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        store.write("quarantined_events", feed.get_rejected_events(events), batch_id)
        table.upsert(
            table.winners(
                events.filter(feed.is_valid_event()).select(*RATING_COLUMNS, "event_id")
            ),
            batch_id,
        )

    run_stream(
        stream_table(spark, data_dir, "rating_feed", pace.files_per_batch),
        store,
        table.batches,
        upsert_batch,
        pace,
    )
    return table.read()


def stream_item_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count and mean of incoming ratings per film, for live leaderboards."""
    schema = "item_id BIGINT, n BIGINT, mean_rating DOUBLE"
    table = UpsertTable(Store.at(spark, output), "item_stats", schema, ["item_id"])
    item_stats = aggregate_ratings(
        _read_event_stream(spark, data_dir, pace), "item_id"
    ).drop("total")
    run_stream(
        item_stats, table.store, table.batches, table.upsert, pace, output_mode="update"
    )

    stats_with_titles = table.read().join(
        read_table(spark, data_dir, "catalogue"), "item_id", "left"
    )
    return stats_with_titles.selectExpr(
        "item_id", "title", "n", "mean_rating", f"n >= {MIN_SUPPORT} AS supported"
    )


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate incoming ratings by event date, and count those that arrived more than a day late.

    Late events are never dropped; they update the stored row for their date.
    """
    schema = "rate_date DATE, n BIGINT, mean_rating DOUBLE, n_late BIGINT"
    table = UpsertTable(Store.at(spark, output), "daily_volume", schema, ["rate_date"])
    events = _read_event_stream(spark, data_dir, pace).filter("rated_epoch IS NOT NULL")
    n_late = (
        f"count_if(received_at > timestamp_seconds(rated_epoch + {LATE_AFTER_SECONDS}))"
    )
    daily_stats = aggregate_ratings(
        events.withColumn("rate_date", epoch_to_utc_date("rated_epoch")),
        "rate_date",
        n_late=n_late,
    )
    run_stream(
        daily_stats.drop("total"),
        table.store,
        table.batches,
        table.upsert,
        pace,
        output_mode="update",
    )
    return table.read()


def stream_genre_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each genre's rating count and mean over seven-day sliding windows of arrival time.

    A window starts at every UTC midnight. Events are pre-aggregated by film and day, then by genre
    and day, before being exploded into windows.
    """
    schema = (
        "window_start DATE, genre STRING, n BIGINT, total DOUBLE, mean_rating DOUBLE"
    )
    table = UpsertTable(
        Store.at(spark, output), "genre_windows", schema, ["window_start", "genre"]
    )

    @on_cached_batch
    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        item_day_totals = aggregate_ratings(
            events.withColumn("day", timestamp_to_utc_date("received_at")),
            "item_id",
            "day",
        )
        genre_rows = explode_by_genre(
            item_day_totals, read_table(spark, data_dir, "catalogue")
        )
        window_rows = (
            sum_by_key(
                ["genre", "day"], genre_rows.select("genre", "day", "n", "total")
            )
            .selectExpr("*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS age")
            .selectExpr("date_sub(day, age) AS window_start", "genre", "n", "total")
        )
        increments = sum_by_key(table.keys, window_rows)
        table.upsert(
            table.add_to(increments).selectExpr("*", "total / n AS mean_rating"),
            batch_id,
        )

    run_stream(
        _read_event_stream(spark, data_dir, pace),
        table.store,
        table.batches,
        upsert_batch,
        pace,
    )
    return table.read().drop("total")


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the biases of new and existing users, with the global mean and item biases frozen.

    Events for films that are not in the frozen model are skipped.
    """
    schema = "user_id BIGINT, n_new BIGINT, new_residuals DOUBLE, n BIGINT, b_u DOUBLE"
    table = UpsertTable(
        Store.at(spark, output), "live_user_effects", schema, ["user_id"]
    )
    model = _load_or_fit_model(table.store, data_dir)
    lam = double(model.lam)
    historical_totals = model.users.select(
        "n AS n_old", f"b_u * (n + {lam}) AS old_residuals"
    )

    @on_cached_batch
    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        item_biases = model.items.select("b_i").narrowed_to(events)
        increments = (
            join_lookups(
                events.select("user_id", "item_id", "rating"), item_biases, how="inner"
            )
            .groupBy("user_id")
            .agg(
                expr("count(*) AS n_new"),
                expr(f"sum({model.item_residual}) AS new_residuals"),
            )
        )
        user_biases = (
            table.add_to(increments)
            .join(historical_totals.narrowed_to(events).table, "user_id", "left")
            .selectExpr("*", "n_new + coalesce(n_old, 0) AS n")
            .selectExpr(
                *increments.columns,
                "n",
                f"(new_residuals + coalesce(old_residuals, 0)) / (n + {lam}) AS b_u",
            )
        )
        table.upsert(user_biases, batch_id)

    run_stream(
        _read_event_stream(spark, data_dir, pace),
        table.store,
        table.batches,
        upsert_batch,
        pace,
    )
    return table.read().drop("new_residuals")


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming ratings with the frozen model, and track RMSE and coverage by arrival date."""
    schema = (
        "arrival_date DATE, n_scored BIGINT, n_unscored BIGINT, squares DOUBLE, naive_squares DOUBLE, "
        "rmse DOUBLE, naive_rmse DOUBLE"
    )
    table = UpsertTable(Store.at(spark, output), "daily_rmse", schema, ["arrival_date"])
    model = _load_or_fit_model(table.store, data_dir)

    @on_cached_batch
    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        increments = (
            model.predict(events.select("user_id", "item_id", "rating", "received_at"))
            .groupBy(timestamp_to_utc_date("received_at").alias("arrival_date"))
            .agg(
                expr("count(pred) AS n_scored"),
                expr("count(*) - count(pred) AS n_unscored"),
                expr("sum(IF(pred IS NULL, 0D, pow(rating - pred, 2))) AS squares"),
                expr(
                    f"sum(IF(pred IS NULL, 0D, pow(rating - {double(model.mu)}, 2))) AS naive_squares"
                ),
            )
        )
        rmse_exprs = (
            "sqrt(try_divide(squares, n_scored)) AS rmse",
            "sqrt(try_divide(naive_squares, n_scored)) AS naive_rmse",
        )
        table.upsert(table.add_to(increments).selectExpr("*", *rmse_exprs), batch_id)

    run_stream(
        _read_event_stream(spark, data_dir, pace),
        table.store,
        table.batches,
        upsert_batch,
        pace,
    )
    return table.read().drop("squares", "naive_squares")


def _read_event_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return feed.valid_events(
        stream_table(spark, data_dir, "rating_feed", pace.files_per_batch)
    )


def _load_or_fit_model(store: Store, data_dir: str) -> bias.BiasModel:
    """Load the frozen model, fitting it on historical ratings on the first run. Later runs must reuse it."""
    if not store.has("frozen_model"):
        bias.fit(read_table(store.spark, data_dir, "ratings")).save(
            store, "frozen_model"
        )
    return bias.BiasModel.load(store, "frozen_model")
