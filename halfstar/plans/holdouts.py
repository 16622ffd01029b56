"""Jobs that split the rating history into training and validation sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.operators import splits
from halfstar.operators.activity import aggregate_ratings
from halfstar.operators.joins import join_lookups
from halfstar.operators.profile import SUMMARY_STATS, profile_columns, summarize
from halfstar.plans.inputs import (
    films,
    read_history,
    read_new_ratings,
    load_standard_split,
)
from halfstar.sources.scratch import stage
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a reproducible 90/10 split, stratified by rating, in which train covers every user and film.

    The bundle ``split`` contains the tables ``train`` and ``validation``. It is published only after the
    written tables pass the coverage check.
    """
    assigned_df = join_lookups(
        splits.assign_holdout(read_history(spark, data_dir)),
        films(spark, data_dir, "title", "genres"),
    )
    split_dfs = splits.separate_train_validation(
        assigned_df, [*RATING_COLUMNS, "title", "genres", "stratum", "drawn", "split"]
    )
    written = Store.at(spark, output).write_bundle(
        "split", split_dfs, check=splits.check_coverage
    )
    return written["train"].unionByName(written["validation"])


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of train and validation, to confirm that their distributions are similar."""
    split_dfs = load_standard_split(spark, data_dir)
    profiles = reduce(
        DataFrame.union,
        (
            profile_columns(df).withColumn("part", lit(name))
            for name, df in split_dfs.items()
        ),
    )
    return (
        profiles.filter("n_rows > 0")
        .join(
            summarize(split_dfs, RATING_COLUMNS).drop("n_null"), ["part", "column_name"]
        )
        .selectExpr(
            "part AS split",
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            *SUMMARY_STATS,
        )
    )


def repeated_holdouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample ten independent 10% holdouts from train for tuning, write them and return their sizes.

    Cold-start rows are reassigned to train. The table ``repeated_holdouts`` stores each train row once;
    use ``splits.get_repeat_split`` to extract one repeat's train and test sets.
    """
    holdouts = splits.repeated_holdouts(load_standard_split(spark, data_dir)["train"])
    holdouts = Store.at(spark, output).write("repeated_holdouts", holdouts)

    def build_stats_sql(bit: int) -> str:
        held = f"bit_get(held, {bit})"
        drawn = f"bit_get(drawn, {bit})"
        return f"""named_struct(
            'repeat_no', {bit + 1},
            'n_train', coalesce(sum(n * (1 - {held})), 0),
            'n_test', coalesce(sum(n * {held}), 0),
            'n_moved', coalesce(sum(n * ({drawn} - {held})), 0),
            'mean_test_rating', try_divide(sum(total * {held}), sum(n * {held})))"""

    repeats_sql = (
        f"array({', '.join(map(build_stats_sql, range(splits.N_REPEATS)))}) AS repeats"
    )
    return (
        aggregate_ratings(holdouts, "drawn", "held")
        .selectExpr(repeats_sql)
        .selectExpr("inline(repeats)")
    )


def cold_start_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use new rating events as a holdout, reassigning to train those whose user or film is not in the history.

    Writes the bundle ``repaired_split``, where ``train`` is the history plus the reassigned events.
    """
    ratings = read_history(spark, data_dir)
    events = stage(
        splits.repair_cold_start(
            ratings, read_new_ratings(spark, data_dir).drop("received_at")
        )
    )
    split_dfs = splits.separate_train_validation(events, RATING_COLUMNS)
    Store.at(spark, output).write_bundle(
        "repaired_split",
        {**split_dfs, "train": ratings.unionByName(split_dfs["train"])},
    )
    return events.drop("rated_epoch")
