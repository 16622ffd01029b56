"""Test bias model fitting, lambda sweeps, joint fitting and refreshes against pure Python references."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from halfstar.models import bias, sweep
from halfstar.models.refresh import RefreshableModel
from halfstar.operators.joins import BROADCAST_CONFIG_KEY
from halfstar.plans import effects, predictions, tuning
from tests.datasets import (
    FEED_START,
    RATING_SCALE,
    make_edge_case_tables,
    random_events,
    random_ratings,
)
from tests.support import (
    add_input_file,
    assert_same_table,
    fit_reference_bias_model,
    get_physical_plan,
    make_ratings_df,
    collect_sorted_rows,
    session_settings,
    stop_before_commit,
    watching_actions,
    write_inputs,
)

TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 3.5),
    (3, 30, 0.5),
]
TEST = [(1, 30, 2.5), (2, 20, 3.0), (3, 10, 3.5)]
COLD_START_RATINGS = [(9, 10, 1.0), (1, 99, 1.0)]


def rmse_by_hand(*lambdas, train=TRAIN, test=TEST):
    mu, b_i, b_u = fit_reference_bias_model(train, *lambdas)
    return np.sqrt(
        np.mean(
            [
                (rating - mu - b_i[item] - b_u[user]) ** 2
                for user, item, rating, *_ in test
            ]
        )
    )


def test_reloaded_model_matches_hand_computed_example(spark, store):
    bias.fit(make_ratings_df(spark, TRAIN), 2).save(store)
    model = bias.BiasModel.load(store)

    assert (model.mu, model.lam) == (3, 2)
    assert collect_sorted_rows(model.items.table) == [
        (10, 2, 0.75),
        (20, 2, 0.125),
        (30, 2, -0.875),
    ]
    assert collect_sorted_rows(model.users.table) == [
        (1, 2, 0.28125),
        (2, 2, 0.03125),
        (3, 2, -0.3125),
    ]
    metrics = model.errors(
        model.predict(make_ratings_df(spark, TEST + COLD_START_RATINGS))
    ).first()
    assert tuple(metrics) == pytest.approx((3, 2, 0.111220, 0.408248), abs=1e-6)


def test_sweep_matches_individual_fits(spark):
    metrics_df = sweep.lambda_sweep(
        sweep.Folds.single(
            make_ratings_df(spark, TRAIN),
            make_ratings_df(spark, TEST + COLD_START_RATINGS),
        )
    )
    rows = metrics_df.collect()

    assert {row.lam: row.rmse for row in rows} == pytest.approx(
        {lam: rmse_by_hand(lam) for lam in sweep.LAMBDA_GRID}
    )
    assert {(row.n_train, row.n_scored, row.n_unscored) for row in rows} == {(6, 3, 2)}
    assert tuple(sweep.select_best_lambdas(metrics_df).first()) == pytest.approx(
        (0, 2.25, 0.104925), abs=1e-6
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_sweep_matches_reference_when_skewed_user_is_salted(spark, broadcast_bytes):
    train, test = (
        random_ratings(n, [0, 0, 0, 1, 2, *range(3, 9)], range(30), seed=n)
        for n in (9000, 500)
    )
    folds = sweep.Folds.single(
        make_ratings_df(spark, train), make_ratings_df(spark, test)
    )
    with session_settings(spark, {BROADCAST_CONFIG_KEY: broadcast_bytes}):
        metrics_df = sweep.lambda_sweep(folds, [0, 50])

    assert "_salt" in get_physical_plan(metrics_df)
    expected = {lam: rmse_by_hand(lam, train=train, test=test) for lam in (0, 50)}
    assert {row.lam: row.rmse for row in metrics_df.collect()} == pytest.approx(
        expected, rel=1e-12
    )


def rmse_by_sign(above, below):
    return rmse_by_hand(
        lambda residual_sum: above if residual_sum >= 0 else below, bias.DEFAULT_LAMBDA
    )


@pytest.mark.parametrize(
    ("job", "name", "by_hand"),
    [
        (tuning.separate_lambda_search, "separate_lambdas", rmse_by_hand),
        (tuning.signed_lambda_search, "signed_lambdas", rmse_by_sign),
    ],
)
def test_grid_search_publishes_best_lambda_pair(
    spark, store, tmp_path, job, name, by_hand
):
    feed = [(event_id, *row, None, FEED_START) for event_id, row in enumerate(TEST)]
    job(
        spark,
        write_inputs(
            tmp_path, ratings=[(*row, None) for row in TRAIN], rating_feed=feed
        ),
        store.root,
    )

    best_pair = min(
        product(sweep.LAMBDA_GRID, repeat=2), key=lambda pair: by_hand(*pair)
    )
    assert collect_sorted_rows(store.read(name, "best")) == [
        pytest.approx((*best_pair, by_hand(*best_pair)))
    ]


def test_published_model_excludes_validation_ratings(spark, store, tmp_path):
    ratings = random_ratings(300, range(30), range(15))
    prediction_rows = predictions.validation_predictions(
        spark, write_inputs(tmp_path, ratings=ratings), store.root
    ).collect()

    for row in prediction_rows:
        ratings.remove(row[:4])
    mu, _, b_u = fit_reference_bias_model(ratings, bias.DEFAULT_LAMBDA)
    model = bias.BiasModel.load(store)
    assert model.mu == pytest.approx(mu)
    assert {
        row.user_id: row.b_u for row in model.users.table.collect()
    } == pytest.approx(b_u)
    expected_rmse = np.sqrt(
        np.mean([(row.rating - row.pred) ** 2 for row in prediction_rows])
    )
    assert store.read("validation_errors").first().rmse == pytest.approx(expected_rmse)


def test_joint_effects_satisfy_normal_equations(spark, tmp_path):
    ratings = make_edge_case_tables()["ratings"]
    fitted = {
        row[:2]: row
        for row in effects.joint_bias_fit(
            spark, write_inputs(tmp_path, ratings=ratings)
        ).collect()
    }

    mu = np.mean([row[2] for row in ratings])
    residuals = defaultdict(list)
    for user, item, rating, _ in ratings:
        residuals["item", item].append(rating - mu - fitted["user", user].effect)
        residuals["user", user].append(rating - mu - fitted["item", item].effect)
    assert fitted.keys() == residuals.keys()
    for key, values in residuals.items():
        assert fitted[key].n == len(values)
        assert fitted[key].effect == pytest.approx(
            sum(values) / (len(values) + bias.DEFAULT_LAMBDA), abs=1e-3
        )


def test_refresh_handles_interruptions_replays_and_late_events(
    spark, store, tmp_path, monkeypatch
):
    history = random_ratings(100, range(12), range(9))
    events = random_events(60, range(8, 16), range(6, 11))
    data_dir = write_inputs(tmp_path, ratings=history, rating_feed=events)
    with stop_before_commit(monkeypatch, "refreshed_model/000003"):
        effects.refresh_model(spark, data_dir, store.root)
    committed_versions = store.versions("refreshed_model")

    late_event = (1, 0, 0, 5.0, None, FEED_START)
    add_input_file(data_dir, "rating_feed", [*events, late_event])
    effects.refresh_model(spark, data_dir, store.root)
    effect_rows = effects.refresh_model(spark, data_dir, store.root).collect()

    assert committed_versions.items() < store.versions("refreshed_model").items()
    assert len(store.versions("refreshed_model")) == 4
    valid_ratings = {
        row[0]: row[1:4]
        for row in [*events, late_event]
        if None not in row[1:3] and row[3] in RATING_SCALE
    }
    mu, b_i, b_u = fit_reference_bias_model(
        history + list(valid_ratings.values()), bias.DEFAULT_LAMBDA
    )
    assert {row.mu for row in effect_rows} == {mu}
    assert {
        row.entity_id: row.effect for row in effect_rows if row.kind == "item"
    } == pytest.approx(b_i, abs=1e-12)
    assert {
        row.entity_id: row.effect for row in effect_rows if row.kind == "user"
    } == pytest.approx(b_u, abs=1e-12)
    predictions_df = (
        RefreshableModel(store)
        .current()
        .predict(make_ratings_df(spark, [late_event[1:4]]))
    )
    assert predictions_df.first().pred == pytest.approx(mu + b_i[0] + b_u[0])
    with pytest.raises(ValueError, match="lambda"):
        RefreshableModel(store, lam=1).exists()


def test_refresh_scans_history_ledger_once_for_all_pending_months(
    spark, store, tmp_path
):
    data_dir = write_inputs(tmp_path, ratings=random_ratings(100, range(12), range(9)))
    effects.refresh_model(spark, data_dir, store.root)
    add_input_file(
        data_dir,
        "rating_feed",
        [(n, 1, 2, 4.0, None, FEED_START.replace(2010, n, 1)) for n in range(1, 6)],
    )

    plans = []
    with watching_actions(lambda df: plans.append(get_physical_plan(df))):
        effects.refresh_model(spark, data_dir, store.root)
    scans = re.findall(
        r"Location: (.*)\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", "".join(plans)
    )

    assert (
        len(store.versions("refreshed_model")),
        list(store.versions("refreshed_model_effects")),
    ) == (6, [1, 6])
    assert not [scan for scan in scans if "ratings.parquet" in scan[0]]
    (pushed_filters,) = (
        filters
        for path, filters, schema in scans
        if "refreshed_model/000001" in path and "user_id" in schema
    )
    assert "EqualTo(item_id,2)" in pushed_filters


def test_sweep_is_unchanged_when_only_most_rated_items_are_broadcast(spark):
    ratings = random_ratings(600, range(40), range(200)) + random_ratings(
        600, range(40), range(3)
    )
    folds = sweep.Folds.disjoint(make_ratings_df(spark, ratings), 3)
    expected = sweep.lambda_sweep(folds, [0, 5]).toArrow()
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "2000"}):
        actual = sweep.lambda_sweep(folds, [0, 5])
        assert "_head_counts" in get_physical_plan(actual)
        assert_same_table(actual, expected)
