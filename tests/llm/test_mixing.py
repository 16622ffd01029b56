"""Test water-filling against exact fractions and seeded sampling against its targets. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from halfstar.llm.mixing import SourceMixer
from halfstar.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, watching_actions


def corpus(spark, rows, n_partitions=3):
    df = create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, source STRING"
    )
    return (
        with_conflicting_columns(df)
        .selectExpr("*", "'extra' AS epoch", "'extra' AS copies")
        .repartition(n_partitions)
    )


def weights(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "source STRING, weight DOUBLE")
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Three sources are capped at once. Redistributing their excess also caps "a", leaving 610 of 1,000 words.
    sizes = {"Z": 10, "a": 60, "é": 0, "￿": 60, "🙂": 500, None: 370}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    targets_df = (
        SourceMixer()
        .plan(corpus(spark, rows), [5, 2, 1, 5, 1])
        .sources()
        .select("source", "weight", "target")
    )
    assert collect_sorted_rows(targets_df) == [
        (None, 5, pytest.approx(610 * 5 / 6)),
        ("Z", 5, 30),
        ("a", 2, 180),
        ("é", 1, 0),
        ("￿", 5, 180),
        ("🙂", 1, pytest.approx(610 / 6)),
    ]


@pytest.mark.parametrize(
    "mixer",
    [SourceMixer(), SourceMixer(budget=1.7, max_epochs=2.5, seed=3, lot_size=16)],
)
def test_whole_document_sampling_approximates_source_targets(
    spark, no_broadcasts, mixer
):
    rng = random.Random(1)
    sources = [
        "hot" if n % 3 == 0 else f"s{int(rng.paretovariate(0.7)) % 25}"
        for n in range(3000)
    ]
    sizes = [int(rng.lognormvariate(3, 1.3)) for _ in sources]
    source_weights = {source: rng.randint(0, 9) for source in sorted(set(sources))}
    totals = Counter()
    sampled_words = Counter()
    rows = [
        (n, "w " * size, source)
        for n, (size, source) in enumerate(zip(sizes, sources, strict=True))
    ]
    allocations = (
        mixer.plan(corpus(spark, rows), weights(spark, list(source_weights.items())))
        .allotments()
        .collect()
    )
    for row in allocations:
        totals[row.source] += sizes[row.doc_id]
        sampled_words[row.source] += row.taken

    targets = brute_force.allocate_by_water_filling(
        totals, source_weights, mixer.budget * sum(sizes), mixer.max_epochs
    )
    assert len(allocations) == len(rows)
    for row in allocations:
        assert (row.size, row.source_size) == (sizes[row.doc_id], totals[row.source])
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / row.source_size if row.size else 0
        assert math.floor(epochs) <= row.copies <= math.ceil(epochs)
    for source, target in targets.items():
        max_doc_size = max(row.size for row in allocations if row.source == source)
        assert abs(sampled_words[source] - target) <= max_doc_size / 2 + 0.5
    assert sampled_words.total() == pytest.approx(sum(targets.values()), rel=0.005)


def test_sampling_is_deterministic_per_seed_and_has_no_length_bias(spark):
    rows = [(n, "w " * (50 if n % 2 else 1), "only") for n in range(4000)]

    def sample_doc_ids(seed, input_rows, n_partitions):
        mix = SourceMixer(budget=0.4, seed=seed, lot_size=32).plan(
            corpus(spark, input_rows, n_partitions), [1]
        )
        return {row.doc_id for row in mix.allotments().where("copies > 0").collect()}

    baseline_ids = sample_doc_ids(0, rows, 1)
    assert baseline_ids == sample_doc_ids(0, rows[::-1], 7)
    assert len(baseline_ids & sample_doc_ids(1, rows, 1)) == pytest.approx(
        0.4 * len(baseline_ids), rel=0.15
    )
    assert sum(n % 2 for n in baseline_ids) == pytest.approx(
        len(baseline_ids) / 2, rel=0.1
    )


def test_mixing_counts_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "x\xa0y z\x1fq \x0bw", "a"),
    ]
    rows += [
        *[(5, "one two", "a")] * 2,
        (None, "no id", None),
        (6, "w " * 300_000, "long"),
        (7, "left out", "b"),
    ]
    source_weights = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 1.0),
        ("long", None),
        ("b", math.nan),
        ("b", -1.0),
        ("unknown", 9.0),
    ]
    plans, docs_df = [], corpus(spark, rows)
    with watching_actions(lambda df: plans.append(get_physical_plan(df))):
        mix = SourceMixer(max_epochs=2).plan(docs_df, weights(spark, source_weights))
        allocations = collect_sorted_rows(
            mix.allotments().select("doc_id", "size", "target", "taken")
        )
        mixed_df = mix.apply(docs_df)
        mixed_rows = collect_sorted_rows(mixed_df.select("doc_id", "epoch", "copies"))

    assert allocations == [
        (None, 2, 4, 4),
        *((doc_id, 0, 12, 0) for doc_id in (1, 2, 3)),
        *((doc_id, 2, 12, 4) for doc_id in (4, 5, 5)),
        (6, 300_000, 0, 0),
        (7, 2, 0, 0),
    ]
    assert mixed_df.columns == docs_df.columns
    assert [row[:2] for row in mixed_rows] == [
        (None, 0),
        (None, 1),
        (4, 0),
        (4, 1),
        (5, 0),
        (5, 0),
        (5, 1),
        (5, 1),
    ]
    assert {row[2] for row in mixed_rows} == {"extra"}
    assert not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Pandas")
    )


def test_corpora_without_words(spark):
    assert SourceMixer().plan(corpus(spark, []), [1]).allotments().count() == 0
    assert collect_sorted_rows(
        SourceMixer().plan(corpus(spark, [(1, None, None)]), [1]).allotments()
    ) == [(1, None, 0, 0, 0, 0, 0)]
