"""Test DartMinHash signatures, connected components and near-duplicate clustering."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from halfstar.llm import darts, near_duplicates
from halfstar.llm.components import connected_components
from halfstar.llm.near_duplicates import NearDuplicateDetector
from halfstar.llm.tables import compacted
from halfstar.session import ROWS_PER_TASK, create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import documents, replace_words, prose, words
from tests.support import collect_sorted_rows, session_settings


def make_weighted_sets(*weights):
    set_indices, elements = np.nonzero(weights)
    return darts.WeightedSets(
        len(weights),
        set_indices,
        elements.astype(np.uint64),
        np.array(weights)[set_indices, elements],
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 0], [3, 0]),
        ([0.5, 2.25], [1.5, 0.25]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    first, second = darts.compute_signatures(make_weighted_sets(one, other), 4096)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_batch():
    unbatched, batched = (
        darts.compute_signatures(make_weighted_sets([1, 2, 0], *others), 64)[0]
        for others in ([], [[9, 0, 900]])
    )
    assert unbatched.tolist() == batched.tolist()


def test_similarities_count_repeated_shingles():
    texts = [
        prose(3000, 1),
        replace_words(prose(3000, 1), range(0, 3000, 40)),
        "la " * 30,
        "La, " * 10,
        "just three words",
    ]
    shingle_sets = [brute_force.shingles(text) for text in texts]
    actual = darts.weighted_jaccard_similarities(
        darts.build_shingle_sets(pa.array(texts), 5), np.ones(len(texts), bool)
    )
    assert actual.tolist() == [
        [brute_force.weighted_jaccard(left, right) for right in shingle_sets]
        for left in shingle_sets
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "one BIGINT, other BIGINT")
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 14])
def test_clusters_match_brute_force_near_threshold(spark, no_broadcasts, block_bytes):
    rng = random.Random(2)
    base_text = prose(200, 1)
    chain_words = words(400, 2)
    variants = [
        replace_words(base_text, rng.sample(range(200), rng.randint(1, 5)))
        for _ in range(60)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    shared_prefix_texts = [
        f"{prose(60, 3)} {prose(rng.randint(4, 14), seed)}" for seed in range(100, 130)
    ]
    edge_cases = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "two words",
        "Two  WORDS!",
        "two words more",
        "ha " * 50,
        "ha " * 45,
        "ha " * 9,
    ]
    all_texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *edge_cases,
        *[prose(80, 4)] * 70,
        *(prose(50, seed) for seed in range(10, 20)),
    ]
    texts = dict(
        zip(
            rng.sample(range(-(1 << 40), 1 << 40), len(all_texts)),
            all_texts,
            strict=True,
        )
    )
    clusters_df = NearDuplicateDetector(block_bytes=block_bytes).classes(
        documents(spark, texts)
    )
    assert collect_sorted_rows(clusters_df) == sorted(
        brute_force.find_duplicate_clusters(texts).items()
    )


def test_deduplicate_keeps_one_row_with_lowest_doc_id_and_preserves_columns(spark):
    long_text = prose(150_000, 1)
    base_words = words(104, 2)
    threshold_rows = [
        (5, " ".join(base_words)),
        (6, " ".join(base_words[:84])),
        (7, " ".join(base_words[21:])),
    ]
    long_text_rows = [
        (8, long_text),
        (9, replace_words(long_text, {5})),
        (10, long_text[: len(long_text) // 2] + prose(75_000, 3)),
    ]
    docs_df = documents(
        spark,
        [
            (2, "same"),
            (1, "same"),
            (1, "same"),
            (None, "alone"),
            *threshold_rows,
            *long_text_rows,
        ],
    )
    deduplicated_df = NearDuplicateDetector().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "digest")) == [
        (doc_id, "extra") for doc_id in (1, 5, 7, 8, 10)
    ]


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.95])
def test_lsh_band_parameters_bound_false_negative_rate(threshold):
    detector = NearDuplicateDetector.at(threshold)
    assert (1 - threshold**detector.band_size) ** detector.n_bands <= 1e-4
    assert detector.n_bands * detector.band_size <= 256


def test_for_edits_detects_duplicates_with_five_percent_of_words_changed(spark):
    rng, texts = random.Random(5), {}
    for n in range(200):
        n_words = rng.randint(60, 600)
        texts[n] = prose(n_words, n)
        replacements = {
            index: words(1, rng.random())[0]
            for index in rng.sample(range(n_words), n_words // 20)
        }
        texts[1000 + n] = " ".join(
            replacements.get(index, word) for index, word in enumerate(texts[n].split())
        )
    clusters = dict(
        collect_sorted_rows(
            NearDuplicateDetector.for_edits(0.05).classes(documents(spark, texts))
        )
    )
    assert all(
        cluster_id in (doc_id, doc_id - 1000) for doc_id, cluster_id in clusters.items()
    )
    assert np.mean([clusters[1000 + n] == n for n in range(200)]) >= 0.95


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().deduplicate(documents(spark, {})).count() == 0


def fixed_partitions(spark, per_core):
    """Temporarily set `per_core` shuffle partitions per core and disable AQE partition coalescing."""
    n_partitions = per_core * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def test_small_aggregates_are_staged_in_few_files_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    base_text = prose(200, 1)
    chain_words = words(700, 2)
    variants = [replace_words(base_text, {index}) for index in range(200)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    all_texts = [*variants, *chain, *[prose(80, 4)] * 50]
    texts = dict(
        zip(
            random.Random(3).sample(range(10_000), len(all_texts)),
            all_texts,
            strict=True,
        )
    )
    file_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_files(writer, path):
        original_write(writer, path)
        file_counts.append(
            len(list(Path(path.removeprefix("file:")).glob("*.parquet")))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_files)
    with fixed_partitions(spark, per_core=4):
        actual = collect_sorted_rows(
            NearDuplicateDetector().classes(documents(spark, texts, n_partitions=1))
        )

    assert actual == sorted(brute_force.find_duplicate_clusters(texts).items())
    # Only bucket members and their texts may use one file per partition, however many iterations the chain needs.
    assert (
        sum(n > spark.sparkContext.defaultParallelism for n in file_counts)
        <= 2
        < len(file_counts)
    )


def test_compacted_partition_count_scales_with_row_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    totals_df = spark.range(100).groupBy(expr("id % 10")).count()
    with fixed_partitions(spark, per_core=4):
        row_counts = [0, 3 * n_cores * ROWS_PER_TASK, 100 * n_cores * ROWS_PER_TASK]
        partition_counts = [
            compacted(totals_df, n_rows).rdd.getNumPartitions() for n_rows in row_counts
        ]
    assert partition_counts == [n_cores, 3 * n_cores, 4 * n_cores]


BASE_TEXT = words(10_000, 7)
SUFFIX_GENERATORS = {
    "short": lambda n: prose(2 + (99 - n) % 45, n),
    "long": lambda n: prose(30 + (99 - n) % 45, n),
    "shared with neighbours": lambda n: " ".join(
        BASE_TEXT[20 * n + 4 * (n % 3) : 20 * n + 60]
    ),
}


@pytest.mark.parametrize("tail", SUFFIX_GENERATORS)
def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch, tail):
    texts = {n: f"{prose(150, 0)} {SUFFIX_GENERATORS[tail](n)}" for n in range(1, 401)}
    tile_row_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    clusters_df = NearDuplicateDetector(block_bytes=1 << 14).classes(
        documents(spark, texts)
    )

    assert collect_sorted_rows(clusters_df) == sorted(
        brute_force.find_duplicate_clusters(texts).items()
    )
    # Comparing all pairs of blocks would replicate each text to about 100 tiles.
    assert sum(tile_row_counts) < 20 * len(texts)
