"""Test the corpus jobs on the sample tables and the pipeline on synthetic data."""

import hashlib
import zlib
from collections import Counter
from itertools import cycle
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import cli, jobs, jobs_sql
from halfstar.llm.vocabulary import tokenizer_path
from halfstar.session import create_small_dataframe
from halfstar.sources.scratch import new_scratch_path, stage
from tests.llm import brute_force, plain_alignment
from tests.llm.corpus import documents, replace_words, junk, prose
from tests.support import Stopped, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def column(data_dir, table, key_column, value_column):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table[key_column].to_pylist(),
            arrow_table[value_column].to_pylist(),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return column(data_dir, "documents", "doc_id", "text")


def encode_texts(file_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return {
        doc_id: tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id in sorted(texts)
    }


def test_packing_wastes_at_most_two_sequences(spark, data_dir, texts):
    ids = {
        doc_id: [*encoded, 1]
        for doc_id, encoded in encode_texts(jobs.PACKING_TOKENIZER, texts).items()
    }
    pieces = [
        (doc_id, start, ids[doc_id][start : start + 4096])
        for doc_id in ids
        for start in range(0, len(ids[doc_id]), 4096)
    ]
    actual = collect_sorted_rows(jobs.best_fit_packing(spark, data_dir))
    assert [row[:5] for row in actual] == [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, start, piece in pieces
    ]
    assert len({row[5] for row in actual}) < sum(map(len, ids.values())) / 4096 + 2


def test_token_counts(spark, data_dir, texts):
    counts = {
        doc_id: len(ids)
        for doc_id, ids in encode_texts(jobs.COUNTING_TOKENIZER, texts).items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), counts[doc_id], counts[doc_id] > 1024)
        for doc_id in sorted(texts)
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, data_dir)) == expected


def test_suffix_array_dedup(spark, data_dir, texts):
    assert collect_sorted_rows(jobs.suffix_array_dedup(spark, data_dir)) == [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in brute_force.remove_duplicate_spans(
            texts, 100
        ).items()
    ]


def test_personal_data_spans(spark, data_dir, texts):
    actual = jobs.personal_data_spans(spark, data_dir).collect()
    assert len(actual) == len(texts)
    disclosing_spans = brute_force.find_disclosing_spans(texts)
    for row in actual:
        spans, secrets = brute_force.find_entity_spans(
            texts[row.doc_id]
        ), brute_force.find_secret_spans(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in brute_force.REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(
            spans + secrets
        )
        assert row.spans == ",".join(
            ":".join(map(str, span))
            for span in spans + secrets + sorted(disclosing_spans[row.doc_id])
        )
        assert (
            row.n_secret == len(secrets) == texts[row.doc_id].lower().count('token = "')
        )


@pytest.mark.parametrize(
    ("job", "table", "truth", "answer", "fold"),
    [
        (jobs.quality_classifier, "labels", "quality", "predicted", (1, 3)),
        (jobs.language_id, "documents", "lang", "lang_pred", (2, 4)),
    ],
)
def test_classifiers_are_accurate_on_held_out_rows(
    spark, data_dir, job, table, truth, answer, fold
):
    labels = column(data_dir, table, "doc_id", truth)
    predictions = job(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0])
        for row in predictions
    )
    assert (
        np.mean(
            [
                row[answer] == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.97
    )


def test_decontamination_flags_all_verbatim_benchmark_matches(spark, data_dir, texts):
    items = column(data_dir, "benchmark", "item_id", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    contaminated_rows = (
        jobs.benchmark_decontamination(spark, data_dir).filter("contaminated").collect()
    )
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in contaminated_rows}
    for row in contaminated_rows:
        assert brute_force.shingles(texts[row.doc_id], 8) & brute_force.shingles(
            items[row.item_id], 8
        )


def query_embeddings(statement, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        return sorted(connection.sql(statement).fetchall())


def test_exact_top_k_search(spark, data_dir):
    vectors = column(data_dir, "embeddings", "vec_id", "embedding")
    matches = brute_force.top_matches(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    expected = [(*row, False) for row in matches]
    assert collect_sorted_rows(jobs.exact_top_k_search(spark, data_dir)) == expected
    assert query_embeddings(jobs_sql.EXACT_TOP_K_SEARCH, data_dir) == expected


def test_hard_negative_mining(spark, data_dir):
    vectors, labels = (
        column(data_dir, "embeddings", "vec_id", name)
        for name in ("embedding", "label")
    )
    triplets = brute_force.mine_hard_negatives(
        vectors, labels, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    expected = [(*row, False) for row in triplets]
    assert (
        expected
        and collect_sorted_rows(jobs.hard_negative_mining(spark, data_dir)) == expected
    )
    assert query_embeddings(jobs_sql.HARD_NEGATIVE_MINING, data_dir) == expected


def test_source_mixing(spark, data_dir, texts):
    sources = column(data_dir, "documents", "doc_id", "source")
    totals = Counter()
    sampled_words = Counter()
    for doc_id, text in texts.items():
        totals[sources[doc_id]] += len(text.encode().split())
    targets = brute_force.allocate_by_water_filling(
        totals, dict(zip(sorted(totals), cycle([5, 2, 1]))), totals.total(), 3
    )
    actual = collect_sorted_rows(jobs.source_mixing(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (
            doc_id,
            len(texts[doc_id].encode().split()),
            totals[sources[doc_id]],
            pytest.approx(targets[sources[doc_id]]),
        )
        for doc_id in sorted(texts)
    ]
    for doc_id, size, _, _, n_words, *_ in actual:
        assert n_words in (0, size, 2 * size, 3 * size)
        sampled_words[sources[doc_id]] += n_words
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_cross_tokenizer_alignment(spark, data_dir, texts):
    expected = plain_alignment.compute_alignment_digests(sorted(texts.items()))
    assert (
        collect_sorted_rows(jobs.cross_tokenizer_alignment(spark, data_dir)) == expected
    )


def test_job_runs_from_cli(spark, data_dir, texts, tmp_path):
    cli.main(
        ["token_counts", "--input", data_dir, "--output", str(tmp_path / "counts")],
        spark,
    )
    assert pq.read_table(tmp_path / "counts").num_rows == len(texts)


def test_url_filter_covers_all_pages_and_exact_duplicates_share_a_cluster(
    spark, data_dir, texts
):
    verdicts = dict(
        collect_sorted_rows(
            jobs.url_filter(spark, data_dir).select("page_id", "verdict")
        )
    )
    assert verdicts.keys() == column(data_dir, "pages", "page_id", "url").keys()
    clusters = dict(
        collect_sorted_rows(
            jobs.minhash_near_dedup(spark, data_dir).select("doc_id", "class_id")
        )
    )
    assert len({(text, clusters[doc_id]) for doc_id, text in texts.items()}) == len(
        set(texts.values())
    )


def write_corpus(spark, output_dir, rows, labels):
    corpus_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    corpus_df.write.parquet(f"{output_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, prose(30, 999))], "item_id INT, text STRING"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    texts = {n: (junk if n % 5 == 0 else prose)(100, n) for n in range(200)}
    # The email address is fictitious.
    texts |= {
        301: texts[1],
        302: replace_words(texts[2], {99}),
        303: prose(30, 999),
        304: f"{prose(400, 304)} a@example.org",
    }
    labels = [(n, int(n % 5 > 0)) for n in range(150)]
    docs_df = write_corpus(
        spark, tmp_path, [*texts.items(), (3, texts[3]), (None, prose(50, 400))], labels
    )
    expected_ids = set(texts)
    for (_, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 200, 5), [301, 302], [303], []], strict=False
    ):
        docs_df, input_columns = (
            stage(stage_fn(spark, docs_df, str(tmp_path))),
            docs_df.columns,
        )
        expected_ids -= set(dropped_ids)
        assert docs_df.columns == input_columns
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    masked = texts[304].replace("a@example.org", "[EMAIL]")
    for kind, start, end in reversed(
        brute_force.find_disclosing_spans(
            {doc_id: texts[doc_id] for doc_id in expected_ids}
        )[304]
    ):
        replacement = (
            "[REMOVED]"
            if kind == "removed"
            else f"{masked[start : start + 3].lower()}*"
        )
        masked = masked[:start] + replacement + masked[end:]
    assert collect_sorted_rows(
        docs_df.filter("doc_id = 304").select("text", "n_chars")
    ) == [(masked, len(masked))]

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in packed_rows) == sorted(expected_ids)
    (ids,) = (
        np.frombuffer(row.ids, "<u4").tolist()
        for row in packed_rows
        if row.doc_id == 304
    )
    assert ids == [*encode_texts(jobs.PACKING_TOKENIZER, {304: masked})[304], 1]


def test_resumed_pipeline_skips_completed_stages_and_cleans_up_scratch_files(
    spark, tmp_path, monkeypatch
):
    write_corpus(
        spark,
        tmp_path,
        [(1, prose(40, 1)), (2, prose(40, 1)), (3, prose(30, 999)), (4, prose(50, 4))],
        [],
    )
    scratch_dir = Path(new_scratch_path(spark)).parent
    completed_stages = []
    initial_paths = set(scratch_dir.iterdir())

    def make_interruptible_stage(name, stage_fn):
        def run_or_interrupt(*args):
            if len(completed_stages) > n_runs:
                raise Stopped
            completed_stages.append(name)
            return stage_fn(*args)

        return name, run_or_interrupt

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_interruptible_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    pipeline_dirs = str(tmp_path), str(tmp_path / "work")
    for n_runs in range(4):
        with pytest.raises(Stopped):
            corpus_pipeline.run(spark, *pipeline_dirs)
        assert (
            completed_stages == stage_names[: n_runs + 1]
            and set(scratch_dir.iterdir()) == initial_paths
        )
    n_runs = 4
    packed_df = corpus_pipeline.run(spark, *pipeline_dirs)
    assert (
        completed_stages == stage_names and set(scratch_dir.iterdir()) == initial_paths
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        jobs.tokenize_and_pack(documents(spark, {1: prose(40, 1), 4: prose(50, 4)}))
    )

    # Changing the input restarts the pipeline from the first stage.
    new_item_df = create_small_dataframe(
        spark, [(2, "new")], "item_id INT, text STRING"
    )
    new_item_df.write.parquet(f"{tmp_path}/benchmark.parquet", "append")
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, *pipeline_dirs)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], set()), ([(1, None), (2, ""), (3, prose(50_000, 1))], {1, 3})],
)
def test_pipeline_handles_edge_case_corpora_without_labels(
    spark, tmp_path, no_broadcasts, rows, kept
):
    write_corpus(spark, tmp_path, rows, [])
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept
