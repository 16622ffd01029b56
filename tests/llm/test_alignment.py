"""Test galloping intersection and tokenizer alignment against reference implementations. All texts are synthetic."""

import random
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import alignment, arrays, galloping, jobs
from halfstar.llm.tokenizer_pair import TokenizerPair, read_tokenizer_pair
from halfstar.llm.vocabulary import tokenizer_path
from halfstar.operators.joins import BROADCAST_CONFIG_KEY
from tests.llm import plain_alignment
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows, session_settings

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "\x01",
        "\xa0",
        " ",
        "~",
        " ~",
        ".",
        ",",
        ";",
        "):",
        "'s",
        "'",
        "42",
    ),
    *(
        "the",
        "The",
        "tokenisation",
        "é",
        "é",
        "ß",
        "語",
        "🙂",
        "�",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "http://",
    ),
]


@pytest.fixture(scope="module")
def files():
    return [tokenizer_path(name) for name in jobs.ALIGNED_TOKENIZERS]


def make_edge_case_texts(n_texts, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n_texts)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.tuples(*[st.sets(st.integers(1, 99), max_size=90)] * 2),
        max_size=5,
    )
)
def test_galloping_finds_common_boundaries_and_ranks_whichever_side_is_shorter(texts):
    # None represents a text without tokens. All other texts are 100 bytes long.
    a_lists, b_lists = (
        [
            [100 * n + end for end in sorted(text[side] | {100})] if text else []
            for n, text in enumerate(texts)
        ]
        for side in (0, 1)
    )
    a, b = (np.array(sum(lists, []), np.int64) for lists in (a_lists, b_lists))
    a_offsets, b_offsets = (
        arrays.lengths_to_offsets(list(map(len, lists))) for lists in (a_lists, b_lists)
    )
    result = galloping.intersect(a, a_offsets, b, b_offsets)
    assert (
        a[result.a_is_common].tolist()
        == b[result.b_is_common].tolist()
        == sorted(set(a) & set(b))
    )
    assert result.a_ranks.tolist() == [bisect_left(b, end) for end in a]


def test_cached_word_encoding_matches_whole_text_encoding(files):
    pair = TokenizerPair(*read_tokenizer_pair(*files))
    for seed in range(3):
        texts = [*make_edge_case_texts(3000, seed), "a▁b", "▁", "x ▁ y"]
        expected = [plain_alignment.tokens(text) for text in texts]
        for side, encoded in enumerate(pair.encode(pa.array(texts))):
            ids = [
                part.tolist() for part in np.split(encoded.ids, encoded.offsets[1:-1])
            ]
            assert ids == [
                [token_id for token_id, *_ in tokens_by_side[side]]
                for tokens_by_side in expected
            ]


def test_all_outputs_match_reference(spark, files):
    texts = dict(enumerate([*make_edge_case_texts(300, 9), prose(200, 1), None, "a▁b"]))
    rows = alignment.align_tokens(documents(spark, texts), *files).collect()
    assert len(rows) == len(texts)
    for row in rows:
        (a, b), groups = plain_alignment.tokens(
            texts[row.doc_id]
        ), plain_alignment.groups(texts[row.doc_id])
        assert (row.n_a, row.n_b, row.n_groups) == (len(a), len(b), len(groups))
        assert (row.a_ids, row.b_ids) == (
            [token[0] for token in a],
            [token[0] for token in b],
        )
        expected_cuts = [
            (i, j, x[2])
            for i, x in enumerate(a, 1)
            for j, y in enumerate(b, 1)
            if x[2] == y[2]
        ]
        assert list(map(tuple, row.cuts)) == expected_cuts
        expected_overlaps = [
            [j for j, y in enumerate(b) if y[1] < x[2] and x[1] < y[2]] for x in a
        ]
        assert [list(range(*overlap)) for overlap in row.overlaps] == expected_overlaps
        assert row.groups == plain_alignment.serialize_groups(groups)
        assert list(map(tuple, row.links)) == sorted(
            (*pair, n) for pair, n in plain_alignment.links(groups).items()
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 20_000, 0])
def test_edge_case_counts_match_reference_at_any_broadcast_threshold(
    spark, tmp_path, broadcast_bytes
):
    long_texts = [prose(120_000, 1), "a" * 50_001, "-" * 30_000, "語" * 9000]
    rows = [
        (None, "no id"),
        *enumerate([None, "", " ", "a▁b", *long_texts, *make_edge_case_texts(50, 1)]),
        *[(99, "twice")] * 2,
    ]
    documents(spark, rows).selectExpr("*", "1 AS links", "2 AS n_a").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with session_settings(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        assert collect_sorted_rows(
            jobs.cross_tokenizer_alignment(spark, str(tmp_path))
        ) == plain_alignment.compute_alignment_digests(rows)


def test_best_partners_uses_document_frequency_and_keeps_ties(spark, files):
    texts = {1: "12 12 12 12", 2: "hello", 3: "hello"}
    ((twelve_id,), digit_ids), ((hello_id,), piece_ids) = (
        plain_alignment.groups(text)[0] for text in ("12", "hello")
    )
    counts = alignment.LinkCounts.of(
        alignment.align_tokens(documents(spark, texts), *files, outputs=["links"])
    )
    assert len(digit_ids) == 3
    assert collect_sorted_rows(counts.best_partners()) == sorted(
        [(twelve_id, b, 1) for b in digit_ids] + [(hello_id, b, 2) for b in piece_ids]
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark, files):
    for texts, expected in [({}, []), ({1: None}, [(1, 0, 0, 0, 0, 0, 0)])]:
        aligned_df = alignment.align_tokens(
            documents(spark, texts), *files, outputs=["links"]
        )
        assert (
            collect_sorted_rows(alignment.LinkCounts.of(aligned_df).per_document())
            == expected
        )
    with pytest.raises(ValueError, match="Unknown outputs"):
        alignment.align_tokens(documents(spark, {}), *files, outputs=["spans"])
    with pytest.raises(ValueError, match="byte"):
        alignment.align_tokens(
            documents(spark, {}), tokenizer_path(jobs.PACKING_TOKENIZER), files[1]
        )
