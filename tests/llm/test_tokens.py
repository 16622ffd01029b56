"""Test token counts and packing against full-text encodings from the tokenizers library."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from halfstar.llm import packing, vocabulary
from halfstar.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from halfstar.llm.token_counts import count_tokens, find_single_token_strings
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows

# Text fragments that tokenizers treat specially, concatenated at random to build test inputs.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
        "\0",
    ),
    *(
        "the",
        "It",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "ñ",
        "語",
        "🙂",
        "1234",
        "½",
        "!?",
        "<",
        "«",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        None,
        "",
        prose(60_000, 1),
        "x" * 50_000,
        *(prose(rng.randint(1, 60), seed) for seed in range(150)),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(1500)
    ]
    return [*enumerate(texts), (5, texts[5]), (None, "no id")]


def encode_with_reference_tokenizer(file_name, rows):
    tokenizer = Tokenizer.from_file(vocabulary.tokenizer_path(file_name))
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in rows
    }


def test_token_counts_match_reference_tokenizer(spark, rows):
    counts = count_tokens(
        documents(spark, rows), vocabulary.tokenizer_path(COUNTING_TOKENIZER)
    ).collect()
    ids = encode_with_reference_tokenizer(COUNTING_TOKENIZER, rows)
    assert len(counts) == len(rows)
    assert {row[:3] for row in counts} == {
        (doc_id, len((text or "").encode()), len(ids[doc_id])) for doc_id, text in rows
    }


def test_trailing_whitespace_tokenization_is_independent_of_next_document(spark):
    docs_df = documents(spark, dict.fromkeys(range(3), "end\n\n"), 1)
    assert {
        row.n_tokens
        for row in count_tokens(
            docs_df, vocabulary.tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
    } == {2}


def test_common_words_are_counted_without_bpe_merges(spark):
    docs_df = documents(spark, {1: "the house is red", 2: "the kodarima"})
    common_row, rare_row = collect_sorted_rows(
        count_tokens(docs_df, vocabulary.tokenizer_path(COUNTING_TOKENIZER))
    )
    assert common_row == (1, 16, 4, 4)
    assert rare_row[3] == 1 < rare_row[2]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocab_entries = ["a", "b", "c", "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {s: n for n, s in enumerate(vocab_entries)},
            [("b", "c"), ("a", "b"), ("ab", "c")],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == set(vocab_entries) - {"abc"}
    assert collect_sorted_rows(
        count_tokens(documents(spark, {1: "abc ab"}), str(tmp_path / "tiny.json"))
    ) == [(1, 6, 3, 1)]


def test_rejects_tokenizer_with_tokens_spanning_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="neighbouring words"):
        vocabulary.read_tokenizer_json(str(tmp_path / "spanning.json"))


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_best_fit_matches_linear_scan_of_open_bins(sizes, max_open):
    packer, loads, open_loads = (
        packing.BestFitPacker(20, max_open),
        defaultdict(int),
        [],
    )
    for size in sizes:
        best_fit_load = max(
            (load for load in open_loads if load + size <= 20), default=0
        )
        if best_fit_load:
            open_loads.remove(best_fit_load)
        elif size < 20 and len(open_loads) == max_open:
            open_loads.remove(max(open_loads))
        open_loads += [best_fit_load + size] * (best_fit_load + size < 20)
        bin_id, offset = packer.place(size)
        assert offset == best_fit_load == loads[bin_id]
        loads[bin_id] += size
        assert packer.n_open == len(open_loads) <= max_open


def test_packing_round_trips_all_documents(spark, rows, monkeypatch):
    monkeypatch.setattr(vocabulary, "_CACHE_BYTES", 4000)
    monkeypatch.setattr(vocabulary, "TEXT_ROWS_AT_ONCE", 100)
    pieces_df = packing.split_into_pieces(
        documents(spark, rows),
        vocabulary.tokenizer_path(PACKING_TOKENIZER),
        1,
        capacity=128,
    )
    packed_df = packing.pack_pieces(pieces_df, n_streams=3, capacity=128, max_open=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    ids = encode_with_reference_tokenizer(PACKING_TOKENIZER, rows)
    packed_rows = packed_df.collect()
    for row in packed_rows:
        assert row.start == 128 * row.piece
        expected = [*ids[row.doc_id], 1][row.start : row.start + 128]
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length] == expected
        )
    n_tokens = sum(len(ids[doc_id]) + 1 for doc_id, _ in rows)
    assert (
        sum(row.length for row in packed_rows)
        == sum(map(len, sequences.values()))
        == n_tokens
    )
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= 1.01 * n_tokens / 128 + 3
    assert collect_sorted_rows(
        packing.pack_pieces(packed_df.repartition(2), 3, 128, 64)
    ) == collect_sorted_rows(packed_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, {})
    pieces_df = packing.split_into_pieces(
        empty_df, vocabulary.tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert (
        packing.pack_pieces(pieces_df, packing.choose_num_streams(empty_df)).count()
        == 0
    )
    assert (
        count_tokens(empty_df, vocabulary.tokenizer_path(COUNTING_TOKENIZER)).count()
        == 0
    )
