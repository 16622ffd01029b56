"""Exact BPE token counts that skip the merge loop for pre-tokens known to be a single token."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from halfstar.llm import arrays, vocabulary
from halfstar.llm.tables import select_texts


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_direct)`` per row, with counts matching the ``tokenizers`` library.

    ``n_direct`` is the number of tokens counted without running the merge loop. No BOS or EOS tokens are added, and a
    special token inside a text counts as one token. The tokenizer must have a pre-tokenizer and no normaliser.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Each input row produces one
    output row, including duplicates and null ids. Extra columns are ignored, and empty input returns no rows.
    """
    definition = vocabulary.read_tokenizer_json(tokenizer_file)
    tokenizer = vocabulary.load(definition)
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        raise ValueError(
            "The shortcut needs a tokenizer with a pre-tokenizer and without a normaliser."
        )
    sc = documents.sparkSession.sparkContext
    broadcast_state = sc.broadcast(
        {"definition": definition, "whole": find_single_token_strings(tokenizer)}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so a word cache stored there is reused too.
        state = broadcast_state.value
        if "cache" not in state:
            worker_tokenizer = vocabulary.load(state["definition"])
            state["cache"] = vocabulary.WordCache(
                worker_tokenizer, _WordTokenCounter(worker_tokenizer, state["whole"])
            )
        for chunk in arrays.chunks(
            batches, "text", vocabulary.TEXT_BYTES_AT_ONCE, vocabulary.TEXT_ROWS_AT_ONCE
        ):
            counts, offsets = state["cache"].numbers(chunk["text"])
            n_direct, n_merged = (
                arrays.segment_sum(counts[start::2], offsets // 2) for start in (0, 1)
            )
            n_bytes = np.diff(arrays.to_byte_buffer(chunk["text"])[1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": n_direct + n_merged,
                    "n_direct": n_direct,
                }
            )

    return select_texts(documents).mapInArrow(
        count_partition,
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, n_direct BIGINT",
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that BPE encodes as exactly one token.

    Vocabulary membership is not enough: a higher-priority merge can consume characters that the entry's own
    merges need. Each entry is therefore tokenized once, before any text is read.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    )


class _WordTokenCounter:
    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self._whole = whole
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._around_special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        ).split

    def __call__(self, words: pa.Array) -> pa.Array:
        return vocabulary.pack_uint32_lists(
            map(self._count, vocabulary.to_string_list(words))
        )

    def _count(self, word: str) -> tuple[int, int]:
        """Return how many tokens of ``word`` are counted directly and how many come from the merge loop."""
        parts = self._around_special(word)
        n_direct, n_merged = len(parts) - 1, 0
        for part in parts:
            for pre_token, _ in self._pre_tokenize(part):
                if pre_token in self._whole:
                    n_direct += 1
                else:
                    n_merged += len(self._merge(pre_token))
        return n_direct, n_merged
