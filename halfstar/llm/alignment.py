"""Align two tokenisations of the same texts, to transfer logits, labels or embeddings between them.

Token boundaries shared by both tokenizers split a text into *groups*. They are found by galloping intersection
of the two lists of end byte offsets: the matching indices delimit the groups, and the ranks of a token's start and
end give the range of tokens it overlaps in the other tokenisation. Every A token in a group is *linked* to every
B token in it. Links are counted per id pair rather than enumerated, so a group of a million identical tokens
produces one row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    monotonically_increasing_id,
    struct,
)

from halfstar.llm import arrays, galloping
from halfstar.llm.tables import map_texts, select_texts
from halfstar.llm.tokenizer_pair import TokenizerPair, TokenBatch, read_tokenizer_pair
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import stage

OUTPUT_TYPES = {
    "a_ids": "ARRAY<INT>",
    "b_ids": "ARRAY<INT>",
    "cuts": "ARRAY<STRUCT<a_end: INT, b_end: INT, byte_end: INT>>",
    "overlaps": "ARRAY<STRUCT<b_start: INT, b_end: INT>>",
    "groups": "STRING",
    "links": "ARRAY<STRUCT<a_id: INT, b_id: INT, n: BIGINT>>",
}

# The row index within a batch and two token ids are packed into one 63-bit sort key.
_ID_BITS = 24
_MAX_BATCH_ROWS = 1 << 12
_MAX_BATCH_BYTES = 1 << 19
# Separator after an id in the ``groups`` string: within a side, between sides, between groups, or at the end.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    documents: DataFrame,
    a_file: str,
    b_file: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Return ``(doc_id, n_a, n_b, n_groups)`` and the requested ``outputs`` for each row, without a shuffle.

    ``a_file`` is a byte-level ``tokenizers`` file, applied to the text with a leading space. ``b_file`` is a
    SentencePiece BPE model with byte fallback, which adds that space itself. The available outputs are:

    - ``a_ids`` and ``b_ids``: the token ids.
    - ``cuts``: each group's end offsets in A tokens, B tokens and bytes (including the leading space).
    - ``overlaps``: for each A token, the range of B tokens that share a byte with it, end exclusive.
    - ``groups``: the ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: each linked id pair, in ascending order, with its link count in this text.

    A text that is null, empty or not round-tripped byte for byte by both tokenizers has no tokens, so it gets zero
    counts and empty outputs. Long texts are not truncated. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored, and an empty input returns no rows.
    """
    if unknown := set(outputs) - OUTPUT_TYPES.keys():
        raise ValueError(
            f"Unknown outputs {sorted(unknown)}; choose from {list(OUTPUT_TYPES)}"
        )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"files": read_tokenizer_pair(a_file, b_file)}
    )
    schema = dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups"], "BIGINT") | {
        name: OUTPUT_TYPES[name] for name in outputs
    }
    names = list(schema)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which also preserves the tokenizers' word cache.
        state = broadcast_state.value
        if "spellings" not in state:
            state["pair"] = TokenizerPair(*state["files"])
            state["spellings"] = pa.array(
                [
                    f"{token_id}{sep}"
                    for token_id in range(state["pair"].n_ids)
                    for sep in _SEPARATORS
                ]
            )
        for batch in arrays.chunks(batches, "text", _MAX_BATCH_BYTES, _MAX_BATCH_ROWS):
            aligned = _BatchAlignment(
                *state["pair"].encode(batch["text"]), state["spellings"]
            )
            yield pa.record_batch(
                [batch["doc_id"], *(getattr(aligned, name)() for name in names[1:])],
                names,
            )

    return map_texts(
        select_texts(documents),
        align_batches,
        ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items()),
    )


@dataclass(frozen=True)
class LinkCounts:
    """Materialised alignments and the document frequency of each linked id pair.

    Each row counts as a document, including duplicates and rows with a null id. An empty input returns no rows.
    """

    alignments: DataFrame
    pairs: Lookup

    @classmethod
    def of(cls, alignments: DataFrame) -> LinkCounts:
        """Compute the counts from an ``align_tokens`` result that includes the ``links`` output."""
        other_cols = struct(
            *(col(f"`{name}`") for name in alignments.columns if name != "links")
        ).alias("others")
        staged = stage(
            alignments.select(
                monotonically_increasing_id().alias("row"), "links", other_cols
            )
        )
        counts = (
            staged.select(inline_outer("links"))
            .groupBy("a_id", "b_id")
            .agg(count("*").alias("n_documents"))
        )
        # Window partitions are bounded: each A id has at most one row per B id.
        is_best = col("n_documents") == F.max("n_documents").over(
            Window.partitionBy("a_id")
        )
        flagged_counts = counts.filter("a_id IS NOT NULL").withColumn(
            "is_best", is_best
        )
        pairs = Lookup.staged(
            flagged_counts, "a_id", "b_id", n="coalesce(sum(n_documents), 0)"
        )
        return cls(staged, pairs.with_head_by_share("n_documents", pairs.totals["n"]))

    def best_partners(self) -> DataFrame:
        """Return ``(a_id, b_id, n_documents)`` for each A id's top B ids by document frequency, including ties."""
        return self.pairs.table.filter("is_best").drop("is_best")

    def per_document(self) -> DataFrame:
        """Return the alignments with ``n_links, n_best, count_sum`` replacing ``links`` and any same-named columns.

        ``n_best`` counts the links whose pair is in ``best_partners``, and ``count_sum`` is the sum of the links'
        document frequencies.
        """
        metrics = {
            "n_links": "n",
            "n_best": "if(is_best, n, 0)",
            "count_sum": "n * n_documents",
        }
        links = join_lookups(
            self.alignments.select("row", inline_outer("links")),
            self.pairs,
            how="inner",
        )
        totals = links.groupBy("row").agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items())
        )
        joined = (
            self.alignments.drop("links")
            .join(totals, "row", "left")
            .fillna(0, list(metrics))
        )
        passthrough_cols = (
            name
            for name in joined.schema["others"].dataType.names
            if name not in metrics
        )
        return joined.select(
            *(col("others")[name].alias(name) for name in passthrough_cols), *metrics
        )


class _BatchAlignment:
    """Token alignment for a batch of texts. Each public method computes the output column of the same name."""

    def __init__(self, a: TokenBatch, b: TokenBatch, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._spellings = id_strings
        self._common = galloping.intersect(a.ends, a.offsets, b.ends, b.offsets)
        # Group offsets into each side's tokens, then text offsets into the groups.
        self._a_cuts = np.append(0, np.flatnonzero(self._common.a_is_common) + 1)
        self._b_cuts = np.append(0, np.flatnonzero(self._common.b_is_common) + 1)
        self._offsets = np.searchsorted(self._a_cuts, a.offsets)
        self._a_groups, self._b_groups = arrays.offsets_to_row_indices(
            self._a_cuts
        ), arrays.offsets_to_row_indices(self._b_cuts)

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._offsets)

    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a.offsets, self._a.ids)

    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b.offsets, self._b.ids)

    def cuts(self) -> pa.Array:
        first_groups = np.repeat(self._offsets[:-1], self.n_groups())
        boundaries = {
            "a_end": self._a_cuts,
            "b_end": self._b_cuts,
            "byte_end": np.append(0, self._a.ends)[self._a_cuts],
        }
        fields = {
            name: (offsets[1:] - offsets[first_groups]).astype(np.int32)
            for name, offsets in boundaries.items()
        }
        return _build_struct_list_array(self._offsets, **fields)

    def overlaps(self) -> pa.Array:
        ranks = self._common.a_ranks
        text_starts = np.repeat(self._b.offsets[:-1], self.n_a())
        starts = np.append(0, ranks + self._common.a_is_common)[:-1]
        ranges = {
            "b_start": (starts - text_starts).astype(np.int32),
            "b_end": (ranks + 1 - text_starts).astype(np.int32),
        }
        return _build_struct_list_array(self._a.offsets, **ranges)

    def groups(self) -> pa.Array:
        a, b, n_seps = self._a, self._b, len(_SEPARATORS)
        codes = np.empty(len(a.ids) + len(b.ids), np.int32)
        codes[np.arange(len(a.ids)) + self._b_cuts[self._a_groups]] = (
            n_seps * a.ids + self._common.a_is_common
        )
        codes[np.arange(len(b.ids)) + self._a_cuts[1:][self._b_groups]] = (
            n_seps * b.ids + 2 * self._common.b_is_common
        )
        offsets = a.offsets + b.offsets
        codes[offsets[1:][self.n_groups() > 0] - 1] += 1
        data, starts = arrays.to_byte_buffer(self._spellings.take(codes))
        return arrays.to_binary_array(data, starts[offsets]).view(pa.string())

    def links(self) -> pa.Array:
        a_groups, a_ids, a_counts = _count_ids_per_group(self._a_groups, self._a.ids)
        b_groups, b_ids, b_counts = _count_ids_per_group(self._b_groups, self._b.ids)
        b_offsets = arrays.lengths_to_offsets(np.bincount(b_groups))
        fanout = np.diff(b_offsets)[a_groups]
        b_indices = arrays.concat_ranges(fanout, b_offsets[a_groups])
        a_keys = (
            arrays.offsets_to_row_indices(self._offsets)[a_groups] << _ID_BITS | a_ids
        )
        keys = np.repeat(a_keys << _ID_BITS, fanout) | b_ids[b_indices]
        pairs, counts = arrays.unique_counts(keys)
        # Ids rarely repeat within a group, so add the extra links afterwards instead of sorting the weights too.
        weights = np.repeat(a_counts, fanout) * b_counts[b_indices]
        repeated = np.flatnonzero(weights > 1)
        np.add.at(counts, np.searchsorted(pairs, keys[repeated]), weights[repeated] - 1)
        offsets = np.searchsorted(pairs, np.arange(len(self._offsets)) << 2 * _ID_BITS)
        return _build_struct_list_array(
            offsets,
            a_id=_extract_token_id(pairs >> _ID_BITS),
            b_id=_extract_token_id(pairs),
            n=counts,
        )


def _count_ids_per_group(
    groups: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, token id and occurrence count of each distinct (group, id) pair."""
    keys, counts = arrays.unique_counts(groups << _ID_BITS | ids)
    return keys >> _ID_BITS, _extract_token_id(keys), counts


def _extract_token_id(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) & (1 << _ID_BITS) - 1


def _build_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
