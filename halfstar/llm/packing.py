"""Pack tokenised documents into fixed-size training sequences, splitting only documents that are too long."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    desc,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from halfstar.llm import arrays, vocabulary
from halfstar.llm.tables import map_texts, select_texts

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_DOCUMENTS_PER_STREAM = 8192


class BestFitPacker:
    """Online best-fit bin packing with at most ``max_open`` open bins. The fullest is closed when another is needed.

    A bitset tracks free space: bit ``n`` is set if an open bin has ``n`` free slots. The best fit for an item is
    the lowest set bit at or above its size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.n_bins = self.n_open = 0
        self._free_sizes = 0
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"An item of size {size} does not fit bins of {self.capacity}"
            )
        if candidate_bits := self._free_sizes >> size:
            free_space = size + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if size < self.capacity and self.n_open == self.max_open:
                self._take(_lowest_set_bit(self._free_sizes))
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if remaining := free_space - size:
            self._bins_by_free[remaining].append(bin_id)
            self._free_sizes |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only a document's last piece can be shorter. ``start`` is the
    piece's token offset within the document, and ``ids`` holds its token ids as little-endian uint32 values.

    A null or empty text yields only ``end_id``. Every row is processed, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.read_tokenizer_json(tokenizer_file)}
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the word cache here keeps it warm.
        state = broadcast_state.value
        if "cache" not in state:
            tokenizer = vocabulary.load(state["definition"])
            state["cache"] = vocabulary.WordCache(
                tokenizer, vocabulary.WordEncoder(tokenizer)
            )
        for chunk in arrays.chunks(
            batches, "text", vocabulary.TEXT_BYTES_AT_ONCE, vocabulary.TEXT_ROWS_AT_ONCE
        ):
            token_ids, offsets = state["cache"].numbers(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            token_counts = np.diff(offsets) + 1
            n_pieces = -(-token_counts // capacity)
            row_indices = arrays.offsets_to_row_indices(
                arrays.lengths_to_offsets(n_pieces)
            )
            piece_indices = arrays.concat_ranges(n_pieces)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        token_ids, 4 * arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    return map_texts(select_texts(documents), tokenise_and_split, _PIECES_SCHEMA)


def choose_num_streams(documents: DataFrame) -> int:
    """Choose the number of independent packing streams for a corpus. Each may leave about one sequence half empty."""
    return max(1, math.ceil(documents.count() / _DOCUMENTS_PER_STREAM))


def pack_pieces(
    pieces: DataFrame, n_streams: int, capacity: int = 4096, max_open: int = 512
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, piece, length, ...)`` rows, replacing those columns if present.

    Pieces are hash-partitioned into ``n_streams`` streams. Each stream is packed by a ``BestFitPacker`` with
    ``max_open`` open bins, so task memory does not depend on stream length. A stream is processed in groups of
    about ``max_open`` documents, each sorted longest first, so that a group's short pieces fill the bins opened
    by its long ones before those bins are closed.

    Ties are broken by id, so the result is deterministic across input partitionings and task retries. Duplicate
    rows are packed once per occurrence, and empty input returns no rows.
    """
    if max_open < 1:
        raise ValueError("max_open must be at least 1")
    pieces = pieces.drop("sequence_id", "offset")
    stream_id = pmod(xxhash64("doc_id", "piece"), lit(n_streams))
    # A sequence id holds the stream id in its upper 32 bits and the bin id in its lower 32 bits.
    with_streams = pieces.withColumns(
        {"sequence_id": shiftleft(stream_id, 32), "offset": lit(0).cast("long")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_base_id, packer = None, None
        for batch in batches:
            base_ids = batch["sequence_id"].to_numpy()
            placements = np.zeros((batch.num_rows, 2), np.int64)
            for row, (base_id, size) in enumerate(
                zip(base_ids.tolist(), batch["length"].to_pylist(), strict=True)
            ):
                if base_id != current_base_id:
                    current_base_id = base_id
                    packer = BestFitPacker(capacity, max_open)
                placements[row] = packer.place(size)
            yield pa.record_batch(
                [*batch.columns[:-2], base_ids + placements[:, 0], placements[:, 1]],
                batch.schema.names,
            )

    group_id = pmod(
        F.hash("doc_id", "piece"), lit(math.ceil(_DOCUMENTS_PER_STREAM / max_open))
    )
    sort_keys = ["sequence_id", group_id, desc("length"), "doc_id", "piece"]
    return (
        with_streams.repartition("sequence_id")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, with_streams.schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences ``(sequence_id, length, doc_ids, offsets, ids)``.

    Pieces are ordered by offset, which is unique within a sequence, and no sequence exceeds the capacity. A null
    ``doc_id`` is preserved in ``doc_ids``, and duplicate rows appear once per occurrence. Other columns are
    ignored, and empty input returns no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    concat_ids_sql = (
        "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_ids_sql,
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
