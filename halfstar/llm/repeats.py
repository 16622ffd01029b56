"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a string of ``length`` bytes inside one document. It is a duplicate if the same bytes also
start earlier: in a document with a smaller id, or earlier in the same document.

1. Each task splits its documents into shards. A shard's suffix array and LCP array group identical
   windows together, and all but the earliest are marked as duplicates.
2. The remaining windows must be compared across shards. A window's *anchor* is its minimizer, the minimum
   hash of any short substring, so identical windows share an anchor, as do most adjacent windows.
   A run of windows with the same anchor is shuffled as one *segment* of text to that anchor's bucket. This
   shuffles about 3.5 times the text size before compression, versus ``length`` times for individual windows.
   Segments are batched into parcels and routed in one hop for up to about 32 GB of text, or two for up to 256 TB.
3. Each bucket deduplicates its segments and drops those whose anchor occurs only once. It splits the rest
   into shards in corpus order and merges their suffix arrays incrementally: a window found by binary
   search in the merged array is a duplicate, and any other window is inserted.

Hashes are only used for partitioning. Every duplicate is confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, xxhash64

from halfstar.llm import arrays, parcels, suffix_arrays
from halfstar.llm.tables import drop_null_ids, map_texts
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import stage

_ANCHOR_BYTES = 24
_TEXT_BYTES_PER_BUCKET = 4 << 20
_TEXT_BYTES_PER_TASK = 256 << 20

# Hot anchors are detected by sampling. The sample only affects partitioning, never the result.
_HOT_ANCHOR_SAMPLE_HITS = 200
_MAX_HOT_ANCHORS = 100_000

_SEGMENTS_SCHEMA = "doc_id BIGINT, start INT, size INT, bytes BINARY, anchor BIGINT"
_SPANS_SCHEMA = "doc_id BIGINT, start INT, size INT"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_repeats(
    documents: DataFrame,
    length: int = 100,
    shard_bytes: int = 1 << 18,
    hot_anchor_threshold: int = 50_000,
    fan_out: int = parcels.ShuffleRouter.fan_out,
) -> DataFrame:
    """Remove all bytes covered by a duplicate window and return ``(doc_id, n_bytes, removed, kept)``.

    ``removed`` lists the maximal removed byte ranges, with exclusive ends. ``kept`` is binary because a range
    can split a multi-byte character. Duplicates are detected on the original input and may overlap their
    earlier occurrence. ``shard_bytes``, ``hot_anchor_threshold`` and ``fan_out`` bound the work per task and
    do not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Long texts are split across
    several shards. Rows with a null id are dropped. Duplicate rows count as one document: they are not
    matched against each other, and each gets the same result. Other columns are ignored, and
    empty input returns no rows.
    """
    if (
        not 8 <= length <= shard_bytes // 2
        or shard_bytes > suffix_arrays.MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"Need 8 <= length <= shard_bytes / 2 and shard_bytes <= {suffix_arrays.MAX_SHARD_BYTES}"
        )
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    texts = drop_null_ids(documents).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(coalesce(text, '') AS BINARY) AS bytes",
    )
    n_bytes = texts.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
    n_tasks = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_TASK),
    )
    n_buckets = n_tasks * max(1, math.ceil(n_bytes / n_tasks / _TEXT_BYTES_PER_BUCKET))
    chunks = _split_with_overlap(texts, length, shard_bytes)
    finder = _RepeatFinder(
        length, shard_bytes, parcels.ShuffleRouter(n_buckets, fan_out)
    )
    finder = replace(
        finder, crowded=_find_hot_anchors(chunks, finder, hot_anchor_threshold)
    )

    def find_duplicate_spans(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in finder.merge_bucket(bucket):
            yield from spans.to_batches()

    map_output = map_texts(chunks, finder.sort_shards, parcels.PARCEL_SCHEMA)
    spans = stage(
        finder.route.deliver(map_output, n_tasks).applyInArrow(
            find_duplicate_spans, _SPANS_SCHEMA
        )
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        expr("collect_list(struct(start, start + size AS end)) AS spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _split_with_overlap(texts: DataFrame, length: int, chunk_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks of at most ``chunk_bytes``, so each window lies in exactly one chunk."""
    step = chunk_bytes - length + 1
    starts = expr(f"explode(sequence(0, length(bytes) - {length}, {step})) AS start")
    exploded = texts.filter(F.length("bytes") >= length).select(
        "doc_id", "bytes", starts
    )
    return exploded.selectExpr(
        "doc_id", "start", f"substring(bytes, start + 1, {chunk_bytes}) AS bytes"
    )


def _find_hot_anchors(
    chunks: DataFrame, finder: _RepeatFinder, threshold: int
) -> np.ndarray:
    """Return the anchors with more than about ``threshold`` distinct segments, such as those from boilerplate."""
    sample_fraction = min(1.0, _HOT_ANCHOR_SAMPLE_HITS / threshold)
    segments = chunks.sample(sample_fraction, seed=0).mapInArrow(
        finder.all_segments, _SEGMENTS_SCHEMA
    )
    counts = segments.groupBy("anchor").agg(
        count_distinct(xxhash64("bytes")).alias("n")
    )
    hot_anchors = (
        counts.filter(col("n") > sample_fraction * threshold)
        .orderBy(desc("n"))
        .take(_MAX_HOT_ANCHORS)
    )
    return np.sort(np.array([row.anchor for row in hot_anchors], np.int64))


class _Shard:
    """A batch of ``(doc_id, start, bytes)`` rows concatenated into one byte buffer."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        self.length = length
        self.doc_ids = rows["doc_id"].to_numpy()
        self.starts = rows["start"].to_numpy()
        self.data, self.offsets = arrays.to_byte_buffer(rows["bytes"])
        self.is_window = np.ones(len(self.data), bool)
        self.is_window[(self.offsets[1:, None] - np.arange(1, length)).ravel()] = False

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and a mask of the positions whose window also occurs earlier in this shard."""
        suffix_array = suffix_arrays.build_suffix_array(self.data)
        matches_previous = (
            suffix_arrays.build_lcp_array(self.data, suffix_array) >= self.length
        )
        match_indices = np.flatnonzero(
            matches_previous | np.append(matches_previous[1:], False)
        )
        groups = np.cumsum(~matches_previous[match_indices])
        positions = suffix_array[match_indices]
        groups = groups[self.is_window[positions]]
        positions = positions[self.is_window[positions]]
        row_sort_keys = (
            np.unique(self.doc_ids, return_inverse=True)[1] << 32 | self.starts
        )
        sort_keys = (
            np.repeat(row_sort_keys - self.offsets[:-1], np.diff(self.offsets))[
                positions
            ]
            + positions
        )
        min_keys = np.full(len(match_indices) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_keys, groups, sort_keys)
        is_duplicate = np.zeros(len(self.data), bool)
        is_duplicate[positions] = sort_keys > min_keys[groups]
        return suffix_array, is_duplicate

    def spans(self, window_mask: np.ndarray) -> pa.Table:
        """Return the byte ranges covered by the selected windows."""
        run_starts, run_ends = arrays.runs(window_mask, self.offsets)
        doc_ids, starts = self._locate(run_starts)
        return _build_span_table(
            doc_ids, starts, run_ends - run_starts + self.length - 1
        )

    def segments(self, window_mask: np.ndarray, anchors: np.ndarray) -> pa.Table:
        """Return one text segment for each run of selected windows that share an anchor."""
        run_starts, run_ends = arrays.runs(
            window_mask, np.flatnonzero(arrays.changes(anchors))
        )
        sizes = run_ends - run_starts + self.length - 1
        text = arrays.to_binary_array(
            self.data[arrays.concat_ranges(sizes, run_starts)],
            arrays.lengths_to_offsets(sizes),
        )
        payload = {"bytes": text, "anchor": anchors[run_starts]}
        doc_ids, starts = self._locate(run_starts)
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": starts,
                "size": sizes.astype(np.int32),
                **payload,
            }
        )

    def differ(self, positions: np.ndarray, other_positions: np.ndarray) -> np.ndarray:
        """Check whether each pair of positions maps to different corpus locations. Duplicate rows share a location."""
        (doc_ids, starts), (other_ids, other_starts) = self._locate(
            positions
        ), self._locate(other_positions)
        return (doc_ids != other_ids) | (starts != other_starts)

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return self.doc_ids[rows], (
            positions - self.offsets[rows] + self.starts[rows]
        ).astype(np.int32)


@dataclass(frozen=True, eq=False)
class _RepeatFinder:
    """Map-side and reduce-side logic for finding duplicate windows."""

    length: int
    shard_bytes: int
    route: parcels.ShuffleRouter
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def all_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the segments of all windows, including duplicates."""
        for shard in self._shards(batches):
            yield from shard.segments(
                shard.is_window, self._anchors(shard.data)
            ).to_batches()

    def sort_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield parcels with each shard's local duplicate spans and the segments of its remaining windows."""
        spans, segments, buffered_bytes = [], [], 0
        for shard in self._shards(batches):
            _, is_duplicate = shard.sort()
            spans.append(shard.spans(is_duplicate))
            segments.append(
                shard.segments(
                    shard.is_window & ~is_duplicate, self._anchors(shard.data)
                )
            )
            buffered_bytes += spans[-1].nbytes + segments[-1].nbytes
            if buffered_bytes > parcels.BUFFER_BYTES:
                yield from self._post(spans, segments)
                spans, segments, buffered_bytes = [], [], 0
        if segments:
            yield from self._post(spans, segments)

    def merge_bucket(self, bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield one bucket's duplicate spans. Segments are deduplicated as they are read, so copies use no memory."""
        distinct = None
        for table in parcels.unpack(bucket):
            if "bytes" in table.column_names:
                distinct, table = _deduplicate_segments(
                    [table] if distinct is None else [distinct, table]
                )
            yield table.select(["doc_id", "start", "size"])
        if distinct is not None:
            _, anchor_indices, n_segments = np.unique(
                distinct["anchor"].to_numpy(), return_inverse=True, return_counts=True
            )
            yield from self._merge_shards(
                distinct.filter(n_segments[anchor_indices] > 1)
            )

    def _merge_shards(self, segments: pa.Table) -> Iterator[pa.Table]:
        if not segments.num_rows:
            return
        (sorted_batch,) = (
            segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        combined = _Shard(sorted_batch, self.length)
        merged = np.zeros(0, np.int64)
        shard_offset = 0
        for shard in self._shards([sorted_batch]):
            suffix_array, is_duplicate = shard.sort()
            candidates = (
                suffix_array[(shard.is_window & ~is_duplicate)[suffix_array]]
                + shard_offset
            )
            insert_at, found = suffix_arrays.search(
                combined.data, merged, candidates, self.length
            )
            is_duplicate[candidates[found] - shard_offset] = combined.differ(
                candidates[found], merged[insert_at[found]]
            )
            merged = np.insert(merged, insert_at[~found], candidates[~found])
            shard_offset += len(shard.data)
            yield shard.spans(is_duplicate)

    def _shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Shard]:
        for rows in arrays.chunks(
            batches, "bytes", self.shard_bytes, max_rows=self.shard_bytes
        ):
            yield _Shard(rows, self.length)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of the window at each position, replacing hot anchors with a hash of the full window."""
        width = min(_ANCHOR_BYTES, self.length) // 8 * 8
        words = suffix_arrays.sliding_uint64(data)
        hashes = np.zeros(len(data) - width + 1, np.uint64)
        for offset in range(0, width, 8):
            hashes = arrays.mix64(hashes + words[offset : offset + len(hashes)])
        anchors = hashes.view(np.int64).copy()
        n_covered = 1
        hashes_per_window = self.length - width + 1
        while n_covered < hashes_per_window:
            step = min(n_covered, hashes_per_window - n_covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            n_covered = n_covered + step
        if len(self.crowded):
            hot_positions = np.flatnonzero(
                self.crowded.take(np.searchsorted(self.crowded, anchors), mode="clip")
                == anchors
            )
            window_hashes = np.zeros(len(hot_positions), np.uint64)
            for offset in [
                *range(0, hashes_per_window - 1, width),
                hashes_per_window - 1,
            ]:
                window_hashes = arrays.mix64(
                    window_hashes + hashes[hot_positions + offset]
                )
            anchors[hot_positions] = window_hashes.view(np.int64)
        return anchors

    def _post(
        self, spans: list[pa.Table], segments: list[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        """Route segments to their anchor's bucket, where 32 bits of the anchor suffice. Spans just pass through."""
        distinct, duplicate_spans = _deduplicate_segments(segments)
        yield from self.route.post(distinct, distinct["anchor"].to_numpy())
        all_spans = pa.concat_tables([*spans, duplicate_spans])
        yield from self.route.post(all_spans, all_spans["doc_id"].to_numpy())


def _deduplicate_segments(tables: list[pa.Table]) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each distinct segment and the spans of its later duplicates."""
    segments = pa.concat_tables(tables)
    doc_ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    encoded = pc.dictionary_encode(segments["bytes"])
    codes = pa.chunked_array(
        [chunk.indices for chunk in encoded.chunks], pa.int32()
    ).to_numpy()
    order = np.lexsort((starts, doc_ids, codes))
    first_indices = order[arrays.changes(codes[order])][codes]
    is_duplicate = (doc_ids != doc_ids[first_indices]) | (
        starts != starts[first_indices]
    )
    sizes = segments["size"].to_numpy()
    return segments.filter(first_indices == np.arange(len(codes))), _build_span_table(
        doc_ids[is_duplicate], starts[is_duplicate], sizes[is_duplicate]
    )


def _build_span_table(
    doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    return pa.table(
        {"doc_id": doc_ids, "start": starts, "size": sizes.astype(np.int32)}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in arrays.chunks(batches, "bytes"):
        data, offsets = arrays.to_byte_buffer(rows["bytes"])
        spans = rows["spans"].flatten()
        base_offsets = np.repeat(
            offsets[:-1], pc.list_value_length(rows["spans"]).fill_null(0).to_numpy()
        )
        coverage_deltas = np.zeros(len(data) + 1, np.int32)
        np.add.at(coverage_deltas, base_offsets + spans.field("start").to_numpy(), 1)
        np.add.at(coverage_deltas, base_offsets + spans.field("end").to_numpy(), -1)
        is_covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        starts, ends = arrays.runs(is_covered, offsets)
        run_offsets = np.searchsorted(starts, offsets)
        base_offsets = offsets[arrays.offsets_to_row_indices(run_offsets)]
        removed = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    run_offsets.astype(np.int32), removed
                ),
                "kept": arrays.to_binary_array(
                    data[~is_covered],
                    offsets - arrays.lengths_to_offsets(ends - starts)[run_offsets],
                ),
            }
        )
