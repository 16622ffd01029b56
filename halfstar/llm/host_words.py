"""Segment host names like ``cheapcasinochips.example`` into words, using Viterbi decoding over corpus word counts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    unhex,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.tables import filter_by_index, clean_text
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import stage, stage_with_metrics

_LETTER_RUN_PATTERN = r"\p{L}++"
# Words are joined on a prefix of at most this many letters, then compared in full.
_MAX_PREFIX_LENGTH = 32
# Log-probability penalty per letter of an out-of-vocabulary word.
_UNKNOWN_LETTER_LOG_PROB = -math.log(10)


def segment_hosts(hosts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``(host, host_words)`` with the most likely space-separated segmentation of each distinct ``host``.

    The lexicon stays distributed, and each run of letters is joined only to the words it may contain. There is no
    length limit on runs or words.
    """
    words = corpus.select(
        explode(
            regexp_extract_all(lower(clean_text()), lit(_LETTER_RUN_PATTERN), 0)
        ).alias("word")
    )
    lexicon, metrics = stage_with_metrics(
        words.groupBy("word").agg(F.count("*").alias("n")), n="coalesce(sum(n), 0)"
    )
    n_words = metrics["n"]

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                {entry["word"]: entry["n"] for entry in entries.as_py() or []}
                for entries in batch["known"]
            )
            rows = zip(batch["run"].to_pylist(), counts, strict=True)
            segmented = [
                " ".join(segment_words(run, word_counts, n_words))
                for run, word_counts in rows
            ]
            yield pa.record_batch(
                {"run": batch["run"], "words": pa.array(segmented, pa.string())}
            )

    keyed_hosts = hosts.select("host", digest("host").alias("key"))
    letter_runs = regexp_extract_all(lower("host"), lit(_LETTER_RUN_PATTERN), 0)
    host_runs = keyed_hosts.select(
        "key", posexplode_outer(letter_runs).alias("place", "run")
    )
    runs = stage(
        host_runs.select("run").dropna().distinct().withColumn("name", digest("run"))
    )
    prefixes = runs.mapInArrow(
        _list_candidate_prefixes, "name BINARY, heads ARRAY<STRING>"
    )
    index = Lookup.staged(
        prefixes.selectExpr(
            "name", "explode(transform(heads, head -> xxhash64(head))) AS key"
        ),
        "key",
    )
    candidates = filter_by_index(
        lexicon.withColumn("key", xxhash64(left("word", lit(_MAX_PREFIX_LENGTH)))),
        index,
        exact=False,
    )
    run_vocab = (
        index.table.join(candidates, "key")
        .groupBy("name")
        .agg(expr("collect_list(struct(word, n)) AS known"))
    )
    segmented_runs = runs.join(run_vocab, "name", "left").mapInArrow(
        segment_batches, "run STRING, words STRING"
    )
    host_words_sql = "array_join(sort_array(collect_list(struct(place, words))).words, ' ') AS host_words"
    per_host = (
        join_lookups(host_runs, Lookup.staged(segmented_runs, "run"))
        .groupBy("key")
        .agg(expr(host_words_sql))
    )
    return keyed_hosts.join(per_host, "key").drop("key")


def segment_words(run: str, counts: Mapping[str, int], n_words: int) -> list[str]:
    """Return the most likely segmentation of ``run``, given word ``counts`` from a corpus of ``n_words`` words.

    Ties prefer the longer last word. Each position considers only the lengths of known words and the best start
    of an out-of-vocabulary word.
    """
    cost_per_word = math.log(n_words + 2)
    word_lengths = set(map(len, counts))
    best, best_unknown = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(run) + 1):
        log_prob, length = max(best_unknown, (best[-1][0] - cost_per_word, 0))
        best_unknown = (log_prob + _UNKNOWN_LETTER_LOG_PROB, length + 1)
        known_candidates = [
            (best[end - length][0] + math.log(count) - cost_per_word, length)
            for length in word_lengths
            if length <= end and (count := counts.get(run[end - length : end]))
        ]
        best.append(
            max(
                [best_unknown, *known_candidates],
                key=lambda option: (round(option[0], 9), option[1]),
            )
        )
    words, end = [], len(run)
    while end:
        words.append(run[end - best[end][1] : end])
        end -= best[end][1]
    return words[::-1]


def digest(*columns: str) -> Column:
    """Hash ``columns`` to a compact join key, to avoid copying a full host or path onto each of its word rows."""
    return unhex(sha2(concat(*columns), 256).substr(1, 32))


def _list_candidate_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "run", max_bytes=1 << 14):
        prefixes = [
            list(
                {
                    run[start : start + size]
                    for start in range(len(run))
                    for size in range(1, _MAX_PREFIX_LENGTH + 1)
                }
            )
            for run in chunk["run"].to_pylist()
        ]
        yield pa.record_batch(
            {"name": chunk["name"], "heads": pa.array(prefixes, pa.list_(pa.string()))}
        )
