"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its output is
materialised as Parquet on shared storage, so losing an executor never recomputes an earlier stage. With a work
directory, a restarted run also skips completed stages. Rows with a null ``doc_id`` are dropped by the first stage
that reads them, extra columns pass through until packing regardless of their names, and every stage returns an
empty result for an empty corpus.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import jobs
from halfstar.llm.decontamination import Decontaminator
from halfstar.llm.near_duplicates import NearDuplicateDetector
from halfstar.llm.personal_data import Sanitiser
from halfstar.llm.tables import fingerprint, read_table, without
from halfstar.session import build_session
from halfstar.sources.scratch import release, scratch_scope, stage
from halfstar.sources.store import Store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null texts are scored as empty, and long texts are not truncated. A document scoring exactly at the threshold
    is kept, identical texts get the same prediction, and duplicate rows are preserved. If there are no labels,
    all documents are kept.
    """
    scores = jobs.compute_quality_scores(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, scores.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, and long texts are compared in full. The similarity threshold is
    inclusive. Duplicate rows are reduced to one.
    """
    return NearDuplicateDetector().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that are contaminated with a benchmark item.

    Null and empty texts are kept, and long texts are searched in full. Match thresholds are inclusive.
    Duplicate rows are either all kept or all dropped.
    """
    return Decontaminator().remove(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it, updating ``n_chars`` for modified texts.

    No document is dropped. Null and empty texts are unchanged, and long texts are masked in full. When spans
    start at the same offset, the longest is replaced. Duplicate rows are masked identically.
    """
    return Sanitiser().sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk, with its token ids, a position in a training sequence.

    A null or empty text yields only the end token, and a text longer than a sequence is split into chunks. Chunks
    of equal length are processed in a fixed order, so the result is deterministic. Duplicate rows are each packed.
    """
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    With ``work_dir``, each stage's output is checkpointed there, and a later run on the same input files resumes
    after the last completed stage. Without it, each output is deleted once the next is written. A stage's scratch
    tables are deleted when the stage ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = work_dir and Store(
        spark,
        f"{work_dir}/{fingerprint(spark, sf_dir, 'documents', 'labels', 'benchmark')}",
    )
    for name, transform in STAGES:
        previous_docs = docs
        with scratch_scope(spark) as retain:
            if not store:
                docs = retain(stage(transform(spark, docs, sf_dir)))
            else:
                docs = (
                    store.read(name)
                    if store.has(name)
                    else store.write(name, transform(spark, docs, sf_dir))
                )
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the packed pieces",
    )
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
