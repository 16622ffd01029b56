"""Jobs that run each corpus operator with production settings over a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from halfstar.llm import alignment, packing, personal_data, search, urls
from halfstar.llm.decontamination import Decontaminator
from halfstar.llm.hard_negatives import mine_negatives
from halfstar.llm.language import LanguageModel
from halfstar.llm.matches import quantise
from halfstar.llm.mixing import SourceMixer
from halfstar.llm.near_duplicates import NearDuplicateDetector
from halfstar.llm.quality import classify_quality
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.tables import read_table
from halfstar.llm.token_counts import count_tokens
from halfstar.llm.vocabulary import tokenizer_path
from halfstar.session import create_small_dataframe

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (5, 2, 1)

# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
]


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return tokenize_and_pack(
        read_table(spark, data_dir, "documents"), tokenizer_dir, keep_ids=False
    )


def tokenize_and_pack(
    documents: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Tokenize ``documents`` and pack the pieces into sequences.

    If ``keep_ids`` is false, the token ids are dropped before the shuffle and only their checksums are kept.
    """
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    payload_cols = ["ids"] if keep_ids else []
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_cols, *payload_cols
    )
    packed = packing.pack_pieces(
        pieces, packing.choose_num_streams(documents), SEQUENCE_TOKENS
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. The pages' visible text provides the vocabulary for host name segmentation."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_small_dataframe(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return urls.classify_urls(
        pages, rules, pages.select(urls.extract_visible_text(col("html")).alias("text"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels to measure accuracy."""
    return compute_quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def compute_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside the holdout set and return ``(doc_id, held_out, score, predicted)``."""
    held_out = _is_in_fold(1, of=3)
    scores = classify_quality(documents, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, either verbatim or with altered numbers, names or units."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, a hash of the PII spans, all spans as a string, and a secret count."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = personal_data.Sanitiser().find(
        read_table(spark, data_dir, "documents")
    )
    return detections.select(
        "doc_id",
        *map(count_spans, personal_data.PII_PATTERNS),
        sha2(format_spans(filter_spans(*personal_data.PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans(personal_data.SECRET),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the smallest id in each cluster as duplicates."""
    clusters = NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results. A quarter of the documents are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = LanguageModel.fit(documents.filter(~held_out))
    return model.identify(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("cosine").alias("score"),
        (col("language") != col("nearest")).alias("rejected"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with vectors quantised to 1/64."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return search.find_top_k_matches(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document, with source weights cycling 5, 2, 1 and at most 3 epochs."""
    mix = SourceMixer(budget=1, max_epochs=3).plan(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return mix.allotments().select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def hard_negative_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine 5 positives for every 50th embedding, each with 3 negatives scoring 0.5 to 0.95 of the positive's score."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Build (anchor, positive, hard negative) triplets from ``(vec_id, embedding, label)``, quantised to 1/256."""
    vectors = quantise(embeddings, scale=256, keep=["label"])
    anchors = vectors.filter("vec_id % 50 = 0")
    return mine_negatives(
        anchors, vectors, n_positives=5, n_negatives=3, window=(0.5, 0.95)
    )


def cross_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its links are in the corpus."""
    tokenizer_files = (
        tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS
    )
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents"),
        *tokenizer_files,
        outputs=["groups", "links"],
    )
    hashed = aligned.withColumn(
        "groups_sha256", expr("if(groups = '', '', sha2(groups, 256))")
    ).drop("groups")
    return (
        alignment.LinkCounts.of(hashed)
        .per_document()
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
