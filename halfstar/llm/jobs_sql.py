"""DuckDB reference queries for the corpus jobs expressible in SQL. Input tables are read as views of the same name."""

EXACT_TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON other.vec_id <> asking.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score, false AS is_clipped
FROM scored
QUALIFY rank <= 20"""

HARD_NEGATIVE_MINING = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scored AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, other.label = anchor.label AS is_alike,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON other.vec_id <> anchor.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score, false AS is_clipped
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3"""
