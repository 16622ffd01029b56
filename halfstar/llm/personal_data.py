"""Mask personally identifiable information (PII) and the terms that could re-identify it.

*Protected entities* are e-mail and IP addresses, card and phone numbers, and credentials, all detected by
regex. Masking an entity is not enough if another word in the text, such as a rare surname, only occurs with it.
Following Sanchez and Batet ("C-sanitized", 2016), a term's *disclosure* of an entity is their pointwise mutual
information divided by the entity's information content::

    log(P(entity | term) / P(entity)) / log(1 / P(entity))

The score is 0 for a term that is independent of the entity and 1 for a term that implies it. Probabilities
are estimated from document frequencies in the corpus. Terms and their stems are both scored as *tokens*
(the ``clue`` column).

The implementation avoids a cross join of each document's tokens and entities. Pairs that co-occur in only one
document are checked against that document's rarest entity alone. A recurring pair must also occur outside the
entity's *primary document* (``home``), the one with the most entities, so it is generated from the other documents
and only looked up in the primary one. Entities that share a primary document and the same other *directories*
(documents with many entities) form an *entity group* (``circle``), which is joined to the tokens of those
directories once for the whole group. The cost of a directory is therefore linear rather than quadratic in its
length, even if the corpus contains several versions of it. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from halfstar.llm import credentials
from halfstar.llm.tables import (
    filter_by_index,
    drop_null_ids,
    skew_aware_join,
    only,
    select_texts,
    clean_text,
    without,
)
from halfstar.operators.joins import Lookup
from halfstar.sources.scratch import scratch_scope, stage, stage_with_metrics

# Regex for each kind of PII. The possessive quantifiers and lookbehinds do not affect what matches; they keep
# matching linear and prevent stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET = "secret"
GENERALISED = "generalised"
REMOVED = "removed"
SPAN_KINDS = [*PII_PATTERNS, SECRET, GENERALISED, REMOVED]

_TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
# Lookup table for the Luhn checksum: the digit sum of each digit after doubling.
_LUHN_DOUBLED_DIGITS_SQL = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
_LUHN_SUM_SQL = f"""aggregate(sequence(1, length(digits)), 0, (total, place) ->
    total + if(place % 2 = 0, {_LUHN_DOUBLED_DIGITS_SQL}[int(substring(digits, -place, 1))], int(substring(digits, -place, 1))))"""
_IS_VALID_SQL = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))
    WHEN 'card' THEN if(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)
    WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
    ELSE true END"""
_IS_TERM_SQL = f"kind IN ('{GENERALISED}', '{REMOVED}')"
_POSITION_COLUMNS = ["doc_id", "start", "end", "byte_start", "byte_end"]
_DISCLOSURE_COLUMNS = ["doc_id", "clue", "n_clue", "information", "stem_tells"]
_ENTITY_GROUP_KEYS = ["home", "circle"]
_PAIR_KEYS = [*_ENTITY_GROUP_KEYS, "entity", "clue"]
# Sentinel ``entity`` value that represents the whole entity group.
_ALL_ENTITIES_SQL = "''"
_EMPTY_SPANS_SQL = (
    "CAST(array() AS ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>)"
)


@dataclass(frozen=True)
class Sanitiser:
    """Masks protected entities and any term whose disclosure of an entity is at least ``max_disclosure``.

    A term co-occurs with an entity if both appear anywhere in the same document. One document is enough, so a
    word unique to a document discloses that document's entities. A disclosing term is *generalised* to its first
    ``stem_letters`` letters if the stem's own disclosure is below the threshold, and *removed* otherwise. This
    applies to every occurrence in the documents that contain the entity, so documents without entities never change.

    The threshold is inclusive. Overlapping spans are replaced in order of start offset. Ties go to the longer
    span, then to entities over terms, then to the kind that sorts first by name.

    Null texts have no spans and stay null, and long texts are not truncated. Rows with a null id are dropped.
    Duplicate rows get the same result. Other columns have no effect, regardless of their names, and empty
    input produces empty output.
    """

    max_disclosure: float = 0.9
    stem_letters: int = 3

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)`` per row, with spans ``(kind, start, end)`` in ``SPAN_KINDS`` order, then by start.

        Offsets are zero-based, end-exclusive and measured in code points. Spans of different kinds may overlap.
        """
        sortable_span = struct(
            array_position(lit(SPAN_KINDS), col("kind")), "start", "end", "kind"
        )
        spans_by_doc = (
            self._spans(documents)
            .groupBy("doc_id")
            .agg(sort_array(collect_list(sortable_span)).alias("spans"))
        )
        spans_sql = "transform(spans, span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end))"
        doc_ids = select_texts(drop_null_ids(documents)).select("doc_id")
        return doc_ids.join(spans_by_doc, "doc_id", "left").selectExpr(
            "doc_id", f"coalesce({spans_sql}, {_EMPTY_SPANS_SQL}) AS spans"
        )

    def sanitise(
        self, documents: DataFrame, length_column: str | None = None
    ) -> DataFrame:
        """Replace each span in ``text`` with a mask such as ``[EMAIL]``, ``[REMOVED]`` or ``kow*``, keeping the schema.

        For modified texts, ``length_column`` is set to the new character count. Only texts with a candidate
        entity match are shuffled.
        """
        edits = _collect_edits(self._spans(documents))
        rows = drop_null_ids(documents)
        is_candidate = _has_candidate(clean_text())
        candidates = rows.filter(is_candidate).select(
            "doc_id", struct("*").alias("row"), clean_text().alias("text")
        )
        edited = candidates.join(edits, "doc_id", "left").select(
            "row", _apply_edits().alias("text")
        )
        masked_row = col("row").withField("text", col("text"))
        if length_column:
            masked_row = masked_row.withField(
                length_column, length("text").cast(rows.schema[length_column].dataType)
            )
        updated = edited.select(
            when(col("text").isNull(), col("row")).otherwise(masked_row).alias("row")
        )
        return rows.filter(~is_candidate).union(updated.select("row.*"))

    def _spans(self, documents: DataFrame) -> DataFrame:
        """Return every span to mask, with its ``kind`` and ``replacement``."""
        texts = select_texts(drop_null_ids(documents))
        with scratch_scope(documents.sparkSession) as retain:
            candidates = stage(
                texts.filter(_has_candidate(col("text"))).dropDuplicates(["doc_id"])
            )
            mentions = stage(_find_entity_mentions(candidates))
            tokens, n_documents = self._counted_clues(
                candidates.join(mentions, "doc_id", "left_semi"), texts
            )
            information = log(lit(n_documents) / col("n_entity"))
            entities = stage(
                _with_entity_groups(_deduplicate_entities(mentions)).withColumn(
                    "information", information
                )
            )
            disclosures = self._told_once(tokens, entities).unionByName(
                self._told_by_recurring(tokens, entities)
            )
            term_spans = _find_term_occurrences(
                self._verdicts(stage(disclosures)), candidates
            )
            entity_spans = mentions.select(
                *_POSITION_COLUMNS,
                "kind",
                expr("concat('[', upper(kind), ']') AS replacement"),
            )
            all_spans = _with_covered_end(
                entity_spans.union(
                    term_spans.select(*_POSITION_COLUMNS, "kind", "replacement")
                )
            )
            return retain(
                stage(all_spans.filter(f"NOT {_IS_TERM_SQL} OR byte_end > reach"))
            )

    def _counted_clues(
        self, entity_texts: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return ``(doc_id, clue, n_clue)`` for the tokens in ``entity_texts``, and the total document count.

        ``n_clue`` is the token's document frequency across ``texts``.
        """
        id_counts, metrics = stage_with_metrics(
            texts.groupBy("doc_id").count(), n_documents="count(*)"
        )
        duplicate_ids = id_counts.filter("count > 1")
        deduplicated = without(texts, duplicate_ids).union(
            only(texts, duplicate_ids).distinct()
        )
        tokens = stage(self._clues(entity_texts))
        key = xxhash64("clue").alias("key")
        token_index = Lookup.staged(tokens.select(key).distinct(), "key")
        occurrences = filter_by_index(
            self._clues(deduplicated).select("clue", key), token_index, exact=False
        )
        doc_frequencies = occurrences.groupBy("clue").agg(count("*").alias("n_clue"))
        return (
            stage(skew_aware_join(tokens, doc_frequencies, "clue")),
            metrics["n_documents"],
        )

    def _told_once(self, tokens: DataFrame, entities: DataFrame) -> DataFrame:
        """Return the tokens that disclose their document's rarest entity even with a single co-occurrence."""
        max_information = entities.groupBy("doc_id").agg(
            F.max("information").alias("information")
        )
        disclosures = tokens.join(max_information, "doc_id").filter(
            self._discloses(lit(1))
        )
        return disclosures.withColumn("stem_tells", lit(False)).select(
            *_DISCLOSURE_COLUMNS
        )

    def _possible_pairs(self, tokens: DataFrame, entities: DataFrame) -> DataFrame:
        """Stage the candidate entity-token pairs, one row per non-primary document that contains the pair.

        A token and an entity co-occur in at most ``min(n_clue, n_entity)`` documents, so pairs that stay below the
        threshold at that upper bound are pruned before counting. In a directory, one row represents an entity group.
        """
        entity_key = expr(f"if(is_directory, {_ALL_ENTITIES_SQL}, entity) AS entity")
        max_aggs = (F.max(name).alias(name) for name in ("n_entity", "information"))
        non_primary = (
            entities.filter("doc_id != home")
            .groupBy("doc_id", *_ENTITY_GROUP_KEYS, entity_key)
            .agg(*max_aggs)
        )
        pairs = tokens.filter("n_clue > 1").join(non_primary, "doc_id")
        return stage(pairs.filter(self._discloses(least("n_clue", "n_entity"))))

    def _told_by_recurring(self, tokens: DataFrame, entities: DataFrame) -> DataFrame:
        """Return the recurring pairs that meet the threshold, for each document they occur in.

        ``stem_tells`` is set if the term's stem discloses the same entity, or another entity in the group that is
        rare enough for the term to disclose it through the group's documents alone.
        """
        pairs = self._possible_pairs(tokens, entities)
        disclosing = stage(
            _count_cooccurrences(pairs, tokens).filter(self._discloses(col("n_both")))
        )
        stems = _group_pairs_with_rollup(
            disclosing.filter(col("clue").endswith("*"))
        ).agg(F.max("information").alias("by_stem"))
        stemmed = disclosing.withColumn("stem", self._stem(col("clue")))
        flagged = stemmed.join(
            stems.withColumnRenamed("clue", "stem"),
            [*_ENTITY_GROUP_KEYS, "entity", "stem"],
            "left",
        )
        flagged = flagged.withColumn(
            "stem_tells", self._discloses(col("n_both"), "by_stem")
        )
        pair_stats = _group_pairs_with_rollup(flagged).agg(
            *(F.max(name).alias(name) for name in ("information", "stem_tells"))
        )
        non_primary = pairs.drop("information").join(stage(pair_stats), _PAIR_KEYS)
        return non_primary.select(*_DISCLOSURE_COLUMNS).union(
            drop_null_ids(flagged).select(*_DISCLOSURE_COLUMNS)
        )

    def _verdicts(self, disclosures: DataFrame) -> DataFrame:
        """Return ``(doc_id, term, kind, replacement)`` for the terms that disclose an entity in their document.

        A term is removed rather than generalised if its stem discloses one of the same entities: either one whose
        co-occurrences were counted for both, or the rarest entity the stem discloses, provided a single
        co-occurrence is enough for the term to disclose it.
        """
        is_stem = col("clue").endswith("*")
        stems = disclosures.filter(is_stem).withColumnRenamed("clue", "stem")
        max_information = stems.groupBy("doc_id", "stem").agg(
            F.max("information").alias("information")
        )
        terms = disclosures.filter(~is_stem).selectExpr(
            "doc_id", "clue AS term", "n_clue", "stem_tells"
        )
        stemmed = terms.withColumn("stem", self._stem(col("term"))).join(
            max_information, ["doc_id", "stem"], "left"
        )
        stem_discloses = col("stem_tells") | self._discloses(lit(1))
        disclosure_counts = stemmed.groupBy("doc_id", "term", "stem").agg(
            count_if(stem_discloses).alias("n_told")
        )
        can_generalise = "stem IS NOT NULL AND n_told = 0"
        return disclosure_counts.selectExpr(
            "doc_id",
            "term",
            f"if({can_generalise}, '{GENERALISED}', '{REMOVED}') AS kind",
            f"if({can_generalise}, stem, '[REMOVED]') AS replacement",
        )

    def _discloses(
        self, n_cooccurrences: Column, information_column: str = "information"
    ) -> Column:
        """Check whether a token meets the threshold if ``n_cooccurrences`` of its ``n_clue`` documents have the entity."""
        conditional_information = log(col("n_clue") / n_cooccurrences)
        return (
            1 - try_divide(conditional_information, col(information_column))
            >= self.max_disclosure - 1e-12
        )

    def _stem(self, term: Column) -> Column:
        """Return the term's prefix followed by ``*``, or null if the term is too short to generalise."""
        return when(
            length(term) > self.stem_letters,
            concat(term.substr(1, self.stem_letters), lit("*")),
        )

    def _clues(self, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, clue)`` for the distinct terms and stems of each text."""
        terms = texts.select(
            "doc_id", array_distinct(_extract_terms(col("text"))).alias("terms")
        )
        stems = array_compact(
            array_distinct(transform("terms", lambda term: self._stem(term)))
        )
        return terms.select("doc_id", explode(concat("terms", stems)).alias("clue"))


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return the matches that pass validation, each with a normalised ``entity`` key."""
    matches = _find_matches(
        texts, {**PII_PATTERNS, SECRET: credentials.CREDENTIAL_PATTERN}
    )
    valid_matches = matches.withColumn(
        "digits", regexp_replace("value", "[^0-9]", "")
    ).filter(_IS_VALID_SQL)
    entity_sql = "concat(kind, ':', if(kind IN ('card', 'phone'), digits, lower(value))) AS entity"
    return valid_matches.selectExpr(*_POSITION_COLUMNS, "kind", entity_sql)


def _find_term_occurrences(replacements: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each replacement to every occurrence of its term in its document.

    Most other words are filtered out before the shuffle.
    """
    key = xxhash64("doc_id", "term")
    lookup = Lookup.staged(replacements.withColumn("key", key), "key")
    words = _find_matches(
        texts.join(lookup.table, "doc_id", "left_semi"), {"term": _TERM_PATTERN}
    )
    keyed_words = words.select(
        *_POSITION_COLUMNS, lower("value").alias("term")
    ).withColumn("key", key)
    return filter_by_index(keyed_words, lookup, exact=False).join(
        lookup.table, ["doc_id", "term", "key"]
    )


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return ``(entity, doc_id, n_held, n_entity, home)``, keeping one entity per distinct set of documents.

    Entities with identical document sets are disclosed by the same terms, so this avoids pairing every address in
    a directory with every name. ``n_held`` is the document's entity count, and ``home`` is the entity's maximum
    ``(n_held, doc_id)``.
    """
    entity_docs = mentions.select("entity", "doc_id").distinct()
    fingerprint = expr(
        "struct(min(doc_id), max(doc_id), bit_xor(xxhash64(doc_id))) AS documents"
    )
    with_counts = entity_docs.withColumn(
        "n_held", count("*").over(Window.partitionBy("doc_id"))
    )
    primary_doc = expr("max(struct(n_held, doc_id)) AS home")
    per_entity = with_counts.groupBy("entity").agg(
        count("*").alias("n_entity"), fingerprint, primary_doc
    )
    representatives = per_entity.groupBy("n_entity", "documents", "home").agg(
        F.min("entity").alias("entity")
    )
    return skew_aware_join(with_counts, representatives.drop("documents"), "entity")


def _with_entity_groups(entities: DataFrame) -> DataFrame:
    """Return ``(entity, doc_id, n_entity, home, is_directory, circle)``; ``circle`` hashes the entity's directories.

    A document is a directory if its entity count exceeds the square root of the primary document's. This cutoff
    balances the number of pairs from smaller documents against the number of groups that larger ones can create.
    """
    is_directory = "n_held * n_held > home.n_held AS is_directory"
    flagged = entities.selectExpr(
        "entity", "doc_id", "n_entity", is_directory, "home.doc_id AS home"
    )
    group_hashes = flagged.groupBy("entity").agg(
        expr("bit_xor(if(is_directory, xxhash64(doc_id), 0L)) AS circle")
    )
    return skew_aware_join(flagged, group_hashes, "entity")


def _count_cooccurrences(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per pair with its co-occurrence count ``n_both``.

    ``doc_id`` is the entity's primary document if the token occurs there, and null otherwise.
    """
    pair_counts = pairs.groupBy(*_PAIR_KEYS, "n_clue", "information").agg(
        expr(f"count_if(entity != {_ALL_ENTITIES_SQL}) AS n_away")
    )
    directory_counts = (
        pairs.filter(f"entity = {_ALL_ENTITIES_SQL}")
        .groupBy(*_ENTITY_GROUP_KEYS, "clue")
        .agg(count("*").alias("n_listed"))
    )
    primary_tokens = tokens.selectExpr("doc_id AS home", "clue", "doc_id")
    joined = pair_counts.join(
        directory_counts, [*_ENTITY_GROUP_KEYS, "clue"], "left"
    ).join(primary_tokens, ["home", "clue"], "left")
    cooccurrences_sql = (
        "n_away + coalesce(n_listed, 0) + int(doc_id IS NOT NULL) AS n_both"
    )
    return joined.selectExpr(
        *_PAIR_KEYS, "n_clue", "information", "doc_id", cooccurrences_sql
    )


def _group_pairs_with_rollup(pairs: DataFrame) -> GroupedData:
    """Group by pair, also rolling each entity's rows up to its entity group."""
    return pairs.withColumn(
        "entity", expr(f"explode(array_distinct(array(entity, {_ALL_ENTITIES_SQL})))")
    ).groupBy(*_PAIR_KEYS)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _has_candidate(text: Column) -> Column:
    """Check whether any pattern matches. Cheap pre-checks skip the full regex search for most texts."""
    numeric_pattern = "|".join(
        pattern for kind, pattern in PII_PATTERNS.items() if kind != "email"
    )
    has_pii = text.contains("@") & text.rlike(PII_PATTERNS["email"]) | text.rlike(
        "[0-9]"
    ) & text.rlike(numeric_pattern)
    return has_pii | credentials.contains_credential(text)


def _find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return every regex match with its ``kind``, ``value`` and offsets.

    Spark has no built-in function that lists match offsets, so they are computed as running sums of the
    lengths of the matches and of the gaps between them.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        values = regexp_extract_all("text", lit(pattern), 0)
        gaps = split("text", pattern)
        match_struct = struct(
            lit(kind).alias("kind"), values.alias("found"), gaps.alias("gaps")
        )
        return when(col("text").rlike(pattern), match_struct)

    match_columns = [
        extract_matches(kind, pattern) for kind, pattern in patterns.items()
    ]
    with_gaps_sql = "named_struct('number', i, 'value', value, 'before', gaps[i], 'after', gaps[i + 1])"
    matches = texts.select("doc_id", inline(array(*match_columns))).selectExpr(
        "doc_id", "kind", f"inline(transform(found, (value, i) -> {with_gaps_sql}))"
    )
    with_lengths = matches.select(
        "*",
        expr("length(before) + length(value) AS step"),
        expr("octet_length(before) + octet_length(value) AS byte_step"),
    )
    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": F.sum("step").over(running_window),
        "byte_end": F.sum("byte_step").over(running_window),
    }
    starts = {
        "start": col("end") - length("value"),
        "byte_start": col("byte_end") - octet_length("value"),
    }
    return with_lengths.drop("before", "after").withColumns(ends).withColumns(starts)


def _with_covered_end(spans: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum ``byte_end`` of the preceding spans in the document."""
    span_window = Window.partitionBy("doc_id").orderBy(
        "byte_start", desc("byte_end"), expr(_IS_TERM_SQL), "kind"
    )
    covered_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("reach", coalesce(covered_end, lit(0)))


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Return ``(doc_id, edits)`` with edits in text order, dropping spans nested inside other spans."""
    offsets = (
        col(name).cast("int").alias(name)
        for name in ("byte_end", "byte_start", "reach")
    )
    edit = struct(*offsets, "replacement")
    return (
        spans.filter("byte_end > reach")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits() -> Column:
    """Return ``text`` with its ``edits`` applied, or null if it has none.

    The text is sliced as binary because byte offsets need no scan. Binding the bytes to a lambda variable ensures
    the text is converted only once.
    """
    unchanged_sql = "string(substring(bytes, edit.reach + 1, greatest(edit.byte_start - edit.reach, 0)))"
    body_sql = f"array_join(transform(edits, edit -> concat({unchanged_sql}, edit.replacement)), '')"
    tail_sql = "string(substring(bytes, element_at(edits, -1).byte_end + 1))"
    return expr(
        f"transform(array(binary(text)), bytes -> concat({body_sql}, {tail_sql}))[0]"
    )
