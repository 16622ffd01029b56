"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Texts are converted to templates, and sliding windows (n-grams) of the templates are joined on their hash. Windows
that align an item to the same document offset form one occurrence, whose slots must be filled consistently: a value
repeated in the item must be repeated in the document, and distinct names must remain distinct.

Real benchmarks are repetitive, so two rules keep the join linear. Items that differ only in their slot values form
one *family* and are searched once. A window shared by far more families than a family's rarest window, such as a
boilerplate instruction, is not *distinctive* and is skipped for that family. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lag,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    xxhash64,
)

from halfstar.llm.tables import (
    filter_by_index,
    drop_null_ids,
    skew_aware_join,
    select_texts,
    clean_text,
    without,
)
from halfstar.llm.templates import (
    NAME,
    extract_words,
    with_common_words,
    with_templates,
)
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import create_small_dataframe
from halfstar.sources.scratch import scratch_scope, stage

_LEAKS = "doc_id BIGINT, item_id {}, n_words BIGINT, share DOUBLE, altered BOOLEAN"
_PAIR = ["doc_id", "family", "size", "first_id"]
# Number of hash buckets for a window's first symbol. Bounds the size of the broadcast table of candidate widths.
_LANES = 1 << 16

# One struct per item token. ``slot`` is 0 for a literal, otherwise the position of the value's first occurrence
# (negated for names). ``opening`` is a name's first word if that word must match exactly, otherwise null.
_TOKENS = f"""transform(values, (value, i) -> named_struct(
    'place', i + 1,
    'value', value,
    'symbol', symbols[i],
    'slot', if(symbols[i] = value, 0, array_position(values, value) * if(symbols[i] = '{NAME}', -1, 1)),
    'opening', if(symbols[i] = '{NAME}' AND array_contains(common, substring_index(value, ' ', 1)),
                  substring_index(value, ' ', 1), NULL)))"""
# The same tokens as they appear in an all-lowercase or all-uppercase copy, where names become literal words.
_CASELESS_TOKENS = """flatten(transform(tokens, token -> if(token.slot >= 0, array(token), transform(
    split(token.value, ' '),
    word -> named_struct(
        'place', token.place, 'value', word, 'symbol', word, 'slot', 0L, 'opening', string(NULL))))))"""


@dataclass(frozen=True)
class Decontaminator:
    """Detect and remove documents that leak benchmark items.

    A document leaks an item if matching windows cover at least ``min_words`` of the item's tokens, or at least
    ``min_share`` of them. Only distinctive windows count: those found in at most ``max_sharing`` times as many
    families as the item's rarest window. A window that is more than two-thirds slots matches either verbatim, or by
    template within an occurrence anchored by a regular window. Matching ignores punctuation, whitespace and
    conversion to all uppercase or all lowercase.

    Items of up to ``window`` tokens must match in full, and items below ``shortest_template`` tokens must match
    verbatim. Items of one or two words totalling fewer than ``shortest_phrase`` bytes, such as ``Yes``, are too short
    to count as leaks. ``bare_answers`` lists them; set ``shortest_phrase`` to 0 to search for them too.

    A family's leak is attributed to the item with the rarest wording found verbatim in the document. The smallest
    item id is the fallback and the tiebreaker. Null and empty texts match nothing, and long texts are not truncated.
    Documents with a null id are skipped, duplicate rows count as one document, and extra columns are ignored. An
    empty benchmark flags nothing, and an empty corpus returns no rows.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.8
    max_sharing: int = 3
    shortest_template: int = 5
    shortest_phrase: int = 12

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``(doc_id, item_id, n_words, share, altered)`` for each item that a document leaks.

        ``benchmark`` has columns ``(item_id, text)``. ``altered`` is true if some covered tokens match only with
        different slot values.
        """
        texts = select_texts(drop_null_ids(documents))
        with scratch_scope(documents.sparkSession) as keep:
            deduped = benchmark.groupBy(clean_text().alias("text")).agg(
                F.min("item_id").alias("item_id")
            )
            annotated = with_common_words(
                stage(deduped.withColumn("item", xxhash64("text"))), texts
            )
            items = stage(
                with_templates(
                    annotated.withColumn("words", extract_words(col("text")))
                )
            )
            matches = self._by_template(texts, items).unionByName(
                self._word_for_word(texts, items)
            )
            is_leak = (col("n_words") >= self.min_words) | (
                col("share") >= self.min_share
            )
            best_match = expr(
                "max(struct(share, NOT altered, n_words, altered)) AS best"
            )
            per_pair = (
                matches.filter(is_leak).groupBy("doc_id", "item_id").agg(best_match)
            )
            return keep(
                stage(
                    per_pair.select(
                        "doc_id",
                        "item_id",
                        "best.n_words",
                        "best.share",
                        "best.altered",
                    )
                )
            )

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``(doc_id, contaminated, n_items, item_id, share, altered)`` for every document.

        The last three columns describe the item with the highest coverage. Ties prefer an unaltered match, then the
        smallest id.
        """
        best_match = F.min(struct(-col("share"), "altered", "item_id", "share")).alias(
            "best"
        )
        per_doc = (
            self.leaks(documents, benchmark)
            .groupBy("doc_id")
            .agg(count("*").alias("n_items"), best_match)
        )
        all_doc_ids = select_texts(drop_null_ids(documents)).select("doc_id").distinct()
        return all_doc_ids.join(per_doc, "doc_id", "left").selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.share, 0) AS share",
            "coalesce(best.altered, false) AS altered",
        )

    def remove(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that leak a benchmark item, preserving all columns."""
        return without(documents, self.leaks(documents, benchmark))

    def bare_answers(self, benchmark: DataFrame) -> DataFrame:
        """Return ``(item_id, text)`` for items that are never matched because they are empty or too short."""
        tokenized = benchmark.select(
            "item_id", "text", extract_words(clean_text()).alias("words")
        )
        return tokenized.filter(f"NOT ({self._says_enough})").drop("words")

    @property
    def _says_enough(self) -> str:
        return f"size(words) > 2 OR octet_length(array_join(words, '')) >= {max(self.shortest_phrase, 1)}"

    def _word_for_word(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Find complete verbatim copies of short items, regardless of capitalisation in or around them."""
        eligible = items.filter(size("values") <= self.window).filter(self._says_enough)
        phrases = eligible.groupBy("words").agg(
            expr("min(item_id) AS item_id"), expr("max(size(values)) AS n_words")
        )
        index = _build_window_index(
            phrases.selectExpr("item_id", "n_words", *_window_key_exprs("words"))
        )
        if not index.n_rows:
            return _empty_leaks_df(items)
        words = texts.select(
            "doc_id", extract_words(col("text")).alias("symbols")
        ).selectExpr("*", "symbols AS values")
        hits = join_lookups(
            stage(_find_matching_windows(words, index).select("doc_id", "key")),
            index,
            how="inner",
        )
        return hits.selectExpr(
            "doc_id",
            "item_id",
            "bigint(n_words) AS n_words",
            "1D AS share",
            "false AS altered",
        )

    def _by_template(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Compute each document's coverage of each family from verbatim matches and consistent occurrences."""
        index = _build_window_index(
            self._item_windows(items), n_loose="count_if(is_loose)"
        )
        if not index.n_rows:
            return _empty_leaks_df(items)
        windows = stage(_find_matching_windows(with_templates(texts), index))
        verbatim = _find_verbatim_matches(windows, index)
        consistent = _consistent_places(_find_template_matches(windows, index))
        coverage = (
            verbatim.unionByName(consistent, allowMissingColumns=True)
            .groupBy(*_PAIR)
            .agg(
                expr("size(array_distinct(flatten(collect_set(places)))) AS n_words"),
                expr(
                    "size(array_distinct(flatten(collect_set(if(source IS NULL, NULL, places))))) AS n_verbatim"
                ),
                expr("min(source) AS source"),
            )
        )
        return coverage.selectExpr(
            "doc_id",
            "if(source IS NULL, first_id, source.item_id) AS item_id",
            "bigint(n_words) AS n_words",
            "n_words / size AS share",
            "n_verbatim < n_words AS altered",
        )

    def _item_windows(self, items: DataFrame) -> DataFrame:
        """Return all items' distinctive windows, cased and caseless, with the family's covered token count ``size``."""
        tokenized = items.filter(size("values") >= self.shortest_template).selectExpr(
            "item_id", f"{_TOKENS} AS tokens"
        )
        case_variants = tokenized.selectExpr(
            "item_id",
            "xxhash64(tokens.symbol, tokens.slot, tokens.opening) AS family",
            f"greatest(size(tokens) - {self.window - 1}, 1) AS last_place",
            f"stack(2, true, tokens, false, {_CASELESS_TOKENS}) AS (has_case, tokens)",
        )
        windows = stage(_build_item_windows(case_variants, self.window))
        distinctive = self._own_places(windows.filter("has_case"))
        with_start = windows.withColumn("start", least("item_place", "last_place"))
        return (
            with_start.join(distinctive, ["family", "start"])
            .drop("start", "last_place", "has_case")
            .distinct()
        )

    def _own_places(self, windows: DataFrame) -> DataFrame:
        """Return ``(family, start, size, first_id)`` for each distinctive window.

        The frequency of a loose (mostly slots) window is compared only with that of other loose windows.
        """
        group_cols = ["family", "item_place", "width", "is_loose"]
        fingerprint = expr("if(is_loose, wording, key) AS mark")
        fingerprints = windows.groupBy(*group_cols, fingerprint).agg(
            F.min("item_id").alias("item_id")
        )
        family_counts = fingerprints.groupBy("mark").agg(
            count_distinct("family").alias("n_families")
        )
        starts = (
            skew_aware_join(fingerprints, family_counts, "mark")
            .groupBy(*group_cols)
            .agg(
                F.min("n_families").alias("n_families"),
                F.min("item_id").alias("item_id"),
            )
        )
        by_family = Window.partitionBy("family")
        min_count = F.min("n_families").over(Window.partitionBy("family", "is_loose"))
        flagged = starts.repartition("family").withColumn(
            "is_own", col("n_families") <= self.max_sharing * min_count
        )
        n_new = least(
            "width",
            col("item_place") - lag("item_place").over(by_family.orderBy("item_place")),
        )
        return (
            flagged.filter("is_own")
            .withColumn("n_new", n_new)
            .select(
                "family",
                col("item_place").alias("start"),
                F.sum("n_new").over(by_family).alias("size"),
                F.min("item_id").over(by_family).alias("first_id"),
            )
        )


def _empty_leaks_df(items: DataFrame) -> DataFrame:
    return create_small_dataframe(
        items.sparkSession,
        [],
        _LEAKS.format(items.schema["item_id"].dataType.simpleString()),
    )


def _build_window_index(windows: DataFrame, **metrics: str) -> Lookup:
    return Lookup.staged(
        windows, "key", narrowest="min(width)", widest="max(width)", **metrics
    )


def _hash_symbols_sql(symbols: str) -> str:
    """Build SQL that hashes each symbol. Windows overlap, and numbers are cheaper to slice than strings."""
    return f"transform({symbols}, symbol -> xxhash64(symbol))"


def _window_key_exprs(symbols: str) -> list[str]:
    return [
        f"xxhash64({_hash_symbols_sql(symbols)}) AS key",
        f"xxhash64({symbols}[0]) AS opener",
        f"size({symbols}) AS width",
    ]


def _build_item_windows(items: DataFrame, width: int) -> DataFrame:
    """Explode ``tokens`` into one row per window. A window is *loose* if it is mostly slots, such as a table row."""
    exploded = items.selectExpr(
        "*",
        f"explode_outer(sequence(1, greatest(size(tokens) - {width - 1}, 1))) AS first",
    )
    return exploded.withColumn(
        "tokens", F.slice("tokens", "first", lit(width))
    ).selectExpr(
        *items.drop("tokens").columns,
        *_window_key_exprs("tokens.symbol"),
        "xxhash64(tokens.value) AS wording",
        "tokens[0].place AS item_place",
        "tokens.place AS places",
        "tokens.slot AS slots",
        "tokens.opening AS openings",
        "3 * size(array_remove(tokens.slot, 0L)) > 2 * size(tokens) AS is_loose",
    )


def _find_matching_windows(texts: DataFrame, index: Lookup) -> DataFrame:
    """Return ``(doc_id, place, key, values)`` for each window of ``symbols`` found in the index, in a single pass.

    If the indexed windows vary in width, each position is tested only with the widths of windows whose first symbol
    hashes to the same bucket.
    """
    hashed = texts.withColumn("symbols", expr(_hash_symbols_sql("symbols")))
    # Use an outer explode: with an inner one, Spark infers a filter that tokenises every text a second time.
    exploded = hashed.select("*", posexplode_outer("symbols").alias("place", "opener"))
    if index.totals["narrowest"] == index.totals["widest"]:
        with_width = exploded.withColumn("width", lit(index.totals["widest"]))
    else:
        bucket = expr(f"opener & {_LANES - 1} AS lane")
        with_width = exploded.select("*", bucket).join(
            broadcast(index.table.select(bucket, "width").distinct()), "lane"
        )
    slice_exprs = (
        "xxhash64(slice(symbols, place + 1, width)) AS key",
        "slice(values, place + 1, width) AS values",
    )
    return filter_by_index(
        with_width.selectExpr("doc_id", "place", *slice_exprs), index
    )


def _find_verbatim_matches(windows: DataFrame, index: Lookup) -> DataFrame:
    """Return the ``places`` of each verbatim window match, with the matching items' count and min id as ``source``."""
    source = expr(
        "struct(count(DISTINCT item_id) AS n_items, min(item_id) AS item_id) AS source"
    )
    wording_lookup = Lookup.staged(
        index.table.groupBy("wording", *_PAIR[1:], "places").agg(source), "wording"
    )
    hashed = windows.select("doc_id", xxhash64("values").alias("wording"))
    return join_lookups(hashed, wording_lookup, how="inner").drop("wording")


def _find_template_matches(windows: DataFrame, index: Lookup) -> DataFrame:
    """Join document windows to family windows by template. Loose windows match only at anchored offsets."""
    family_cols = [
        "key",
        *_PAIR[1:],
        "is_loose",
        "item_place",
        "places",
        "slots",
        "openings",
    ]
    family_windows = index.table.select(family_cols).distinct()
    candidates = join_lookups(
        windows,
        Lookup.staged(family_windows.filter("NOT is_loose"), "key"),
        how="inner",
    )
    first_word_matches = "opening IS NULL OR opening = substring_index(value, ' ', 1)"
    all_first_words_match = f"array_min(zip_with(openings, values, (opening, value) -> {first_word_matches}))"
    regular_hits = candidates.filter(all_first_words_match)
    if not index.totals["n_loose"]:
        return regular_hits
    anchors = regular_hits.selectExpr(
        "doc_id", "family", "place - item_place AS shift"
    ).distinct()
    expected = join_lookups(
        anchors, Lookup.staged(family_windows.filter("is_loose"), "family"), how="inner"
    )
    loose_hits = expected.withColumn("place", expr("item_place + shift")).join(
        windows, ["doc_id", "place", "key"]
    )
    return regular_hits.unionByName(
        loose_hits.filter(all_first_words_match).drop("shift")
    )


def _consistent_places(hits: DataFrame) -> DataFrame:
    """Return the family token positions (``places``) covered by each consistent occurrence.

    Loose windows can only add coverage: if they make an occurrence inconsistent, it is evaluated without them.
    """

    def union_arrays_sql(array_expr: str, alias: str) -> str:
        return f"array_distinct(flatten(collect_set({array_expr}))) AS {alias}"

    with_slot_values = hits.selectExpr(
        "*",
        "place - item_place AS shift",
        "filter(arrays_zip(slots, values), one -> one.slots != 0) AS filled",
    )
    all_aggs = [union_arrays_sql(name, name) for name in ("places", "filled")]
    regular_aggs = [
        union_arrays_sql(f"if(is_loose, NULL, {name})", f"firm_{name}")
        for name in ("places", "filled")
    ]
    occurrences = with_slot_values.groupBy(*_PAIR, "shift").agg(
        *map(expr, all_aggs + regular_aggs)
    )
    places_sql = f"if({_is_consistent_sql('filled')}, places, if({_is_consistent_sql('firm_filled')}, firm_places, NULL))"
    return occurrences.selectExpr(*_PAIR, f"{places_sql} AS places")


def _is_consistent_sql(slot_values: str) -> str:
    """Build a SQL predicate that checks each slot has a single value and distinct names remain distinct."""
    names = f"filter({slot_values}, one -> one.slots < 0)"
    one_value_per_slot = (
        f"size(array_distinct({slot_values}.slots)) = size({slot_values})"
    )
    return (
        f"{one_value_per_slot} AND size(array_distinct({names}.values)) = size({names})"
    )
