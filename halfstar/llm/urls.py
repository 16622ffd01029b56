"""Classify URLs by rules, falling back to multinomial naive Bayes over host words and path tokens.

The model trains on three kinds of example: labelled URLs, the domain of each site-wide rule, and URLs matched by a
rule. The last contribute only tokens that appear in no rule, and their host only if the rule is site-wide. A rule for
``net/es/`` that blocks a million pages is not evidence about ``/es/`` elsewhere, or about other directories on those
hosts. Because an example can therefore lack a host or a path, each has its own multinomial distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    exp,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from halfstar.llm.host_words import digest, segment_hosts
from halfstar.llm.tables import clean_text
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import scratch_scope, stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PATH_TOKEN_PATTERN = r"\p{L}+|[0-9]"


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts and styles from HTML. The result is approximate but adequate for word counts."""
    return regexp_replace(
        html,
        r"(?is)<(?:(script|style)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)",
        " ",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    corpus: DataFrame,
    labelled: DataFrame | None = None,
    block_above: float = 0.8,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability, host_words)`` for each ``(page_id, url)`` row.

    A rule ``(host, path, verdict)`` matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest rule wins, and ties resolve to block. An unmatched URL is blocked if its log-likelihood ratio is
    positive and its ``block_probability`` exceeds ``block_above``; the default makes a false positive four times as
    costly as a false negative. ``labelled`` provides ``(url, verdict)`` training examples, and ``corpus`` provides the
    ``text`` used to segment hosts into words. URLs are deduplicated by host and path, so a page fetched a million
    times does not dominate the model.

    A null URL or one without ``://`` has an empty host and path and is allowed. All unmatched URLs are allowed unless
    there are examples of both verdicts. Each input row produces one output row, including duplicates and null ids, and
    long URLs are not truncated. Extra columns and unknown labels are ignored, and empty input returns no rows.
    """
    parsed = pages.select("page_id", *_parse_host_and_path())
    with scratch_scope(pages.sparkSession) as keep:
        valid_rules = rules.dropna(subset=["host", "verdict"]).selectExpr(
            "lower(host) AS domain", "coalesce(path, '') AS prefix", "verdict AS ruling"
        )
        urls = stage(
            _with_matching_rule(parsed.select("host", "path").distinct(), valid_rules)
        )
        examples = _build_training_examples(urls, valid_rules, labelled)
        rule_urls = valid_rules.selectExpr("domain AS host", "prefix AS path")
        hosts = stage(
            urls.select("host")
            .union(examples.select("host"))
            .union(rule_urls.select("host"))
            .distinct()
        )
        host_words = Lookup.staged(segment_hosts(hosts, corpus), "host")
        weights, prior = _fit_naive_bayes(
            join_lookups(examples, host_words), join_lookups(rule_urls, host_words)
        )
        probability = 1 / (1 + exp(-(col("evidence") + prior)))
        is_blocked = (col("evidence") > 0) & (probability > block_above)
        verdict = coalesce("ruling", when(is_blocked, BLOCK).otherwise(ALLOW))
        classified = _with_log_likelihood_ratio(
            join_lookups(urls, host_words), weights
        ).select(
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            probability.alias("block_probability"),
            "host_words",
        )
        return parsed.join(keep(stage(classified)), ["host", "path"]).select(
            "page_id", *classified.columns
        )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(clean_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias(
        "host"
    ), path.alias("path")


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its columns by joining each host's domain suffixes to the rule domains."""
    lookup = Lookup.staged(
        rules, "domain", depth="coalesce(max(size(split(domain, '[.]'))), 1)"
    )
    suffixes = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, lookup.totals["depth"] + 1)
        )
    )
    candidates = join_lookups(
        urls.withColumn("domain", explode(array_distinct(suffixes))), lookup
    )
    sort_key = "struct(length(domain || prefix), ruling, domain || prefix AS rule, domain, prefix)"
    best = candidates.groupBy("host", "path").agg(
        F.expr(f"max(if(startswith(path, prefix), {sort_key}, NULL)) AS best")
    )
    return best.select(
        "host", "path", "best.rule", "best.ruling", "best.domain", "best.prefix"
    )


def _build_training_examples(
    urls: DataFrame, rules: DataFrame, labelled: DataFrame | None
) -> DataFrame:
    """Return ``(host, path, ruling, is_derived)`` examples. A derived example is a URL minus what its rule matched."""
    is_site_wide = "prefix IN ('', '/')"
    site_examples = (
        rules.filter(is_site_wide)
        .selectExpr("domain", "''", "ruling", "false")
        .distinct()
    )
    examples = urls.selectExpr(
        f"if({is_site_wide}, left(host, length(host) - length(domain)), '') AS host",
        "substring(path, length(prefix) + 1) AS path",
        "ruling",
        "true AS is_derived",
    ).union(site_examples)
    if labelled is not None:
        examples = examples.union(
            labelled.select(*_parse_host_and_path(), "verdict", lit(False)).distinct()
        )
    return examples.filter(col("ruling").isin(ALLOW, BLOCK))


def _url_tokens() -> Column:
    """Return a URL's host words and path tokens. Path tokens get a slash prefix, with all numbers normalised to 0."""
    path_tokens = regexp_extract_all(
        regexp_replace(lower("path"), "[0-9]+", "0"), lit(_PATH_TOKEN_PATTERN), 0
    )
    prefixed_tokens = transform(path_tokens, lambda token: concat(lit("/"), token))
    return concat(array_remove(split("host_words", " "), ""), prefixed_tokens)


def _fit_naive_bayes(examples: DataFrame, rules: DataFrame) -> tuple[Lookup, float]:
    """Return each token's log-likelihood ratio for blocking (``weight``) and the prior log-odds, Laplace-smoothed."""
    count_exprs = {
        verdict: f"count_if(ruling = '{verdict}')" for verdict in (BLOCK, ALLOW)
    }
    tokenized = examples.select(
        "ruling", "is_derived", _url_tokens().alias("tokens")
    ).filter("size(tokens) > 0")
    tokenized, n_examples = stage_with_metrics(tokenized, **count_exprs)
    rule_tokens = rules.select(
        explode(_url_tokens()).alias("token"), lit(True).alias("is_derived")
    ).distinct()
    tokens = tokenized.select("ruling", "is_derived", explode("tokens").alias("token"))
    tokens = join_lookups(
        tokens, Lookup.staged(rule_tokens, "token", "is_derived"), how="left_anti"
    )
    counts = tokens.groupBy("token").agg(
        *(F.expr(f"{expr} AS n_{verdict}") for verdict, expr in count_exprs.items())
    )
    part_filters = {
        "host": "NOT startswith(token, '/')",
        "path": "startswith(token, '/')",
    }
    vocab_size_exprs = {
        part: f"count_if({condition})" for part, condition in part_filters.items()
    }
    total_exprs = {
        f"{part}_{verdict}": f"sum(if({part_filters[part]}, n_{verdict}, 0))"
        for part in part_filters
        for verdict in count_exprs
    }
    model = Lookup.staged(counts, "token", **vocab_size_exprs, **total_exprs)

    def build_log_ratio_expr(part: str) -> str:
        n_tokens = {
            verdict: model.totals[f"{part}_{verdict}"] for verdict in (BLOCK, ALLOW)
        }
        if not all(n_tokens.values()):
            return "0D"
        return " - ".join(
            f"ln((n_{verdict} + 1) / {n + model.totals[part]})"
            for verdict, n in n_tokens.items()
        )

    weight_expr = f"if({part_filters['path']}, {build_log_ratio_expr('path')}, {build_log_ratio_expr('host')})"
    return model.select(f"{weight_expr} AS weight"), math.log(
        (n_examples[BLOCK] + 1) / (n_examples[ALLOW] + 1)
    )


def _with_log_likelihood_ratio(urls: DataFrame, weights: Lookup) -> DataFrame:
    """Add ``evidence``, the sum of the weights of a URL's in-vocabulary tokens."""
    keyed = urls.withColumn("address", digest("host", "path"))
    weighted = join_lookups(
        keyed.select("address", explode_outer(_url_tokens()).alias("token")),
        weights,
        how="inner",
    )
    scores = weighted.groupBy("address").agg(
        F.round(F.sum("weight"), 9).alias("evidence")
    )
    return keyed.join(scores, "address", "left").fillna(0.0, ["evidence"])
