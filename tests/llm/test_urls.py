"""Tests for URL rules, host segmentation and naive Bayes classification. All hosts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from halfstar.llm import urls
from halfstar.llm.host_words import segment_words
from halfstar.llm.jobs import URL_RULES
from halfstar.session import create_small_dataframe
from tests.llm.corpus import documents, with_conflicting_columns

WORD_COUNTS = {"a": 9, "ab": 30, "ba": 4, "bab": 2, "abab": 7}
WORDS_BY_LABEL = {
    "block": "cheap casino poker bonus pills winner jackpot loans betting slots lucky payday".split(),
    "allow": "city library museum garden school science history recipes travel weather poetry maps".split(),
}


def classify_pages(spark, pages, rules, text=None, labelled=None):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, "page_id BIGINT, url STRING")
    ).selectExpr("*", "1 AS host")
    rules = create_small_dataframe(
        spark, rules, "host STRING, path STRING, verdict STRING"
    )
    labelled = labelled and with_conflicting_columns(
        create_small_dataframe(spark, labelled, "url STRING, label STRING")
    )
    labelled = labelled and labelled.withColumn("verdict", col("label"))
    rows = urls.classify_urls(
        pages_df, rules, documents(spark, {1: text}), labelled
    ).collect()
    assert len(rows) == len(pages)
    return {row.page_id: row for row in rows}


def log_likelihood(words):
    return sum(
        math.log(WORD_COUNTS.get(word, 10.0 ** -len(word)) / 102) for word in words
    )


@given(st.text("abc", min_size=1, max_size=9))
def test_viterbi_finds_maximum_likelihood_segmentation(text):
    splits = [
        (0, *inner, len(text))
        for n in range(len(text))
        for inner in combinations(range(1, len(text)), n)
    ]
    best_score = max(
        log_likelihood(
            text[start:end] for start, end in zip(bounds, bounds[1:], strict=False)
        )
        for bounds in splits
    )
    words = segment_words(text, WORD_COUNTS, 100)
    assert "".join(words) == text
    assert log_likelihood(words) == pytest.approx(best_score)


def test_longest_matching_rule_takes_precedence(spark, no_broadcasts):
    long_host = "a." * 20_000 + "b" * 500 + ".net"
    long_path = "/fr/" + "x1/" * 30_000
    cases = {
        "https://Shop.EXAMPLE.com/en/A?x=/fr/#y": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
        ),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?q=://x.net/es/": ("example.com", "", None),
        "http://net/es/a\nb": ("net", "/es/a\nb", "net/es/"),
        "://É.net:80/es/": ("É.net:80", "/es/", None),
        f"ftp://{long_host}{long_path}": (long_host, long_path, "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = classify_pages(
        spark, [*enumerate(cases), (0, next(iter(cases))), (None, "x")], URL_RULES
    )
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    assert [results[n][1:4] for n in range(len(cases))] == list(cases.values())
    assert all(
        row.verdict == verdicts[row.rule] for row in results.values() if row.rule
    )
    assert {row.verdict for row in results.values()} == {"allow", "block"}


def test_blocked_host_tokens_generalize_to_unlisted_hosts(spark):
    rules = [
        ("cheapcasino.test", "/", "block"),
        ("citylibrary.test", None, "allow"),
        ("citynews.test", "/", "allow"),
    ]
    hosts = ["cheapcasino.test"] * 50 + ["citylibrary.test", "citynews.test"]
    hosts += ["casinocheap.example", "librarynews.example"]
    pages = [(n, f"https://{host}/") for n, host in enumerate(hosts)]
    results = classify_pages(
        spark,
        pages,
        rules,
        "A cheap casino, the city library and the news: a test example.",
    )
    assert (results[52].host_words, results[52].rule, results[52].verdict) == (
        "casino cheap example",
        None,
        "block",
    )
    assert (results[53].host_words, results[53].rule, results[53].verdict) == (
        "library news example",
        None,
        "allow",
    )
    # The vocabulary has 6 words. The block class has 3 tokens, the allow class has 6, and the prior odds are 2:3.
    odds = 2 / 3 * ((2 / 9) / (1 / 12)) ** 2
    assert results[52].block_probability == pytest.approx(odds / (1 + odds))


def test_host_segmentation_matches_long_vocabulary_words(spark):
    compound = "donaudampfschifffahrtsgesellschaft"
    results = classify_pages(
        spark,
        [(1, f"http://die{compound}x.example/")],
        [],
        f"Die {compound}, ein Example: Donau.",
    )
    assert results[1].host_words == f"die {compound} x example"


def test_long_host_is_segmented_without_truncation(spark):
    long_word = "pneumo" * 15
    words = ["library"] * 12 + [long_word, "qxz" * 30, "news"]
    results = classify_pages(
        spark,
        [(1, f"http://{''.join(words)}/")],
        [],
        f"library news {long_word} {long_word[:40]}zz",
    )
    assert results[1].host_words.split() == words


def test_tie_breaking_prefers_longer_last_word_and_block_verdict(spark):
    assert segment_words("abc", {"a": 3, "bc": 7, "ab": 7, "c": 3}, 20) == ["a", "bc"]
    rules = [
        ("a.test", "/x", "allow"),
        ("test", "/x/y", "block"),
        ("b.test", "/x", "block"),
        ("b.test", "/x", "allow"),
    ]
    results = classify_pages(
        spark, [(1, "http://a.test/x/y"), (2, "http://b.test/x")], rules
    )
    assert [results[n][3:5] for n in (1, 2)] == [
        ("test/x/y", "block"),
        ("b.test/x", "block"),
    ]


def test_rule_pattern_tokens_do_not_determine_unmatched_page_verdicts(spark):
    rules = [("spam.test", "/en/", "block"), ("fine.test", "/de/", "allow")]
    matched_urls = [f"spam.test/en/casino/{n}" for n in range(90)] + [
        f"fine.test/de/museum/{n}" for n in range(30)
    ]
    unmatched_urls = {
        -1: "http://new.example/en/",
        -2: "http://new.example/de/casino",
        -3: "http://spam.example/",
        -4: None,
    }
    results = classify_pages(
        spark,
        [*enumerate(f"http://{url}" for url in matched_urls), *unmatched_urls.items()],
        rules,
    )
    assert [results[page_id].verdict for page_id in unmatched_urls] == [
        "allow",
        "block",
        "allow",
        "allow",
    ]


def test_blocked_path_does_not_penalize_its_host(spark):
    page_urls = [
        f"http://{prefix}/{n}"
        for prefix in ("shop.example.net/es", "news.example.com/de")
        for n in range(40)
    ]
    results = classify_pages(
        spark, [*enumerate(page_urls), (-1, "http://shop.example.net/en/1")], URL_RULES
    )
    # Only the numeric token updates the 41:42 prior odds: it makes up all blocked path tokens and half the allowed ones.
    odds = 41 / 42 * (41 / 42) / (41 / 82)
    assert results[-1].verdict == "allow" and results[
        -1
    ].block_probability == pytest.approx(odds / (1 + odds))


def reference_probability(examples, tokens):
    """Compute the naive Bayes block probability. Each token list has four host tokens followed by path tokens."""
    likelihoods = {
        verdict: 1 + sum(label == verdict for _, label in examples)
        for verdict in WORDS_BY_LABEL
    }
    for verdict, part in product(WORDS_BY_LABEL, [slice(4), slice(4, None)]):
        vocab = {token for words, _ in examples for token in words[part]}
        counts = Counter(
            token
            for words, label in examples
            if label == verdict
            for token in words[part]
        )
        likelihoods[verdict] *= math.prod(
            (counts[token] + 1) / (counts.total() + len(vocab))
            for token in tokens[part]
        )
    return likelihoods["block"] / sum(likelihoods.values())


def test_supervised_model_matches_reference_naive_bayes_and_segmentation_improves_accuracy(
    spark,
):
    rng, examples = random.Random(6), {}
    while len(examples) < 300:
        verdict = rng.choice(list(WORDS_BY_LABEL))
        path_segment = rng.choice(["home", "about", "shop"])
        host_words = rng.sample(WORDS_BY_LABEL[verdict], 3)
        tokens = [*host_words, "example", f"/{path_segment}", "/0"]
        examples[
            f"https://{''.join(host_words)}.example/{path_segment}/{len(examples)}"
        ] = (tokens, verdict)
    train_urls = list(examples)[:150]
    test_urls = list(examples)[150:]
    labelled = [
        *((url, examples[url][1]) for url in train_urls + train_urls[:9]),
        (None, "block"),
        (test_urls[0], None),
    ]
    lexicon = " ".join([*WORDS_BY_LABEL["block"], *WORDS_BY_LABEL["allow"], "example"])
    segmented, unsegmented = (
        classify_pages(spark, list(enumerate(test_urls)), [], text, labelled)
        for text in (lexicon, None)
    )

    expected = [
        reference_probability([examples[url] for url in train_urls], examples[url][0])
        for url in test_urls
    ]
    assert [segmented[n].block_probability for n in range(150)] == pytest.approx(
        expected
    )
    n_correct = [
        sum(results[n].verdict == examples[url][1] for n, url in enumerate(test_urls))
        for results in (segmented, unsegmented)
    ]
    assert n_correct[0] == 150 and n_correct[1] < 100


def test_visible_text_excludes_scripts_styles_and_comments(spark):
    html = "<p>a</p><SCRIPT x=1>if (b < c) d</script ><style>e{}</style>f<!-- <i>g</i> --><scripted>h<script>i"
    assert spark.range(1).select(urls.extract_visible_text(lit(html))).first()[
        0
    ].split() == ["a", "f", "h"]


def test_empty_tables(spark):
    assert classify_pages(spark, [], URL_RULES) == {}
    assert classify_pages(spark, [(1, "http://a.example/")], [])[1].verdict == "allow"
