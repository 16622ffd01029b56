"""Test PII entities against reference regexes and disclosing terms on handwritten cases. All PII is fictitious."""

import random

import pytest

from halfstar.llm.near_duplicates import NearDuplicateDetector
from halfstar.llm.personal_data import PII_PATTERNS, Sanitiser
from tests.llm import brute_force
from tests.llm.corpus import documents, prose, words
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *(
        "a.b@c.example",
        "x@y",
        "@",
        "_z",
        ".",
        "-",
        " ",
        "\n",
        "é",
        "🙂",
        "+",
        "(",
        ")",
        "1",
        "007",
        "256",
    ),
    *(
        "10.0.0.1",
        "192.0.2.255",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "4222222222222",
        "+1 (555) 010-0199",
    ),
]


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.99999999999999999999 00000000000001.2.3.4",
        "🙂 ab@c.de 1.2.3.4 " * 5000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a@b.cd")]
    actual = Sanitiser().find(documents(spark, rows)).collect()
    assert len(actual) == len(texts) + 1
    for doc_id, spans in actual:
        assert [
            tuple(span) for span in spans if span.kind in PII_PATTERNS
        ] == brute_force.find_entity_spans(texts[doc_id])


def test_long_character_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + "(" * 499_998,
        "x@y" + "-" * 499_997,
    ]
    texts = dict(enumerate(f"{run}, a@b.cd" for run in runs)) | {
        9: "a@b" + ".c" * 100_000
    }
    actual = {
        doc_id: list(map(tuple, spans))
        for doc_id, spans in Sanitiser().find(documents(spark, texts)).collect()
    }
    email_span = ("email", 500_002, 500_008)
    assert actual == dict.fromkeys(range(1, 4), [email_span]) | {
        0: [email_span, ("removed", 0, 500_000)],
        4: [email_span, ("removed", 0, 1), ("removed", 2, 3)],
        9: [("email", 0, 200_003)],
    }


def test_disclosing_terms_are_generalised_or_removed(spark, no_broadcasts):
    # "Zyxton" and "Quarrington" occur only with this email address. Other words begin with "qua", but none with "zyx".
    disclosing_texts = {
        1: "Write to Dr Quarrington at q@example.org or visit Zyxton. Quarrington replies.",
        2: "🙂 Zyxton clinic: Q@example.org (Dr Quarrington)",
    }
    background_texts = {
        n: f"Write to Dr Lee about the quality of the clinic. {prose(5, n)}"
        for n in range(3, 40)
    }
    docs_df = documents(
        spark,
        disclosing_texts
        | background_texts
        | {50: "Dr Unique, once@example.org", 51: None},
    )
    sanitised_df = Sanitiser().sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert dict(
        collect_sorted_rows(sanitised_df.select("doc_id", "text"))
    ) == background_texts | {
        1: "Write to Dr qua* [REMOVED] [EMAIL] [REMOVED] [REMOVED] [REMOVED]. qua* [REMOVED].",
        2: "🙂 [REMOVED] clinic: [EMAIL] (Dr qua*)",
        50: "Dr [REMOVED], [EMAIL]",
        51: None,
    }
    spans = Sanitiser().find(docs_df).filter("doc_id = 2").first().spans
    assert list(map(tuple, spans)) == [
        ("email", 17, 30),
        ("generalised", 35, 46),
        ("removed", 2, 8),
    ]


def test_term_is_counted_and_masked_regardless_of_distance_from_entity(spark):
    body = "and so on " * 20
    disclosing_texts = {
        1: "Zyxton z@example.org",
        2: "z@example.org Zyxton",
        3: f"Zyxton {body}z@example.org",
    }
    disclosing_texts[4] = f"z@example.org {body}Zyxton"
    background_texts = dict.fromkeys(range(5, 40), body)
    # Duplicate rows count as one document and must not lower the term's disclosure score.
    rows = [
        *disclosing_texts.items(),
        *background_texts.items(),
        *[(3, disclosing_texts[3])] * 3,
    ]
    expected = [
        (
            doc_id,
            text.replace("Zyxton", "[REMOVED]").replace("z@example.org", "[EMAIL]"),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        Sanitiser().sanitise(documents(spark, rows)).select("doc_id", "text")
    ) == sorted(expected)


def test_rare_surname_with_single_occurrence_email_is_masked_after_deduplication(spark):
    body = prose(100, 0)
    disclosing_text = f"{body} Dr Quarrington, q@example.org"
    background_texts = {
        n: f"Dr Lee on quality. {body} {prose(100, n)}" for n in range(3, 12)
    }
    deduplicated_df = NearDuplicateDetector().deduplicate(
        documents(
            spark,
            {1: disclosing_text, 2: f"{disclosing_text} Thanks."} | background_texts,
        )
    )
    sanitised_df = Sanitiser().sanitise(deduplicated_df)
    assert dict(
        collect_sorted_rows(sanitised_df.select("doc_id", "text"))
    ) == background_texts | {1: f"{body} Dr qua*, [EMAIL]"}


def test_contact_list_names_are_removed_without_name_email_cross_join(spark):
    entries = [f"{name} at {n}@example.org" for n, name in enumerate(words(30_000, 1))]
    sanitised_df = Sanitiser().sanitise(
        documents(spark, {1: "; ".join(entries), 2: "at"})
    )
    assert sanitised_df.filter("doc_id = 1").first().text.split("; ") == [
        "[REMOVED] at [EMAIL]"
    ] * len(entries)


def detect_non_pattern_spans(sanitiser, docs_df):
    span_rows = sanitiser.find(docs_df).collect()
    return {
        doc_id: [tuple(span) for span in spans if span.kind not in PII_PATTERNS]
        for doc_id, spans in span_rows
    }


@pytest.mark.parametrize("n_editions", [1, 3])
def test_candidate_pairs_scale_linearly_for_contact_lists_with_recurring_emails(
    spark, monkeypatch, n_editions
):
    pair_counts = []
    original_possible_pairs = Sanitiser._possible_pairs

    def spy_possible_pairs(*args):
        pairs_df = original_possible_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(Sanitiser, "_possible_pairs", spy_possible_pairs)
    for n_entries in (100, 400):
        entries = {
            n: f"{name} at {n}@example.org"
            for n, name in enumerate(words(n_entries, 1))
        }
        texts = entries | {
            -1 - n: "; ".join(list(entries.values())[n:]) for n in range(n_editions)
        }
        expected = {
            doc_id: sorted(spans)
            for doc_id, spans in brute_force.find_disclosing_spans(texts).items()
        }
        assert (
            detect_non_pattern_spans(Sanitiser(), documents(spark, texts)) == expected
        )
    assert 0 < pair_counts[1] <= 5 * pair_counts[0]


@pytest.mark.parametrize("bound", [0.9, 0.6])
def test_disclosing_terms_match_brute_force_with_random_cooccurrence(spark, bound):
    rng, vocabulary = random.Random(4), words(160, 4)
    texts = {}
    for doc_id in range(150):
        person_ids = rng.sample(range(80), rng.choice([0, 0, 1, 1, 2, 6]))
        parts = [f"10.0.0.{n}," for n in person_ids] + [
            vocabulary[n] for n in person_ids if rng.random() < 0.7
        ]
        texts[doc_id] = " ".join(parts + rng.sample(vocabulary, 2))
    expected = {
        key: sorted(spans)
        for key, spans in brute_force.find_disclosing_spans(texts, bound).items()
    }
    assert {span[0] for spans in expected.values() for span in spans} == {
        "generalised",
        "removed",
    }
    assert (
        detect_non_pattern_spans(
            Sanitiser(max_disclosure=bound), documents(spark, texts)
        )
        == expected
    )


@pytest.mark.parametrize("bound", [0.9, 0.75])
def test_disclosing_terms_match_brute_force_for_overlapping_contact_lists_with_shared_stems(
    spark, bound
):
    rng = random.Random(7)
    names = [stem[:3] + suffix for stem in words(30, 7) for suffix in ("a", "b", "c")]
    contact_lists = [
        range(start, start + 25) for start in (0, 0, 5, 15, 15, 30, 35, 35)
    ]
    texts = dict.fromkeys(range(-60, 0), "nobody")
    for doc_id, person_ids in enumerate(
        [
            *contact_lists,
            *(rng.sample(range(60), rng.randint(0, 2)) for _ in range(110)),
        ]
    ):
        parts = [f"10.0.0.{n}," for n in person_ids] + [
            names[n] for n in person_ids if rng.random() < 0.6
        ]
        texts[doc_id] = " ".join(parts + rng.sample(names, 1 + len(person_ids) // 3))
    expected = {
        key: sorted(spans)
        for key, spans in brute_force.find_disclosing_spans(texts, bound).items()
    }
    assert {span[0] for spans in expected.values() for span in spans} == {
        "generalised",
        "removed",
    }
    assert (
        detect_non_pattern_spans(
            Sanitiser(max_disclosure=bound), documents(spark, texts)
        )
        == expected
    )


def test_max_disclosure_threshold_controls_masking(spark):
    # Of 32 documents, 2 contain the IP address and 4 the term, so its disclosure is log(8) / log(16) = 0.75.
    texts = dict.fromkeys(range(32), "other") | {
        0: "fox 10.0.0.1",
        1: "10.0.0.1 fox",
        2: "fox",
        3: "fox",
    }
    for threshold, expected in [(0.75, "[REMOVED] [IP]"), (0.76, "fox [IP]")]:
        sanitised_df = Sanitiser(max_disclosure=threshold).sanitise(
            documents(spark, texts)
        )
        assert collect_sorted_rows(
            sanitised_df.filter("doc_id IN (0, 2)").select("doc_id", "text")
        ) == [(0, expected), (2, "fox")]


def test_overlapping_spans_are_fully_masked_and_length_column_is_updated(spark):
    rows = [
        (1, "é +4111 1111 1111 1111; 10.0.0.1@a.bc!"),
        (2, "+1 192.0.2.25 77 x"),
        *[(3, "1.2.3.400")] * 2,
    ]
    sanitised_df = Sanitiser().sanitise(
        documents(spark, rows).selectExpr("*", "-1L AS n"), length_column="n"
    )
    assert collect_sorted_rows(sanitised_df.select("doc_id", "text", "n", "row")) == [
        (1, "[REMOVED] +[CARD]; [EMAIL]!", 27, "extra"),
        (2, "[PHONE] [REMOVED]", 17, "extra"),
        *[(3, "1.2.3.400", -1, "extra")] * 2,
    ]


def test_all_entities_in_long_text_are_masked(spark):
    text = " é ".join(f"10.0.{n // 256}.{n % 256}" for n in range(60_000))
    assert Sanitiser().sanitise(documents(spark, {1: text})).first().text == " é ".join(
        ["[IP]"] * 60_000
    )


def test_empty_input_returns_no_rows(spark):
    assert Sanitiser().find(documents(spark, {})).count() == 0
