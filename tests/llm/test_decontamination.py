"""Test detection of benchmark leaks, both verbatim and with substituted slot values. All questions are synthetic."""

import random

import pytest

from halfstar.llm import decontamination
from halfstar.llm.decontamination import Decontaminator
from halfstar.session import create_small_dataframe
from tests.llm import plain_leaks
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    watching_actions,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market and buys {y} apples, and then {b} asks {a} for half of them. "
    "If {b} also walks {x} {u}, how far do they walk together?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(a="Alice", b="Bob", x=3, y=12, u="miles")
SHORT_QUESTION = "Which river flows through old Kolema?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, prose(60, 1)),
    (3, SHORT_QUESTION),
    (4, "Yes"),
    (5, None),
    (9, ORIGINAL_QUESTION),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id BIGINT, text STRING")
    )


def inside(passage):
    return f"{prose(30, 7)}\n{passage} {prose(30, 8)}"


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_report_flags_only_contaminated_documents(spark, broadcast_threshold):
    passage = prose(60, 1).split()
    contaminated = {
        1: (inside(ORIGINAL_QUESTION), 1, False),
        2: (
            inside(
                QUESTION_TEMPLATE.format(
                    a="Zoë", b="Raj", x="1,200.5", y="forty", u="km"
                )
            ),
            1,
            True,
        ),
        3: (inside(ORIGINAL_QUESTION.upper().replace(" ", "!!  ")), 1, False),
        4: (ORIGINAL_QUESTION.lower(), 1, False),
        5: (inside(" ".join(passage[10:23])), 2, False),
        6: (inside(replace_words(prose(60, 1), range(0, 60, 10))), 2, False),
        7: (inside("Which river flows through old Marino?"), 3, True),
        8: (prose(100_000, 9) + " " + ORIGINAL_QUESTION, 1, False),
    }
    clean = {
        20: inside(" ".join(passage[10:22])),
        21: "Yes",
        22: None,
        23: "",
        24: " ".join(reversed(passage)),
    }
    rows = [
        *((doc_id, case[0]) for doc_id, case in contaminated.items()),
        *clean.items(),
    ]
    rows += [(4, contaminated[4][0]), (None, ORIGINAL_QUESTION)]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        report_df = Decontaminator().report(documents(spark, rows), benchmark(spark))
        assert not any(
            marker in get_physical_plan(report_df)
            for marker in ("Python", "Arrow", "Pandas")
        )
        assert collect_sorted_rows(report_df.drop("share")) == [
            *(
                (doc_id, True, 1, item_id, altered)
                for doc_id, (_, item_id, altered) in contaminated.items()
            ),
            *((doc_id, False, 0, None, False) for doc_id in clean),
        ]


def test_slots_must_be_filled_consistently(spark):
    consistent = QUESTION_TEMPLATE.format(a="Carol", b="Dan", x=5, y=5, u="km")
    texts = {
        1: consistent,
        2: consistent.replace("asks Carol", "asks Erin"),
        3: consistent.replace("also walks 5", "also walks 6"),
        4: consistent.replace("Dan", "Carol"),
        5: f"{consistent} {QUESTION_TEMPLATE.format(a='Dan', b='Carol', x=8, y=9, u='yards')}",
    }
    leaks_df = Decontaminator().leaks(documents(spark, texts), benchmark(spark))
    assert collect_sorted_rows(leaks_df) == [
        (1, 1, 32, 1.0, True),
        (5, 1, 32, 1.0, True),
    ]


def test_number_sequence_only_matches_verbatim(spark):
    series, other_series = (
        " ".join(str(step * n) for n in range(1, 20)) for step in (3, 7)
    )
    df = documents(spark, {1: inside(series), 2: inside(other_series), 3: None})
    clean_df = Decontaminator().remove(df, benchmark(spark, [(None, series)]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(df.where("doc_id > 1"))


def test_substituted_number_sequence_extends_anchored_match(spark):
    prefix = prose(14, 3)
    items = [
        (1, "What is the mean of 12, 15, 18, 21, 24, 27 and 30?"),
        (2, f"{prefix} 1 2 3 4 5 6 7 7"),
    ]
    texts = {
        1: inside("What is the mean of 2, 4, 8, 16, 32, 64 and 128?"),
        2: inside("2, 4, 8, 16, 32, 64 and 128"),
        3: "What is the mean of 2, 4, 8 or 3, 5, 9, 16, 32, 64 and 128?",
        4: f"{prefix} 11 12 13 14 15 16 17 17",
        5: f"{prefix} 11 12 13 14 15 16 17 18",
    }
    leaks_df = Decontaminator().leaks(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(leaks_df) == [
        (1, 1, 13, 1.0, True),
        (4, 2, 22, 1.0, True),
        (5, 2, 19, 19 / 22, True),
    ]


def test_detects_short_items_and_scripts_without_spaces(spark):
    chinese_item = "一列火车以每小时六十公里的速度行驶，三小时后走了多远？"
    short_item = "Define anisotropic magnetoresistance precisely."
    items_df = benchmark(
        spark,
        [
            (1, chinese_item),
            (2, short_item),
            (3, "Who is Jo Lund"),
            (4, "Yes"),
            (5, None),
            (6, "光合作用"),
        ],
    )
    contaminated = {
        1: f"请回答{chinese_item}谢谢",
        2: inside(f"Exercise {short_item.title()}"),
        3: inside("Who is Jo Lund"),
        6: "是光合作用吗",
    }
    clean = {
        11: "一列火车进站了。",
        12: "Define anisotropic magnetoresistance loosely.",
        13: "Who is Jo Berg? Yes.",
    }
    df = documents(spark, contaminated | clean)
    leaks_df = Decontaminator().leaks(df, items_df)
    assert collect_sorted_rows(leaks_df.drop("n_words")) == [
        (n, n, 1.0, False) for n in contaminated
    ]
    assert collect_sorted_rows(Decontaminator().bare_answers(items_df)) == [
        (4, "Yes"),
        (5, None),
    ]
    answer_leaks_df = Decontaminator(shortest_phrase=0).leaks(
        df, items_df.where("item_id = 4")
    )
    assert collect_sorted_rows(answer_leaks_df) == [(13, 4, 1, 1.0, False)]


def test_slot_length_may_vary_and_common_words_are_not_treated_as_names(spark):
    template = "{0} has {1} apples and buys 4 more. How many apples does {0} have now?"
    items = [
        (1, template.format("Tom", 3)),
        (2, "Who is the author of Hamlet?"),
        (3, "What is the capital of France?"),
        (4, "Water boils at 100 degrees at sea level."),
        (5, "Mark owes Ida 5 coins, so what does Mark pay back?"),
    ]
    texts = {
        1: inside(template.format("Mary Ann", "forty-two")),
        4: "Water boils at 212 degrees at sea level.",
        5: "Jean-Luc owes Bo 2 million coins, so what does Jean-Luc pay back?",
        11: template.format("Mary Ann", 3)
        .replace("does Mary Ann", "does Mary Lou")
        .replace("4", "5"),
        12: "She is the author of Winter Gardens, a cookbook.",
        13: "Sacramento is the capital of California.",
        14: "Ethanol boils at 78 degrees at sea level, unlike water: water, water, water.",
        15: "on your mark, mark the mark",
    }
    leaks_df = Decontaminator().leaks(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(leaks_df.drop("n_words")) == [
        (n, n, 1.0, True) for n in (1, 4, 5)
    ]


@pytest.mark.parametrize(
    "wording",
    [lambda n: prose(10, n), lambda n: f"Kim adds {n} to {n + 7} and halves the sum."],
)
def test_shared_preamble_scales_linearly_and_causes_no_false_positives(
    spark, monkeypatch, wording
):
    preamble = prose(16, 0)
    hit_counts = []
    original_fn = decontamination._consistent_places
    monkeypatch.setattr(
        decontamination,
        "_consistent_places",
        lambda df: hit_counts.append(df.count()) or original_fn(df),
    )
    unmatched_items = [(-n, f"{preamble} {prose(12, 1000 + n)}") for n in range(1, 5)]
    preamble_texts = {
        -n: f"{prose(n % 17, n)} {preamble} X{prose(1, n).lower()}"
        for n in range(2000, 2200)
    }
    for n_items in (100, 400):
        items = [(n, f"{preamble} {wording(n)}") for n in range(1, n_items + 1)]
        texts = {n: inside(text) for n, text in items} | preamble_texts
        leaks_df = Decontaminator().leaks(
            documents(spark, texts), benchmark(spark, items + unmatched_items)
        )
        assert collect_sorted_rows(leaks_df.drop("n_words")) == [
            (n, n, 1.0, False) for n, _ in items
        ]
    assert hit_counts[1] <= 4.1 * hit_counts[0]


def test_leaks_match_reference_with_random_slot_values(spark):
    rng = random.Random(3)
    slot_values = {
        "ab": ["Tom", "Sue", "Mary Ann", "Jean-Luc", "Zoë"],
        "xyz": ["3", "12", "1,200.5", "seven", "forty-two", "2 million"],
        "u": ["km", "miles", "hours"],
    }

    def fill_template(template, n_mismatches=0):
        bindings = {
            slot: rng.choice(options)
            for slots, options in slot_values.items()
            for slot in slots
        }
        for slot in rng.sample("abx", n_mismatches):
            template = template.replace(
                f"{{{slot}}}", "99" if slot == "x" else "Raj", 1
            )
        return template.format(**bindings)

    def make_template(seed):
        random_words = words(14 + 2 * seed, seed)
        parts = [
            f"{{{rng.choice('abxyzu')}}}," if rng.random() < 0.35 else word
            for word in random_words
        ]
        return f"Suppose {words(1, seed)[0]} {' '.join(parts)}?"

    templates = {n: make_template(n) for n in range(8)}
    items = {n: fill_template(template) for n, template in templates.items()}
    texts = {0: "suppose " * 200}
    for doc_id in range(1, 160):
        n = rng.randrange(8)
        variant = rng.choice(
            [
                items[n],
                *(
                    fill_template(templates[n], n_mismatches)
                    for n_mismatches in (0, 0, 1)
                ),
            ]
        ).split()
        excerpt = (
            variant
            if doc_id % 2
            else variant[rng.randint(0, 6) : len(variant) - rng.randint(0, 9)]
        )
        texts[doc_id] = f"{prose(4, doc_id)} {' '.join(excerpt)}".replace(
            "Suppose", rng.choice(["Suppose", "Maybe"])
        )
    expected = plain_leaks.leaks(texts, items)
    assert 30 < len(expected) < 130 and {row[4] for row in expected} == {True, False}
    assert (
        collect_sorted_rows(
            Decontaminator().leaks(
                documents(spark, texts), benchmark(spark, list(items.items()))
            )
        )
        == expected
    )


def test_physical_plans_contain_no_python_udfs(spark):
    plans = []
    with watching_actions(lambda df: plans.append(get_physical_plan(df))):
        assert (
            not Decontaminator()
            .remove(documents(spark, {1: ORIGINAL_QUESTION}), benchmark(spark))
            .collect()
        )
    assert not any(
        marker in plan for plan in plans for marker in ("Python", "Arrow", "Pandas")
    )


def test_empty_tables(spark):
    assert Decontaminator().report(documents(spark, {}), benchmark(spark)).count() == 0
    assert (
        Decontaminator()
        .remove(documents(spark, {1: ORIGINAL_QUESTION}), benchmark(spark, []))
        .count()
        == 1
    )
