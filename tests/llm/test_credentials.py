"""Test credential detection and masking. All passwords, tokens and keys here are fake."""

from halfstar.llm.personal_data import SECRET, Sanitiser
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

PRIVATE_KEY_BLOCK = (
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
)
# (text, expected credentials) pairs.
CASES = [
    ('🙂 token = "madeup0123456789"', ["madeup0123456789"]),
    (
        "{'DB_PASSWORD': 'not-real-1!', 'Api-Key':bWFkZSB1cA==}",
        ["not-real-1!", "bWFkZSB1cA=="],
    ),
    ("https://example.org/?access_token=made.up.12&page=12345678", ["made.up.12"]),
    (f"secret: {'madeup' * 6}", ["madeup" * 6]),
    (f"id AKIA{'X' * 16}, and ghp_{'x' * 36}.", [f"AKIA{'X' * 16}", f"ghp_{'x' * 36}"]),
    ("Bearer eyJmade.eyJup.signature and", ["eyJmade.eyJup.signature"]),
    (f"before\n{PRIVATE_KEY_BLOCK}\nafter", [PRIVATE_KEY_BLOCK]),
    (f"token=ghp_{'1' * 36}", [f"ghp_{'1' * 36}"]),
    (
        "password: required; token = lexer.next_token(); token = 1234567; secret = ${SECRET_1234}",
        [],
    ),
    (
        f"The secret of 123456789 tokens: 123456789. SLOVAKIA{'X' * 16} AKIA{'X' * 17}",
        [],
    ),
    (PRIVATE_KEY_BLOCK.replace("PRIVATE", "PUBLIC"), []),
    ("", []),
    (None, []),
]


def detect_secrets(spark, texts):
    rows = sorted(Sanitiser().find(documents(spark, dict(enumerate(texts)))).collect())
    return [
        [texts[doc_id][span.start : span.end] for span in spans if span.kind == SECRET]
        for doc_id, spans in rows
    ]


def test_detects_credentials_without_false_positives(spark):
    texts, expected = zip(*CASES, strict=True)
    assert detect_secrets(spark, texts) == list(expected)


def test_long_inputs_do_not_cause_stack_overflow_or_quadratic_time(spark):
    prefixes = [
        "token=" * 50_000,
        "key: " + "a-" * 150_000,
        "eyJ-" * 80_000,
        "-----BEGIN PRIVATE KEY-----" * 10_000,
    ]
    assert detect_secrets(
        spark, [f"{prefix}; token=madeup12" for prefix in prefixes]
    ) == [["madeup12"]] * len(prefixes)


def test_masks_credential_and_term_that_identifies_its_owner(spark):
    clean_texts = dict.fromkeys(range(3, 30), "the token for a quarry")
    texts = {
        1: 'the token = "madeup01" for Quarrington',
        2: "Quarrington token: madeup01",
    }
    sanitised_df = Sanitiser().sanitise(documents(spark, texts | clean_texts))
    masked_texts = {1: 'the token = "[SECRET]" for qua*', 2: "qua* token: [SECRET]"}
    assert (
        dict(collect_sorted_rows(sanitised_df.select("doc_id", "text")))
        == masked_texts | clean_texts
    )
