"""Convert texts to templates using built-in Spark functions.

A text is split into *tokens*: words, numbers, and single characters of scripts written without spaces. A multi-word
name or number, such as ``Mary Ann`` or ``forty-two``, is one token. A token's *value* is its lowercase form. Numbers,
names and units are *slots*, whose *symbol* is a typed placeholder. The symbol of any other token is its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.tables import filter_by_index
from halfstar.operators.joins import Lookup, join_lookups

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words and units of measure, in lowercase.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degree degrees
""".split()
# English question words, pronouns, determiners, auxiliaries, conjunctions and prepositions. Never treated as names.
FUNCTION_WORDS = """
    who whom whose what which when where why how
    he she it we you they his her its my our your their there here
    the an this that these those each every all both some any no
    is are was were do does did has have had can could should would
    and but or if then so because although while after before since
    in on at of for from to by with as during
""".split()

# The Unicode blocks of Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
# Listing a-z first is only a fast path: most letters match without the slower Unicode property checks.
_LETTER = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]"
_DIGITS = r"[0-9]++(?:[.,][0-9]++)*+"
_WORD = rf"{_LETTER}++|{_DIGITS}|\p{{L}}\p{{M}}*+"
_CAPITALISED = rf"\p{{Lu}}\p{{M}}*+\p{{Ll}}{_LETTER}*+"
# The lookaheads for a word prefix, a second capital and a space are also only fast paths that skip the word lists.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS, strict=False)
)
_NUMBER_WORD = (
    f"(?i:(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
)
_NAME_WORD = f"(?!(?i:{'|'.join(FUNCTION_WORDS + NUMBER_WORDS + UNITS)})(?!{_LETTER})){_CAPITALISED}"
_MULTIWORD_NAME = rf"(?={_CAPITALISED} \p{{Lu}}){_NAME_WORD}(?: {_NAME_WORD})++"
_MULTIWORD_NUMBER = f"(?:{_DIGITS}|{_NUMBER_WORD})(?: {_NUMBER_WORD})++"
_TOKEN = f"(?! )(?:{_MULTIWORD_NAME}|{_MULTIWORD_NUMBER}|{_WORD})"


def extract_words(text: Column) -> Column:
    """Split a text into an array of lowercase words, numbers and single characters of unspaced scripts."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the array columns ``values`` and ``symbols``, each with one element per token.

    Any capitalised word other than a function word is treated as a name, so templates do not depend on sentence
    boundaries. Use ``with_common_words`` to find the false positives, which should not be substituted.
    """

    def to_symbol(token: Column, value: Column) -> Column:
        # Tokens start with a letter or a digit, and only digits sort before ":".
        return (
            when(
                (token < ":") | substring_index(value, " ", 1).isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(value.isin(UNITS), UNIT)
            .when(
                (token != value)
                & token.rlike(f"^{_CAPITALISED}")
                & ~value.isin(FUNCTION_WORDS),
                NAME,
            )
            .otherwise(value)
        )

    dehyphenated = replace(col("text"), lit("-"), lit(" "))
    return (
        texts.withColumn("tokens", regexp_extract_all(dehyphenated, lit(_TOKEN), 0))
        .withColumn("values", expr("transform(tokens, token -> lower(token))"))
        .withColumn("symbols", zip_with("tokens", "values", to_symbol))
        .drop("text", "tokens")
    )


def with_common_words(items: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add ``common``, the lowercased words that would be mistaken for names, to distinct ``(item, text)`` rows.

    A word qualifies if its item capitalises it only at the start of a sentence and it is mostly lowercase in ``corpus``.
    """
    capitalised, mid_sentence = (
        regexp_extract_all("text", lit(lookbehind + _CAPITALISED), 0)
        for lookbehind in ("", r"(?<=[\p{L}\p{N},;] )")
    )
    candidates = items.select(
        "item", explode(array_except(capitalised, mid_sentence)).alias("opener")
    )
    variants_expr = (
        "stack(2, xxhash64(opener), -1, xxhash64(lower(opener)), 1) AS (key, vote)"
    )
    variants = Lookup.staged(
        candidates.selectExpr("opener", variants_expr).distinct(), "key"
    )
    words = corpus.select(
        explode_outer(regexp_extract_all("text", lit(f"{_LETTER}++"), 0)).alias("word")
    )
    counts = (
        filter_by_index(
            words.select(xxhash64("word").alias("key")), variants, exact=False
        )
        .groupBy("key")
        .count()
    )
    margins = (
        counts.join(variants.table, "key")
        .groupBy("opener")
        .agg(expr("sum(count * vote) AS lead"))
    )
    common = join_lookups(
        candidates, Lookup.staged(margins.filter("lead > 0"), "opener"), how="left_semi"
    )
    return items.join(
        common.groupBy("item").agg(collect_set(lower("opener")).alias("common")),
        "item",
        "left",
    )
