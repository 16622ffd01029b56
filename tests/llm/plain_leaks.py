"""Reference implementation of benchmark leak detection: compare every item at every offset of every document.

Only supports English items that are longer than one window and have no windows in common.
"""

import re

from halfstar.llm.templates import FUNCTION_WORDS, NUMBER_WORDS, UNITS

WINDOW_SIZE = 8


def tokens(text):
    """Tokenise ``text`` into ``(kind, value)`` pairs. A literal token uses its value as its kind."""
    result = []
    for separator, word in re.findall(r"(\W*)([^\W\d]+|\d+(?:[.,]\d+)*)", text):
        value = kind = word.lower()
        if word[0].isdigit() or value in NUMBER_WORDS:
            kind = "NUMBER"
        elif value in UNITS:
            kind = "UNIT"
        elif word[0].isupper() and word[1:2].islower() and value not in FUNCTION_WORDS:
            kind = "NAME"
        if (
            result
            and separator in (" ", "-")
            and result[-1][0] == kind
            and kind in ("NAME", "NUMBER")
            and word.isalpha()
        ):
            value = f"{result.pop()[1]} {value}"
        result.append((kind, value))
    return result


def find_common_words(item_text, corpus):
    mid_sentence_words = set(re.findall(r"(?<=[\w,;] )\w+", item_text))
    sentence_initial_words = {
        word for word in re.findall(r"\w+", item_text) if word.istitle()
    } - mid_sentence_words
    return {
        word.lower()
        for word in sentence_initial_words
        if corpus.count(word.lower()) > corpus.count(word)
    }


def is_consistent(positions, item_tokens, doc_tokens, offset):
    bindings = {
        (*item_tokens[pos], doc_tokens[pos + offset][1])
        for pos in positions
        if item_tokens[pos][0].isupper()
    }
    names = [new for kind, _, new in bindings if kind == "NAME"]
    return len({old for _, old, _ in bindings}) == len(bindings) and len(
        set(names)
    ) == len(names)


def find_covered_positions(item_tokens, common_words, doc_tokens):
    """Return the item positions that the document matches, and the subset that it matches verbatim."""
    matched, verbatim = set(), set()
    for offset in range(-len(item_tokens), len(doc_tokens)):
        anchored, unanchored = set(), set()
        for start in range(
            max(0, -offset),
            min(len(item_tokens), len(doc_tokens) - offset) - WINDOW_SIZE + 1,
        ):
            positions = range(start, start + WINDOW_SIZE)
            if any(
                item_tokens[pos][0] != doc_tokens[pos + offset][0] for pos in positions
            ):
                continue
            pairs = [
                (item_tokens[pos][1], doc_tokens[pos + offset][1]) for pos in positions
            ]
            if all(old == new for old, new in pairs):
                verbatim.update(positions)
            if all(
                old.split()[0] == new.split()[0]
                for old, new in pairs
                if old.split()[0] in common_words
            ):
                (
                    unanchored
                    if sum(item_tokens[pos][0].isupper() for pos in positions) > 5
                    else anchored
                ).update(positions)
        consistent = [
            positions
            for positions in (anchored | unanchored, anchored)
            if anchored and is_consistent(positions, item_tokens, doc_tokens, offset)
        ]
        matched.update(*consistent)
    return matched | verbatim, verbatim


def leaks(texts, items):
    """Return a ``(doc_id, item_id, n_words, share, altered)`` row for each detected leak."""
    corpus = re.findall(r"[^\W\d]+", " ".join(texts.values()))
    rows = []
    tokenised = {doc_id: tokens(text) for doc_id, text in texts.items()}
    for item_id, item_text in items.items():
        item_tokens = tokens(item_text)
        common_words = find_common_words(item_text, corpus)
        for doc_id, doc_tokens in tokenised.items():
            positions, verbatim = find_covered_positions(
                item_tokens, common_words, doc_tokens
            )
            if len(positions) >= 13 or len(positions) / len(item_tokens) >= 0.8:
                rows.append(
                    (
                        doc_id,
                        item_id,
                        len(positions),
                        len(positions) / len(item_tokens),
                        positions != verbatim,
                    )
                )
    return sorted(rows)
