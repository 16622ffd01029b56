"""Plain Python reference implementation of token alignment, encoding whole texts with both tokenizer libraries."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.jobs import ALIGNED_TOKENIZERS
from halfstar.llm.vocabulary import tokenizer_path

# Bytes that a byte-level vocabulary maps to their own code points. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))


@cache
def _load_tokenizers():
    a_file, b_file = map(tokenizer_path, ALIGNED_TOKENIZERS)
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


def _vocab_entry_to_bytes(entry):
    return bytes(
        ord(char) if ord(char) < 256 else _NON_PRINTABLE_BYTES[ord(char) - 256]
        for char in entry
    )


def _piece_to_bytes(piece):
    return (
        bytes([int(piece[1:-1], 16)])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def tokens(text):
    """Return each tokenizer's ``(id, start, end)`` tokens, or empty lists unless both decode to ``" " + text``."""
    if not text:
        return [], []
    a_tokenizer, b_tokenizer = _load_tokenizers()
    ids = a_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, b_tokenizer.encode(text)
    token_bytes = [_vocab_entry_to_bytes(a_tokenizer.id_to_token(n)) for n in ids[0]], [
        _piece_to_bytes(b_tokenizer.id_to_piece(n)) for n in ids[1]
    ]
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], []
    spans = (pairwise(accumulate(map(len, side), initial=0)) for side in token_bytes)
    return [
        [(n, *span) for n, span in zip(*side, strict=True)]
        for side in zip(ids, spans, strict=True)
    ]


def groups(text):
    """Split both tokenisations at their shared boundaries and return ``(a_ids, b_ids)`` for each group."""
    sides = tokens(text)
    common_ends = {end for *_, end in sides[0]} & {end for *_, end in sides[1]}
    aligned_groups = [([], []) for _ in common_ends]
    for side, side_tokens in enumerate(sides):
        group_index = 0
        for token_id, _, end in side_tokens:
            aligned_groups[group_index][side].append(token_id)
            group_index += end in common_ends
    return aligned_groups


def links(grouped):
    counts = Counter()
    for a_ids, b_ids in grouped:
        counts.update(
            {
                (a, b): m * n
                for a, m in Counter(a_ids).items()
                for b, n in Counter(b_ids).items()
            }
        )
    return counts


def serialize_groups(grouped):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in grouped
    )


def compute_alignment_digests(rows):
    """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per ``(doc_id, text)`` row."""
    groups_per_doc = [groups(text) for _, text in rows]
    links_per_doc = list(map(links, groups_per_doc))
    counts = Counter(pair for doc_links in links_per_doc for pair in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(n * counts[pair] for pair, n in doc_links.items()),
            (
                hashlib.sha256(serialize_groups(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for (doc_id, _), doc_groups, doc_links in zip(
            rows, groups_per_doc, links_per_doc, strict=True
        )
    ]
