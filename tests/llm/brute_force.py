"""Brute-force reference implementations of the corpus operators, for small inputs. ``texts`` maps ids to text or None."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

# PII patterns, without the library's guards against excessive regex backtracking.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def remove_duplicate_spans(texts, min_length):
    """Return the removed byte ranges and the remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            remaining,
        )
    return result


def shingles(text, n_words=5):
    words = [
        "".join(chars).lower()
        for is_word, chars in groupby(text or "", str.isalnum)
        if is_word
    ]
    n_shingles = max(len(words) - n_words + 1, min(len(words), 1))
    return Counter(tuple(words[start : start + n_words]) for start in range(n_shingles))


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_duplicate_clusters(texts, threshold=0.8):
    shingle_counts = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left, right)
        for left, right in combinations(texts, 2)
        if (texts[left] or "") == (texts[right] or "")
        or (
            shingle_counts[left]
            and weighted_jaccard(shingle_counts[left], shingle_counts[right])
            >= threshold
        )
    ]
    return components(texts, edges)


def find_entity_spans(text):
    """Return ``(kind, start, end)`` for every PII match that passes validation."""
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def find_secret_spans(text):
    """Return ``("secret", start, end)`` for each random-looking value assigned to a credential key."""
    key_pattern = "token|secret|password|passwd|(?:api|access|secret|private)[_-]?key"
    matches = re.finditer(
        rf"""(?i:{key_pattern})["']? {{0,3}}[=:] {{0,3}}["']?([\w+/~.!@#%^*-]+={{0,2}})""",
        text or "",
        re.A,
    )
    return [
        ("secret", *match.span(1))
        for match in matches
        if len(match[1].rstrip("=")) >= 8 and re.search("[0-9]|[A-Za-z]{32}", match[1])
    ]


def find_disclosing_spans(texts, threshold=0.9):
    """Return, per document id, ``(kind, start, end)`` for each non-entity word that discloses one of its entities."""
    words = {
        doc_id: list(re.finditer(r"[^\W\d_]+", text or ""))
        for doc_id, text in texts.items()
    }
    postings = defaultdict(set)
    entities = defaultdict(dict)
    for doc_id, text in texts.items():
        for term in {word[0].lower() for word in words[doc_id]}:
            postings[term].add(doc_id)
            postings[_stem(term)].add(doc_id)
        for kind, start, end in find_entity_spans(text) + find_secret_spans(text):
            value = (
                re.sub("[^0-9]", "", text[start:end])
                if kind in ("card", "phone")
                else text[start:end].lower()
            )
            postings[kind, value].add(doc_id)
            entities[doc_id][start, end] = (kind, value)

    def discloses(term, entity):
        prior = len(postings[entity]) / len(texts)
        posterior = len(postings[term] & postings[entity]) / len(postings[term])
        return (
            prior < 1
            and math.log(posterior / prior) / math.log(1 / prior) >= threshold - 1e-12
        )

    spans = {doc_id: [] for doc_id in texts}
    for doc_id, doc_entities in entities.items():
        for word in words[doc_id]:
            disclosed = [
                entity
                for entity in doc_entities.values()
                if discloses(word[0].lower(), entity)
            ]
            if disclosed and not any(
                start <= word.start() and word.end() <= end
                for start, end in doc_entities
            ):
                stem_discloses = any(
                    discloses(_stem(word[0].lower()), entity) for entity in disclosed
                )
                spans[doc_id].append(
                    ("removed" if stem_discloses else "generalised", *word.span())
                )
    return spans


def quantise_embeddings(embeddings, scale):
    return {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def mine_hard_negatives(embeddings, labels, anchor_ids, n_positives=5, n_negatives=3):
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows."""
    vectors = {
        key: vector
        for key, vector in quantise_embeddings(embeddings, 256).items()
        if labels[key] is not None
    }
    rows = []
    for anchor in set(anchor_ids) & set(vectors):
        scores = {
            key: sum(map(int.__mul__, vectors[anchor], vectors[key]))
            for key in set(vectors) - {anchor}
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        negatives = [key for key in ranked if labels[key] != labels[anchor]]
        for positive in [key for key in ranked if labels[key] == labels[anchor]][
            :n_positives
        ]:
            hard_negatives = [
                key
                for key in negatives
                if 50 * scores[positive] <= 100 * scores[key] <= 95 * scores[positive]
            ]
            for rank, key in enumerate(hard_negatives[:n_negatives], 1):
                rows.append(
                    (anchor, positive, rank, key, scores[positive], scores[key])
                )
    return sorted(rows)


def allocate_by_water_filling(sizes, weights, budget, max_epochs):
    """Return the target size of each source, computed with exact fractions."""
    targets, unallocated = {}, {source for source in sizes if weights.get(source)}
    while unallocated:
        level = Fraction(budget - sum(targets.values())) / sum(
            Fraction(weights[source]) for source in unallocated
        )
        capped = {
            source
            for source in unallocated
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(level * weights[source], max_epochs * sizes[source])
            for source in capped or unallocated
        }
        unallocated -= targets.keys()
    return {source: float(targets.get(source, 0)) for source in sizes}


def top_matches(embeddings, query_ids, k, scale=64):
    """Return ``(query_id, rank, vec_id, score)`` rows for the top ``k`` matches of each query."""
    vectors = quantise_embeddings(embeddings, scale)
    scores = defaultdict(list)
    for query in set(query_ids) & set(vectors):
        for vec_id in set(vectors) - {query}:
            scores[query].append(
                (-sum(map(int.__mul__, vectors[query], vectors[vec_id])), vec_id)
            )
    return [
        (query, rank, vec_id, -score)
        for query in sorted(scores)
        for rank, (score, vec_id) in enumerate(sorted(scores[query])[:k], 1)
    ]


def _stem(term):
    return f"{term[:3]}*" if len(term) > 3 else term


def _is_valid(kind, value):
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet.lstrip("0") or 0) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
