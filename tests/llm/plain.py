"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Texts = dict[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def windows_or_whole(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return windows(tokens, min(width, len(tokens))) if tokens else []


def exact_duplicates(texts: Texts) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    }


def near_duplicates(texts: Texts, threshold: str) -> dict[int, tuple]:
    shingles = {
        doc_id: set(windows_or_whole(words((text or "").translate(_LOWER)), 5))
        for doc_id, text in texts.items()
    }
    components, min_jaccard = {doc_id: doc_id for doc_id in texts}, Fraction(threshold)
    for a, b in itertools.combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            n_shared
            and components[a] != components[b]
            and n_shared
            >= min_jaccard * (len(shingles[a]) + len(shingles[b]) - n_shared)
        ):
            min_root, max_root = sorted([components[a], components[b]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }


def repeated_passages(texts: Texts, width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = windows(tokens, width)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        results[doc_id] = (
            len(tokens),
            len(removed_positions),
            [word for i, word in enumerate(tokens) if i not in removed_positions],
        )
        seen.update(ngrams)
    return results


def contamination(texts: Texts, items: list[tuple], width: int) -> dict[int, tuple]:
    item_ids_by_ngram, results = defaultdict(set), {}
    for item_id, text in items:
        for ngram in windows_or_whole(alphanumeric_words(text), width):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in texts.items():
        tokens = alphanumeric_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids_by_ngram[ngram])
        results[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(map(str, matched_item_ids - {None})),
        )
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(
    sizes: dict, weights: dict, share: float = 1.0, max_epochs: int = 3
) -> dict:
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    remaining_budget = share * sum(sizes.values())
    while uncapped_sources:
        scale = remaining_budget / sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if targets[source] < scale * weights[source]
        }
        remaining_budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources = (
            uncapped_sources - capped_sources if capped_sources else set()
        )
    return targets


def prefix_trie(conversations: dict) -> list[tuple]:
    """Return sorted trie report rows by grouping conversations, given as lists of (role, text), by every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(not child_counts[node] for node in subtree)
        bytes_saved = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                child_counts[prefix],
                n_leaves,
                bytes_saved,
                digest,
            )
        )
    return sorted(rows)


def toxicity(
    normalized_words: list[str], weights: dict[str, float], bias: float
) -> float:
    """Score toxicity by matching every term against every word. Assumes the text has no exception phrases."""
    weighted_sum = sum(
        weight * count
        for word, count in Counter(normalized_words).items()
        for term, weight in weights.items()
        if word == term or (term.endswith("*") and word.startswith(term[:-1]))
    )
    return 1 / (
        1 + math.exp(-bias - weighted_sum / math.sqrt(len(normalized_words) + 20))
    )
