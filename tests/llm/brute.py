"""Pure-Python reference implementations of the operators, over a ``doc_id``-to-text mapping."""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

Texts = dict[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list, n: int) -> list[tuple]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def remove_repeated_spans(texts: Texts, window_size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words, duplicate_positions = words(texts[doc_id]), set()
        for pos, span in enumerate(ngrams(doc_words, window_size)):
            if span in seen:
                duplicate_positions.update(range(pos, pos + window_size))
            seen.add(span)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in duplicate_positions
        ]
    return deduplicated


def deduplicate_lines(
    texts: Texts, min_chars: int = 40, min_documents: int = 5, select_canonical=max
) -> dict[int, list[str]]:
    def normalise(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_ids = {
        line: select_canonical(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(doc_ids) >= min_documents
    }
    return {
        doc_id: [
            line
            for line in lines
            if canonical_ids.get(normalise(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }


def compute_text_stats(text: str | None) -> dict[str, int | bool]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    span_counts = Counter(ngrams(doc_words, 8))
    repeated_positions = {
        pos + i
        for pos, span in enumerate(ngrams(doc_words, 8))
        if span_counts[span] > 1
        for i in range(8)
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(doc_words) < 20
        or 100 * len(repeated_positions) > 30 * len(doc_words),
    }


def jaccard_classes(
    texts: Texts, ngram: int = 5, threshold: float = 0.8
) -> dict[int, tuple]:
    """Return each document's component (smallest id) and degree in the Jaccard similarity graph."""
    shingles = {
        i: set(ngrams(words(text), ngram)) or {tuple(words(text))}
        for i, text in texts.items()
    }
    neighbours = {doc_id: set() for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        overlap = (
            len(shingles[a] & shingles[b]) if min_size / max_size >= threshold else 0
        )
        if overlap / (min_size + max_size - overlap) >= threshold:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return {
        doc_id: (component_ids[doc_id], len(neighbours[doc_id])) for doc_id in texts
    }


class KneserNey:
    """Recursive implementation of interpolated Kneser-Ney smoothing."""

    START, END = 0, 1

    def __init__(self, training: list[str | None], order: int) -> None:
        self.order = order
        self.occurrences = Counter(
            token for text in training for token in self.tokens(text)
        )
        self.total = self.occurrences.total()
        self.counts = {
            order: Counter(gram for text in training for gram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.mass = Counter()
        self.arcs = Counter()
        self.discounts = {}
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[n] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            for gram, count in counts.items():
                self.mass[gram[:-1]] += count
                self.arcs[gram[:-1]] += 1

    def tokens(self, text: str | None) -> list:
        return [*words((text or "").translate(_LOWER)), self.END]

    def grams(self, text: str | None) -> list[tuple]:
        return ngrams([self.START] * (self.order - 1) + self.tokens(text), self.order)

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.occurrences) + 1)
        context = gram[:-1]
        lower_order_prob = self.probability(gram[1:])
        if not self.mass[context]:
            return lower_order_prob
        discount = self.discounts[len(gram)]
        discounted_count = max(self.counts[len(gram)][gram] - discount, 0)
        return (
            discounted_count + discount * self.arcs[context] * lower_order_prob
        ) / self.mass[context]

    def scores(self, text: str | None) -> dict[str, float]:
        counts = [self.occurrences[token] for token in self.tokens(text)]
        smoothed_total = self.total + 0.1 * (len(self.occurrences) + 1)
        return {
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": self.total,
            "base_score": sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            ),
            "score": sum(
                math.log10(self.probability(gram)) for gram in self.grams(text)
            ),
        }


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)
