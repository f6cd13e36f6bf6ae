"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import statistics
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def bare_words(text: str | None) -> list[str]:
    def translate_char(char: str) -> str:
        if unicodedata.name(char, "").startswith("CJK"):
            return f" {char} "
        return char if unicodedata.category(char)[0] in "LMN" else " "

    normalized = unicodedata.normalize("NFKD", text or "").casefold()
    return normalized.translate(
        {ord(char): translate_char(char) for char in set(normalized)}
    ).split()


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_contaminated_pairs(
    texts: Mapping, items: Mapping, threshold: float = 0.75
) -> list[tuple]:
    """Return the (document, benchmark item) pairs whose shingle containment meets the threshold.

    Each tuple is (doc_id, item_id, item word count, item shingle count, shared shingle count).
    """
    item_words = {
        item_id: words for item_id, text in items.items() if (words := bare_words(text))
    }
    shingles_by_item = {
        item_id: shingles(words) for item_id, words in item_words.items()
    }
    widths = {min(len(words), 5) for words in item_words.values()}
    pairs = []
    for doc_id, words in zip(texts, map(bare_words, texts.values()), strict=True):
        doc_shingles = set().union(*(shingles(words, width) for width in widths))
        for item_id, item_shingles in shingles_by_item.items():
            if len(item_shingles & doc_shingles) >= threshold * len(item_shingles):
                pairs.append(
                    (
                        doc_id,
                        item_id,
                        len(item_words[item_id]),
                        len(item_shingles),
                        len(item_shingles & doc_shingles),
                    )
                )
    return pairs


def find_connected_components(items: Sequence, is_connected: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for left, right in itertools.combinations(range(len(items)), 2):
        if labels[left] != labels[right] and is_connected(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def find_near_duplicate_components(texts: Sequence[str | None]) -> list[int]:
    def is_near_duplicate(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= 75 * (
            len(left) + len(right) - n_shared
        )

    return find_connected_components(
        [shingles(tokenize_on_whitespace(text)) for text in texts], is_near_duplicate
    )


def min_substring_edit_distance(phrase: str, text: str) -> int:
    """Return the minimum Levenshtein distance between the phrase and any substring of the text."""
    row = [0] * (len(text) + 1)
    for phrase_char in phrase:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (phrase_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    """Return the starting word index and label of every exact license name match."""
    license_names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    words = tokenize_alphanumeric(text)
    return [
        (start, label)
        for start in range(len(words))
        for label, name in license_names.items()
        if words[start : start + len(name.split())] == name.split()
    ]


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        checksum = sum(term - 9 * (term > 9) for term in luhn_terms)
        return 13 <= len(extract_digits(candidate)) <= 19 and checksum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def anchors(labelled_texts: Iterable[tuple], per_language: int = 20) -> tuple[str, ...]:
    doc_freqs = defaultdict(Counter)
    for lang, text in labelled_texts:
        doc_freqs[lang].update(set(bare_words(text)))
    rankings = (
        sorted((-n, word) for word, n in freqs.items() if n > 1)
        for freqs in doc_freqs.values()
    )
    return tuple(
        sorted({word for ranking in rankings for _, word in ranking[:per_language]})
    )


def spot_signatures(
    text: str | None, anchors: Sequence[str], chain_length: int = 2, distance: int = 1
):
    words, anchors = bare_words(text), set(anchors)

    def build_signature(position: int) -> tuple[str, ...]:
        content_words = (
            words[i] for i in range(position + 1, len(words)) if words[i] not in anchors
        )
        return words[position], *itertools.islice(
            content_words, distance - 1, chain_length * distance, distance
        )

    return Counter(
        build_signature(position)
        for position, word in enumerate(words)
        if word in anchors
        or anchors.isdisjoint(words[max(position - 8, 0) : position + 9])
    )


def multiset_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total() if left or right else 1.0


def build_language_profile(texts: Iterable[str]) -> np.ndarray:
    """Return the L2-normalized hypervector of the texts' character trigrams.

    Each trigram is encoded by binding (multiplying) its rotated letter vectors, and the
    trigrams are then bundled with a weighted sum.
    """

    def encode_letter(letter: str, rotations: int) -> np.ndarray:
        hash_bytes = np.frombuffer(
            hashlib.shake_128(b"%d" % ord(letter)).digest(256), np.uint8
        )
        return np.roll(1 - 2.0 * np.unpackbits(hash_bytes), 8 * rotations)

    padded_words = [f" {word} " for text in texts for word in text.lower().split()]
    trigram_counts = Counter(
        word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
    )
    profile = sum(
        round(4 * math.sqrt(n))
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), n in trigram_counts.items()
    )
    return profile / np.linalg.norm(profile)


def parse_host_and_path(url: str | None) -> tuple[str, str]:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (match[1].translate(_LOWER), match[2]) if match else ("", "")


def find_longest_matching_rule(
    rules: Iterable[str], host: str, path: str
) -> str | None:
    def matches_url(rule: str) -> bool:
        domain, _, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")

    return max(
        filter(matches_url, rules),
        key=lambda rule: (len(rule), rule.index("/")),
        default=None,
    )


def compute_host_posteriors(
    outcomes: Iterable[tuple[str, bool | None]],
) -> dict[str, np.ndarray]:
    """Return each host's Beta posterior as (alpha, beta), assuming single-label public suffixes.

    Nodes of the (suffix, domain, host) hierarchy are keyed by their path from the root.
    """

    def estimate_dispersion(depth: int) -> float:
        excess_variance = max_excess_variance = 0
        for parent in {node[:-1] for node in evidence if len(node) == depth}:
            siblings = [
                counts for node, counts in evidence.items() if node[:-1] == parent
            ]
            if len(siblings := [counts for counts in siblings if counts.any()]) > 1:
                rates = [float(counts[0] / counts.sum()) for counts in siblings]
                mean_inverse_size = statistics.fmean(
                    1 / counts.sum() for counts in siblings
                )
                mean = statistics.fmean(rates)
                observed_variance = statistics.variance(rates)
                page_variance = mean * (1 - mean) + observed_variance / len(siblings)
                excess_variance += observed_variance - page_variance * mean_inverse_size
                max_excess_variance += page_variance * (1 - mean_inverse_size)
        return (
            min(max(excess_variance / max_excess_variance, 1 / 1001), 1 / 2)
            if max_excess_variance
            else 1 / 11
        )

    evidence = defaultdict(lambda: np.zeros(2))
    effective_counts = {}
    dispersions = {}
    for host, is_bad in outcomes:
        labels = host.split(".")
        evidence[labels[-1], ".".join(labels[-2:]), host] += (
            is_bad is True,
            is_bad is False,
        )
    for depth in (3, 2, 1):
        dispersions[depth] = estimate_dispersion(depth)
        for node in [node for node in evidence if len(node) == depth]:
            effective_counts[node] = evidence[node] / (
                1 + (evidence[node].sum() - 1) * dispersions[depth]
            )
            evidence[node[:-1]] += effective_counts[node]

    def compute_posterior(node: tuple) -> np.ndarray:
        if not node:
            return evidence[node] + 0.5
        leave_one_out = compute_posterior(node[:-1]) - effective_counts[node]
        dispersion = dispersions[len(node)]
        prior_strength = (
            1 / (dispersion + (1 - dispersion) / (leave_one_out.sum() + 1)) - 1
        )
        return prior_strength * leave_one_out / leave_one_out.sum() + evidence[node]

    return {node[-1]: compute_posterior(node) for node in evidence if len(node) == 3}


def beta_cdf(alpha: float, beta: float, value: float) -> float:
    """Approximate the Beta CDF by numerical integration over a log-odds grid."""
    log_odds = np.linspace(-60, 60, 240_001)
    log_density = -alpha * np.logaddexp(0, -log_odds) - beta * np.logaddexp(0, log_odds)
    density = np.exp(log_density - log_density.max())
    return density[log_odds < math.log(value / (1 - value))].sum() / density.sum()


def find_periodic_runs(
    words: Sequence[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, testing every period at every word."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        for match in re.finditer(b"\x01+", match_mask):
            length = len(match[0]) + period
            if length >= max(min_words, 2 * period):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_runs(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def simhash(text: str | None) -> int:
    words = tokenize_on_whitespace(text)
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_simhash_components(
    fingerprints: Sequence[int], max_distance: int = 3
) -> list[int]:
    return find_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= max_distance
    )


def find_spelling_groups(counts: Mapping[str, int], ratio: int = 5) -> list[tuple]:
    """Group spelling variants by enumerating every single-character edit.

    Each tuple is (word, correction, root, word count, number of neighbours, correction count).
    """
    alphabet = {"", *"".join(counts)}
    neighbours = defaultdict(set)
    for word in counts:
        for i, letter in itertools.product(range(len(word)), alphabet):
            if (
                candidate := word[:i] + letter + word[i + 1 :]
            ) != word and candidate in counts:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)

    def find_correction(word: str) -> str | None:
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        return best if best and counts[best] >= ratio * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_correction(word)) if find_correction(word) else word

    return [
        (
            word,
            find_correction(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(find_correction(word)),
        )
        for word, n in sorted(counts.items())
    ]


class KatzBackoffModel:
    """Dictionary-based Katz backoff n-gram model.

    The empty string serves as both the start padding and the end-of-text token.
    """

    def __init__(self, texts: Sequence[str | None], order: int) -> None:
        self.order = order
        self.following: dict[tuple, Counter] = defaultdict(Counter)
        for context, token in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(order):
                self.following[context[start:]][token] += 1
        self.spectra = [Counter() for _ in range(order)]
        for context, counts in self.following.items():
            self.spectra[len(context)].update(counts.values())
        self.totals = Counter(
            {key: counts.total() for key, counts in self.following.items()}
        )
        self.weights: dict[tuple, float] = {}

    def steps(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [""] * (self.order - 1) + tokenize_on_whitespace(text) + [""]
        ends = range(self.order - 1, len(tokens))
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end]) for end in ends
        ]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))

    def probability(self, context: tuple, token: str) -> float:
        token_counts = self.following[context]
        if token in token_counts:
            discounted_count = self.discounted(
                token_counts[token], self.spectra[len(context)]
            )
            return discounted_count / (self.totals[context] + 40 / 4096)
        if context not in self.weights:
            leftover_mass = 1 - sum(
                self.probability(context, seen_token) for seen_token in token_counts
            )
            lower_order_mass = 1 - sum(
                self.probability(context[1:], seen_token) for seen_token in token_counts
            )
            self.weights[context] = (
                leftover_mass / lower_order_mass
                if context
                else leftover_mass / (len(token_counts) + 1)
            )
        return self.weights[context] * (
            self.probability(context[1:], token) if context else 1
        )

    @staticmethod
    def discounted(count: int, count_of_counts: Counter) -> float:
        if count > 5:
            return count
        if not count_of_counts[1] or count_of_counts[1] == 6 * count_of_counts[6]:
            return count - 0.5
        cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
        good_turing_count = (
            (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
        )
        ratio = (good_turing_count / count - cutoff_correction) / (
            1 - cutoff_correction
        )
        return math.ceil(ratio * count * 4096) / 4096 if 0 < ratio < 1 else count - 0.5
