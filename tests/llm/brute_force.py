"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def positions_to_spans(positions):
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def find_repeated_positions(sequences, width):
    """Return, per sequence, the positions covered by a window that occurs more than once across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in windows(sequence, width)
    )
    repeated_positions = []
    for sequence in sequences:
        starts = {
            start
            for start, window in enumerate(windows(sequence, width))
            if counts[window] > 1
        }
        repeated_positions.append(
            {
                position
                for start, end in positions_to_spans(starts)
                for position in range(start, end + width - 1)
            }
        )
    return repeated_positions


def remove_positions(sequence, positions):
    return [
        element
        for position, element in enumerate(sequence)
        if position not in positions
    ]


def find_near_duplicate_groups(rows, width, threshold):
    """Cluster rows by all-pairs Jaccard similarity and return (ID, shingle count, minimum ID in component) per row."""
    sequences = [tuple(split_words(lowered(text))) for _, text in rows]
    shingle_sets = [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in sequences
    ]
    components = [{i} for i in range(len(rows))]
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def benchmark_overlap(rows, benchmark_items, width=10):
    """Yield (ID, word count, matched word positions, matched benchmark item IDs) for each row."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))

    item_ids_by_window = {}
    for item_id, text in benchmark_items:
        for window in (
            windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(words), hit_positions, matched_ids - {None}


def find_secrets_by_pattern(text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    secrets += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    secrets += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_text_metrics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_positions([words], 5)[0]),
    }
