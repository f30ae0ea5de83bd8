"""Brute-force reference implementations of the exact operators, on lists of (id, text)."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, length) -> list:
    return [sequence[i : i + length] for i in range(len(sequence) - length + 1)]


def _deduplicate_windows(sequences, length):
    """Yield (id, length, removed count, removed spans, retained items) for each (id, sequence)."""
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in sequences]
    min_rank = {}
    for rank, (_, sequence) in zip(ranks, sequences):
        for window in windows(sequence, length):
            min_rank[window] = min(rank, min_rank.get(window, rank))
    for rank, (doc_id, sequence) in zip(ranks, sequences):
        removed = [False] * len(sequence)
        for i, window in enumerate(windows(sequence, length)):
            if min_rank[window] < rank:
                removed[i : i + length] = [True] * length
        runs = groupby(range(len(removed)), removed.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        retained = [
            item for item, is_removed in zip(sequence, removed) if not is_removed
        ]
        yield doc_id, len(sequence), sum(removed), spans, retained


def remove_repeated_bytes(docs, length) -> list[tuple]:
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    return [
        (*row, bytes(retained))
        for *row, retained in _deduplicate_windows(sequences, length)
    ]


def remove_repeated_windows(docs, length) -> list[tuple]:
    sequences = [(doc_id, tuple(words(text))) for doc_id, text in docs]
    return [
        (*row, " ".join(retained))
        for *row, retained in _deduplicate_windows(sequences, length)
    ]


def shingles(text, length) -> set:
    tokens = tuple(word.encode().lower() for word in words(text))
    return set(windows(tokens, min(length, len(tokens)))) if tokens else set()


def cluster_near_duplicates(docs, length, threshold) -> list[tuple]:
    shingle_sets = [shingles(text, length) for _, text in docs]
    min_similarity = Fraction(str(threshold))
    neighbours = defaultdict(set)
    candidates = [
        (doc_id, ngrams)
        for (doc_id, _), ngrams in zip(docs, shingle_sets)
        if ngrams and doc_id is not None
    ]
    for (a, set_a), (b, set_b) in combinations(candidates, 2):
        if 2 * min(len(set_a), len(set_b)) < threshold * max(len(set_a), len(set_b)):
            continue
        if (
            not set_a.isdisjoint(set_b)
            and Fraction(len(set_a & set_b), len(set_a | set_b)) >= min_similarity
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = start
                stack.extend(neighbours[node])
    return [
        (doc_id, len(ngrams), component.get(doc_id, doc_id))
        for (doc_id, _), ngrams in zip(docs, shingle_sets)
    ]


def quality_counts(text) -> tuple:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 8)
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def common_subsequence(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]
