"""Vectorized extraction of dense features for the toxicity model."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blockwatt.llm.arrays import lookup_indices
from blockwatt.llm.text import Texts, Words, tokenize_alphanumeric, between, lower_case

# Common insults in English, German, French and Spanish. Training adds terms learned from labels.
SEED_WORDS = """
    asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid worthless
    abschaum arschloch dummkopf trottel vollidiot
    abruti connard crétin imbécile ordure
    cabrón estúpido gilipollas idiota imbécil
"""
# Forms of "you" in the same languages, excluding any that are articles in one of the others.
SECOND_PERSON_WORDS = (
    "you your yours yourself ur dich dir dein deine euch toi tu vous tú usted ustedes"
)

# Minimum strength of a lexicon entry in each tier. Only seed words have a strength of 1.
TIER_THRESHOLDS = {"weak": 0.2, "strong": 0.5, "seed": 1.0}
FEATURE_NAMES = [
    *(
        f"{tier}_{metric}"
        for tier in TIER_THRESHOLDS
        for metric in ("hits", "density", "variety", "peak")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "elongation_rate",
    "log_words",
]

_STEM_BYTES = (4, 5, 6, 7)
_PEAK_WINDOW_WORDS = 100
# Maps leetspeak characters, as in "1d10t", back to letters.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_BYTE_CLASSES = [string.ascii_uppercase.encode(), string.punctuation.encode(), b"!?"]


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes with their strengths from 0 to 1, one column per lexicon variant."""

    terms: np.ndarray
    strengths: np.ndarray


def hash_word_list(words: str) -> np.ndarray:
    """Normalize and hash each word in a whitespace-separated list."""
    return normalize_words(pa.array([words]))[0].hashes


def normalize_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercase words with leetspeak next to letters decoded, and the decoded positions."""
    texts = lower_case(column)
    decoded = _LEETSPEAK_TABLE.take(texts.data)
    positions = np.flatnonzero(decoded != texts.data)
    is_letter = np.append(between(texts.data, b"az"), False)
    follows_letter = is_letter[positions - 1] & ~np.isin(positions, texts.bounds)
    precedes_letter = is_letter[positions + 1] & ~np.isin(positions + 1, texts.bounds)
    positions = positions[follows_letter | precedes_letter]
    data = texts.data.copy()
    data[positions] = decoded[positions]
    return tokenize_alphanumeric(Texts(data, texts.bounds)), positions


def extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and term hashes for each word and its stems, which match inflections."""
    word_indices = [np.arange(len(words))]
    terms = [words.hashes]
    for stem_length in _STEM_BYTES:
        word_indices.append(np.flatnonzero(words.lengths > stem_length))
        terms.append(
            ~words.texts.hash_spans(words.starts[word_indices[-1]], stem_length)
        )
    return np.concatenate(word_indices), np.concatenate(terms)


def extract_features(
    column: pa.Array, lexicon: Lexicon, variant_ids: np.ndarray
) -> np.ndarray:
    """Compute a row of ``FEATURE_NAMES`` values for each full text, using its lexicon variant."""
    words, obfuscated_positions = normalize_words(column)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    word_indices, terms = extract_terms(words)
    lexicon_indices = lookup_indices(terms, lexicon.terms)
    word_indices = word_indices[lexicon_indices >= 0]
    lexicon_indices = lexicon_indices[lexicon_indices >= 0]
    word_strengths = np.zeros(len(words))
    term_variant_ids = variant_ids[_text_indices(word_indices, words.bounds)]
    np.maximum.at(
        word_strengths,
        word_indices,
        lexicon.strengths[lexicon_indices, term_variant_ids],
    )

    features = []
    for threshold in TIER_THRESHOLDS.values():
        hits = np.flatnonzero(word_strengths >= threshold)
        hit_counts = _count_per_text(hits, words.bounds)
        features += [
            hit_counts,
            hit_counts / word_counts,
            _count_distinct_hits(hits, words),
            _max_hits_per_window(hits, words.bounds),
        ]

    pronoun_positions = np.flatnonzero(
        lookup_indices(words.hashes, hash_word_list(SECOND_PERSON_WORDS)) >= 0
    )
    insult_positions = np.flatnonzero(word_strengths >= TIER_THRESHOLDS["weak"])
    features.append(_count_per_text(pronoun_positions, words.bounds) / word_counts)
    features.append(
        _insult_proximity(insult_positions, pronoun_positions, words.bounds)
    )

    raw_texts = Texts.of(column)
    data = words.texts.data
    offsets = words.texts.bounds
    features += list(
        raw_texts.count_bytes(_BYTE_CLASSES) / np.maximum(np.diff(raw_texts.bounds), 1)
    )
    triple_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    is_same_text = _text_indices(triple_starts, offsets) == _text_indices(
        triple_starts + 2, offsets
    )
    elongated_positions = triple_starts[
        is_same_text & between(data[triple_starts], b"az")
    ]
    features += [
        _count_per_text(obfuscated_positions, offsets) / word_counts,
        _count_per_text(elongated_positions, offsets) / word_counts,
    ]
    return np.column_stack([*features, np.log(word_counts)])


def _text_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _count_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def _max_per_text(
    values: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    max_values = np.zeros(len(offsets) - 1)
    np.maximum.at(max_values, _text_indices(positions, offsets), values)
    return max_values


def _count_distinct_hits(hits: np.ndarray, words: Words) -> np.ndarray:
    """Count the distinct words among each text's lexicon hits."""
    pair_hashes = words.hashes[hits] + _text_indices(hits, words.bounds).view(np.uint64)
    return _count_per_text(
        np.sort(hits[np.unique(pair_hashes, return_index=True)[1]]), words.bounds
    )


def _max_hits_per_window(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum sliding-window hit count, to detect bursts in long documents."""
    window_ends = np.minimum(
        hits + _PEAK_WINDOW_WORDS, offsets[_text_indices(hits, offsets) + 1]
    )
    return _max_per_text(
        np.searchsorted(hits, window_ends) - np.arange(len(hits)), hits, offsets
    )


def _insult_proximity(
    insult_positions: np.ndarray, pronoun_positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the inverse minimum word distance from an insult to a "you"; 0 if either is absent."""
    positions = np.concatenate([insult_positions, pronoun_positions])
    order = np.argsort(positions)
    positions = positions[order]
    is_insult = order < len(insult_positions)
    text_indices = _text_indices(positions, offsets)
    is_mixed_pair = (is_insult[1:] != is_insult[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return _max_per_text(
        1 / np.maximum(np.diff(positions)[is_mixed_pair], 1),
        positions[1:][is_mixed_pair],
        offsets,
    )
