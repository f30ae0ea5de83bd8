"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

Words are hashed to terms, and each term to a few signed columns, so the matrix has a fixed width
and no vocabulary is collected. The matrix is never materialised: each task reduces its rows to a
small sketch, and the sketches are summed. The factors are recovered as in Tropp, Yurtsever, Udell and
Cevher, "Fixed-Rank Approximation of a Positive-Semidefinite Matrix from Streaming Data" (2017).
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blockwatt.llm.arrays import lengths_to_offsets, concat_ranges, hash_to_bucket
from blockwatt.llm.frames import sum_over_texts
from blockwatt.llm.text import Texts, Words, tokenize_alphanumeric, lower_case

NUM_TERMS = 1 << 16
# Term id used to pad passages. Its weight is zero.
PAD_TERM = NUM_TERMS
SKETCH_COLUMNS = 512
PASSAGE_WORDS = 64

_COLUMNS_PER_TERM = 4
_OVERSAMPLING = 16
_DENSE_ROWS = 256

# Ideographs and kana; Thai, Lao, Tibetan, Burmese and Khmer letters; and the punctuation of both.
_CJK_CHAR_PATTERN = re.compile("([぀-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff])")
_UNSPACED_RUN_PATTERN = re.compile("[฀-႟ក-៿]{4,}")
_PUNCTUATION_PATTERN = re.compile("[๚๛་-༔၊။។-៖　-〄〈-〠・" "！-／：-＠［-｀｛-･]")


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights and the TF-IDF matrix's top singular values and right vectors."""

    idf: np.ndarray
    singular_values: np.ndarray
    directions: np.ndarray

    def term_vectors(self) -> np.ndarray:
        """Return each term's IDF-weighted embedding, its contribution to a passage vector."""
        columns, signs = _term_projection()
        # Whiten by the singular values so language and stop words do not dominate cosine similarity.
        # The floor avoids amplifying null directions when the corpus has few distinct passages.
        floor = max(
            np.median(self.singular_values), self.singular_values[0] / 100, 1e-9
        )
        whitened = (
            self.directions / np.maximum(self.singular_values / floor, 1)
        ).astype(np.float32)
        vectors = np.zeros((NUM_TERMS + 1, whitened.shape[1]), np.float32)
        weights = signs * self.idf[:, None]
        for start in range(0, len(vectors), _DENSE_ROWS):
            block = slice(start, start + _DENSE_ROWS)
            vectors[block] = np.einsum(
                "tc,tcr->tr", weights[block], whitened[columns[block]]
            )
        return vectors


def fit_latent_space(
    docs: DataFrame, rank: int = 384, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit a latent space on all passages, in two passes plus one per power iteration."""
    if not 1 <= rank <= SKETCH_COLUMNS - _OVERSAMPLING:
        raise ValueError(
            f"the rank must lie between 1 and {SKETCH_COLUMNS - _OVERSAMPLING}"
        )
    texts = docs.select("text")
    passage_freqs = sum_over_texts(texts, _passage_frequencies, (NUM_TERMS + 1,))
    idf = np.log((passage_freqs[PAD_TERM] + 1) / (passage_freqs + 0.5)).astype(
        np.float32
    )
    idf[PAD_TERM] = 0
    columns, signs = _term_projection()
    projection_bc = docs.sparkSession.sparkContext.broadcast(
        (columns, signs * idf[:, None])
    )

    def gram_matmul(basis: np.ndarray) -> np.ndarray:
        basis_f32 = basis.astype(np.float32)
        return sum_over_texts(
            texts,
            lambda batch: _sketch_gram_product(batch, *projection_bc.value, basis_f32),
            basis.shape,
        )

    space = LatentSpace(
        idf, *randomised_svd(gram_matmul, SKETCH_COLUMNS, rank, power_iterations, seed)
    )
    projection_bc.unpersist()
    return space


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    rank: int,
    power_iterations: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right vectors of ``A``, given ``X -> A.T @ A @ X``."""
    sketch = np.random.default_rng(seed).standard_normal(
        (num_columns, rank + _OVERSAMPLING)
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = gram_matmul(basis)
    # A small shift keeps the core positive definite, even if the matrix is rank-deficient.
    shift = 1e-5 * np.linalg.norm(sketch, 2) + 1e-12
    sketch = sketch + shift * basis
    core = basis.T @ sketch
    factor = np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), sketch.T).T
    singular_vectors, shifted_values, _ = np.linalg.svd(factor, full_matrices=False)
    return (
        np.sqrt(np.maximum(shifted_values[:rank] ** 2 - shift, 0)),
        singular_vectors[:, :rank],
    )


def tokenize_passages(column: pa.Array) -> Words:
    """Tokenize texts into lowercase words without punctuation.

    In scripts written without spaces, each ideograph or kana is one token. Unspaced alphabetic
    scripts are split into character trigrams, because single letters would match by chance.
    """
    texts = lower_case(column)
    # These scripts use three or four UTF-8 bytes per character. 0xE2 starts only marks and symbols.
    lead_byte_offsets = np.flatnonzero((texts.data >= 0xE0) & (texts.data != 0xE2))
    if len(lead_byte_offsets):
        values = texts.to_arrow().to_pylist()
        for row in np.unique(
            np.searchsorted(texts.bounds, lead_byte_offsets, "right") - 1
        ):
            values[row] = _segment_unspaced_text(values[row].decode()).encode()
        texts = Texts.of(pa.array(values, pa.binary()))
    return tokenize_alphanumeric(texts)


def padded_terms(
    words: Words, multiple: int, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return term ids and offsets, padding each non-empty text to a ``multiple`` plus ``gap``."""
    counts = np.diff(words.bounds)
    offsets = lengths_to_offsets(-(-counts // multiple) * multiple + gap * (counts > 0))
    terms = np.full(offsets[-1], PAD_TERM)
    terms[concat_ranges(offsets[:-1], counts)] = hash_to_bucket(words.hashes, NUM_TERMS)
    return terms, offsets


def _segment_unspaced_text(text: str) -> str:
    def to_trigrams(match: re.Match) -> str:
        return " ".join(
            ["", *(match[0][i : i + 3] for i in range(len(match[0]) - 2)), ""]
        )

    return _UNSPACED_RUN_PATTERN.sub(
        to_trigrams,
        " ".join(_CJK_CHAR_PATTERN.split(_PUNCTUATION_PATTERN.sub(" ", text))),
    )


def _term_projection() -> tuple[np.ndarray, np.ndarray]:
    samples = np.random.RandomState(0).randint(
        2 * SKETCH_COLUMNS, size=(NUM_TERMS + 1, _COLUMNS_PER_TERM)
    )
    return (samples // 2).astype(np.int16), (samples % 2 * 2 - 1).astype(np.float32)


def _passages(batch: pa.RecordBatch) -> np.ndarray:
    """Return each passage's terms, deduplicated so that a repeated word cannot dominate."""
    terms, _ = padded_terms(tokenize_passages(batch["text"]), PASSAGE_WORDS)
    passages = np.sort(terms.reshape(-1, PASSAGE_WORDS).astype(np.int32), axis=1)
    passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = PAD_TERM
    return passages


def _passage_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    """Count the passages containing each term. Index ``PAD_TERM`` holds the total passage count."""
    passages = _passages(batch)
    passage_freqs = np.bincount(passages.ravel(), minlength=NUM_TERMS + 1)
    passage_freqs[PAD_TERM] = len(passages)
    return passage_freqs


def _sketch_gram_product(
    batch: pa.RecordBatch, columns: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    passages = _passages(batch)
    total = np.zeros(basis.shape)
    for start in range(0, len(passages), _DENSE_ROWS):
        terms = passages[start : start + _DENSE_ROWS]
        indices = columns.take(terms, axis=0).reshape(len(terms), -1)
        indices = indices + SKETCH_COLUMNS * np.arange(len(terms))[:, None]
        rows = np.bincount(
            indices.ravel(),
            weights.take(terms, axis=0).ravel(),
            len(terms) * SKETCH_COLUMNS,
        )
        rows = rows.astype(np.float32).reshape(-1, SKETCH_COLUMNS)
        total += rows.T @ (rows @ basis)
    return total
