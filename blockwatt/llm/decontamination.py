"""Find documents that contain benchmark items, word for word or paraphrased.

Overlapping passages of every document are compared by cosine with the items, in a latent space
fitted on the corpus (see ``latent``). A close passage is only a candidate. It leaks the item if the
longest common subsequence of their words covers most of the item, or if it covers a good part and
the item's answer stands nearby. A long item also leaks through any one of its overlapping pieces.
Case and punctuation are ignored throughout.

The corpus is scanned but never shuffled. The benchmark goes to the tasks in blocks of bounded size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from blockwatt.llm.arrays import hash_to_bucket
from blockwatt.llm.frames import pin, unpack_rows, pack_rows
from blockwatt.llm.latent import (
    NUM_TERMS,
    LatentSpace,
    fit_latent_space,
    padded_terms,
    tokenize_passages,
)
from blockwatt.llm.text import Words, iter_batch_slices
from blockwatt.operators.ordering import running_sum

# An item is compared with the passages whose width, in words, is nearest to its own length.
WINDOW_WIDTHS = (8, 16, 32, 64)

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, near_word long, cosine double, "
    "lcs_share double, has_answer boolean"
)
_STRIDE = WINDOW_WIDTHS[-1] // 2
_CHUNK_WORDS = 3 * _STRIDE
_STEP_WORDS = 1 << 10
# Rare words around or within a paraphrase lengthen its passage's vector and so lower the cosine.
# In the search, a passage's vector counts as at most this many times as long as the item's.
_MAX_DILUTION = 1.25


@dataclass(frozen=True)
class LeakRule:
    """When a passage counts as a leak.

    Candidates reach ``min_cosine``. The common subsequence must cover ``verbatim_share`` of the
    item's words, or ``paraphrase_share`` if the answer is there too. The words found must also
    carry ``paraphrase_share`` of the item's IDF weight, so that stop words prove nothing. Items of
    fewer than ``min_words`` words occur by chance, and match nothing. An item of more than 96 words
    is cut into pieces of 48 to 96 that overlap by half; one piece that meets the rule is enough.

    ``min_cosine`` has to lie well below ``paraphrase_share``: a loose paraphrase shares its passage
    with other words, and may reach beyond it.
    """

    min_cosine: float = 0.2
    verbatim_share: float = 0.7
    paraphrase_share: float = 0.45
    min_words: int = 6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    space: LatentSpace | None = None,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; without one, an item's last
    three words count as its answer. Returns ``doc_id``, ``text_hash``, ``item_id`` and, for the
    best passage, ``near_word``, ``cosine``, ``lcs_share`` and ``has_answer``. The share is that
    of the whole item, even if only a piece leaks, and the first passage wins a tie. ``space`` is
    fitted on all of ``docs`` unless given. The corpus is scanned once for every ``block_bytes`` of
    benchmark text.

    Null and empty texts match nothing, and long ones on either side are processed whole. Null ids
    are reported as they are. Repeated documents are each reported, and repeated items once. Other
    columns are ignored, and an empty table on either side gives no rows.
    """
    space = space or fit_latent_space(docs)
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )

    def scan(block: list[tuple]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = None
            for batch in batches:
                finder = finder or _LeakFinder(block, space, rule)
                for rows in iter_batch_slices(batch["text"]):
                    yield from finder.leaks(batch[rows])

        return pin(texts.mapInArrow(search, _LEAKS_SCHEMA))

    return reduce(
        lambda a, b: a.union(b),
        map(scan, _iter_benchmark_blocks(benchmark, block_bytes)),
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated`` and the sorted ids of the ``leaked_items`` to every document."""
    key = struct(col("doc_id").cast("long").alias("doc_id"), "text_hash").alias("key")
    leaks = find_leaks(docs, benchmark, rule).groupBy(key)
    items = pin(leaks.agg(sort_array(collect_set("item_id")).alias("items")))
    rows = pack_rows(docs, "doc_id", xxhash64("text").alias("text_hash")).withColumn(
        "key", key
    )
    flags = {
        "contaminated": col("items").isNotNull(),
        "leaked_items": coalesce("items", array().cast("array<long>")),
    }
    return unpack_rows(rows.join(items, "key", "left").withColumns(flags), *flags)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """The documents that leak no item, with just the columns they came with."""
    rows = docs.select(struct("*").alias("document"), "doc_id", "text")
    return (
        flag_leaks(rows, benchmark, rule)
        .filter(~col("contaminated"))
        .select("document.*")
    )


class Item:
    """The words of a benchmark item and of its answer, as hashes."""

    def __init__(
        self, item_id: int | None, words: list[int], answer: list[int], idf: list[float]
    ):
        self.item_id = item_id
        self.words = words
        self.answer = answer or words[-3:]
        self._weights = dict(zip(words, idf))
        self._total_weight = sum(self._weights.values())
        self._places = defaultdict(int)
        for place, word in enumerate(words):
            self._places[word] |= 1 << place

    def region(self, text: np.ndarray, start: int, width: int) -> list[int]:
        """The words of a text around the place where a passage of ``width`` puts the item."""
        margin = max(width, len(self.words) // 2)
        end = start + len(self.words) + len(self.answer) + margin
        return text[max(start - margin, 0) : end].tolist()

    def evidence(self, region: list[int]) -> tuple[float, bool]:
        """The share of the item's words that the region has in order, and if it has the answer."""
        return self.common_subsequence(region) / len(self.words), self.is_answered(
            region
        )

    def weight_share(self, region: list[int]) -> float:
        """The share of the item's IDF weight whose words occur in the region, in any order."""
        return (
            sum(map(self._weights.get, self._weights.keys() & region))
            / self._total_weight
        )

    def common_subsequence(self, region: list[int]) -> int:
        """The length of the longest common subsequence, by the bit-parallel recurrence."""
        unmatched = every = (1 << len(self.words)) - 1
        for places in filter(None, map(self._places.get, region)):
            matched = unmatched & places
            unmatched = ((unmatched + matched) | (unmatched - matched)) & every
        return len(self.words) - unmatched.bit_count()

    def is_answered(self, region: list[int]) -> bool:
        """Whether the region has the answer, word for word."""
        starts = (at for at, word in enumerate(region) if word == self.answer[0])
        return any(region[at : at + len(self.answer)] == self.answer for at in starts)


class _LeakFinder:
    """Searches documents for one block of items, inside a task."""

    def __init__(self, block: list[tuple], space: LatentSpace, rule: LeakRule):
        self.rule = rule
        self.vectors = space.term_vectors()
        self.items = []
        self.pieces = []
        texts, answers = (
            _word_hashes_per_text([row[column] for row in block]) for column in (1, 2)
        )
        queries = defaultdict(list)
        for (item_id, *_), words, answer in zip(block, texts, answers):
            if len(words) < max(rule.min_words, 1):
                continue
            terms = hash_to_bucket(words, NUM_TERMS)
            idf = space.idf[terms].tolist()
            item = piece = Item(item_id, words.tolist(), answer.tolist(), idf)
            for start, end in _chunk_spans(len(words)):
                if end - start < len(words):
                    piece = Item(
                        item_id, item.words[start:end], item.answer, idf[start:end]
                    )
                width = min(
                    WINDOW_WIDTHS, key=lambda own: abs(np.log(own / (end - start)))
                )
                vector = self.vectors[np.unique(terms[start:end])].sum(axis=0)
                length = np.linalg.norm(vector)
                queries[width].append((len(self.pieces), length, vector / length))
                self.pieces.append((len(self.items), start, piece))
            self.items.append(item)
        self.queries = {
            width: [*map(np.array, zip(*own))] for width, own in queries.items()
        }

    def leaks(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, best = tokenize_passages(docs["text"]), {}
        for row, query, at, width, cosine in self._candidates(words):
            number, offset, piece = self.pieces[query]
            item = self.items[number]
            own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            start = at - offset
            region = item.region(own, start, width)
            verdict = self._verify(item, region)
            if not verdict and piece is not item:
                if self._verify(piece, piece.region(own, at, width)):
                    verdict = item.evidence(region)
            if verdict and (
                (row, number) not in best or verdict > best[row, number][-2:]
            ):
                best[row, number] = (item.item_id, max(start, 0), cosine, *verdict)
        if best:
            rows = docs.select(["doc_id", "text_hash"]).take([row for row, _ in best])
            item_ids, *evidence = zip(*best.values())
            columns = [
                *rows.columns,
                pa.array(item_ids, pa.int64()),
                *map(pa.array, evidence),
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _LEAKS_SCHEMA.split(",")]
            )

    def _verify(self, item: Item, region: list[int]) -> tuple[float, bool] | None:
        if item.weight_share(region) < self.rule.paraphrase_share:
            return None
        share, answered = item.evidence(region)
        needed = self.rule.paraphrase_share if answered else self.rule.verbatim_share
        return (share, answered) if share >= needed else None

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """A document, a piece, about where it would start, the passage width and the cosine."""
        terms, bounds = padded_terms(words, _STRIDE, gap=_STRIDE)
        for origin in range(0, len(terms) if self.queries else 0, _STEP_WORDS):
            for width, passages in self._passages(
                terms[origin : origin + _STEP_WORDS + _STRIDE]
            ):
                numbers, lengths, queries = self.queries[width]
                norms = np.sqrt(np.einsum("ij,ij->i", passages, passages)) + 1e-9
                products = passages @ queries.T
                is_close = products >= self.rule.min_cosine * norms[:, None]
                is_close |= products >= self.rule.min_cosine * _MAX_DILUTION * lengths
                passage, query = np.divmod(np.flatnonzero(is_close), len(queries))
                at = origin + passage * (width // 2)
                row = np.searchsorted(bounds, at, "right") - 1
                starts = at - bounds[row]
                cosines = products[passage, query] / norms[passage]
                found = (row, numbers[query], starts, np.full(len(at), width), cosines)
                yield from zip(*(column.tolist() for column in found))

    def _passages(self, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The vectors of the passages of each width that is asked for, overlapping by half.

        A term counts once in a passage, so the second half adds only what the first one lacks.
        """
        vectors = self.vectors.take(terms, axis=0)
        previous = _previous_occurrences(terms)
        for width in sorted(self.queries):
            half = width // 2
            starts = np.arange(0, len(terms), half)[:, None, None] - np.array(
                [[0], [half]]
            )
            is_new = (previous.reshape(-1, 1, half) < starts).astype(np.float32)
            # One row at a time: BLAS is several times slower on a matrix of just two rows.
            halves = (is_new[:, :, None] @ vectors.reshape(len(is_new), 1, half, -1))[
                :, :, 0
            ]
            yield width, (halves[:-1, 0] + halves[1:, 1])[: _STEP_WORDS // half]


def _chunk_spans(length: int) -> Iterator[tuple[int, int]]:
    """Equal pieces of at most ``_PIECE_WORDS``. They overlap, so no excerpt falls between two."""
    cuts = np.linspace(
        0, length, 2 * -(-length // _CHUNK_WORDS) + 1, dtype=int
    ).tolist()
    return zip(cuts, cuts[2:])


def _previous_occurrences(terms: np.ndarray) -> np.ndarray:
    """Where each term last stood before, or -1."""
    ordered, places = np.divmod(
        np.sort(terms * len(terms) + np.arange(len(terms))), len(terms)
    )
    previous = np.full(len(terms), -1)
    previous[places[1:]] = np.where(ordered[1:] == ordered[:-1], places[:-1], -1)
    return previous


def _word_hashes_per_text(texts: list[str | None]) -> list[np.ndarray]:
    words = tokenize_passages(pa.array(texts, pa.string()))
    return [words.hashes[start:end] for start, end in pairwise(words.bounds)]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple]]:
    """The distinct items, fetched in blocks of at most ``block_bytes`` plus one item."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    columns = [
        col("item_id").cast("long"),
        "text",
        answer.cast("string").alias("answer"),
    ]
    size = octet_length(concat_ws(" ", "item_id", "text", "answer"))
    items = running_sum(
        benchmark.select(columns).distinct(), size, ["item_id", "text", "answer"]
    )
    items = pin(items.withColumn("block", floor(col("before") / block_bytes)))
    for block in sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]:
        own = items.filter(col("block") == block).select("item_id", "text", "answer")
        yield [tuple(row) for row in own.collect()]
