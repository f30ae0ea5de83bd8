"""Compressed document bundles and corpus-wide fingerprint counts.

The deduplication operators compute several fingerprints per word, so one row per fingerprint would
be many times the size of the corpus. Instead, a bundle sends all its fingerprints for a hash bucket
as a single row of packed arrays, a *message*, and receives the results in the same format.
Fingerprints are pre-aggregated within each bundle, which limits bucket skew from hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from blockwatt.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    run_offsets,
    hash_to_bucket,
)
from blockwatt.llm.frames import pin
from blockwatt.llm.text import Texts
from blockwatt.sources.storage import ScratchFolder, create_scratch_folder

BUNDLE_BYTES = 4 << 20
# Counts saturate at this value, since they only need to distinguish rare keys from common ones.
MAX_COUNT = np.iinfo(np.uint16).max
NULL_ID_RANK = np.iinfo(np.int64).max

_ROW_BYTES = 32
_KEY_COUNTS_SCHEMA = "address long, sender long, keys binary, counts binary"


class Bundle:
    """A batch of whole documents decompressed in a task. ``ranks`` are the ids; nulls rank last."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["bundle"][0].as_py()
        self.ids = row["ids"][0].values
        self.ranks = self.ids.fill_null(NULL_ID_RANK).to_numpy()
        data = np.frombuffer(zstandard.decompress(row["data"][0].as_buffer()), np.uint8)
        self.texts = Texts(
            data, lengths_to_offsets(row["lengths"][0].values.to_numpy())
        )


class RepeatedKeyCounts:
    """Corpus-wide counts of a bundle's repeated keys, built from ``Corpus.repeats`` messages."""

    def __init__(self, messages: pa.Table, num_buckets: int, kinds: int = 1):
        keys, bucket_ids = unpack_field_with_senders(messages, "keys", np.uint32)
        counts = unpack_field(messages, "counts", np.uint16).reshape(-1, kinds)
        self._buckets = num_buckets
        self._codes = bucket_ids << 32 | keys
        self._counts = np.concatenate([counts, np.zeros((1, kinds), np.int32)])

    def counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of counts per kind, with zeros for fingerprints that occur only once."""
        return self._counts.take(
            lookup_indices(_codes(fingerprints, self._buckets), self._codes), axis=0
        ).T


@dataclass(frozen=True)
class Corpus:
    """Bundled documents in a scratch table, with about one hash bucket per full bundle of text."""

    folder: ScratchFolder
    table: DataFrame
    text_bytes: int
    buckets: int

    @classmethod
    def pack(cls, docs_df: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> "Corpus":
        """Bundle documents within each partition, without a shuffle. Null text becomes empty."""
        bundles_df = docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _bundle_batches(batches, bundle_bytes),
            "ids array<long>, lengths array<long>, size long, data binary",
        )
        folder = create_scratch_folder(docs_df.sparkSession, "bundles")
        corpus_df = pin(
            bundles_df.withColumn("bundle", monotonically_increasing_id()), folder
        )
        text_bytes = corpus_df.agg(F.sum("size")).first()[0] or 0
        return cls(folder, corpus_df, text_bytes, text_bytes // bundle_bytes + 1)

    def each_bundle(
        self,
        func: Callable[[Bundle, pa.Table | None], pa.Table],
        schema: str,
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each bundle and any rows of ``messages_df`` addressed to it."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from func(Bundle(batch.slice(index, 1)), None).to_batches()

        def process_cogroup(bundle: pa.Table, messages: pa.Table) -> pa.Table:
            return func(Bundle(bundle), messages)

        if messages_df is None:
            return self.table.mapInArrow(process_batches, schema)
        cogrouped = self.table.groupBy("bundle").cogroup(messages_df.groupBy("address"))
        return cogrouped.applyInArrow(process_cogroup, schema)

    def repeats(
        self,
        fingerprint_func: Callable[[Bundle, pa.Table | None], Sequence[np.ndarray]],
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Count fingerprints across all bundles and return messages for ``RepeatedKeyCounts``.

        ``fingerprint_func`` returns one array per fingerprint kind, and each kind is counted
        separately. Only 32 bits are compared within a bucket, so hash collisions inflate about one
        count in ten thousand. They never cause an undercount.
        """
        num_buckets = self.buckets

        def count_bundle_keys(bundle: Bundle, messages: pa.Table | None) -> pa.Table:
            return _count_local_keys(
                bundle.number, fingerprint_func(bundle, messages), num_buckets
            )

        partial_counts_df = self.each_bundle(
            count_bundle_keys, _KEY_COUNTS_SCHEMA, messages_df
        )
        return partial_counts_df.groupBy("address").applyInArrow(
            _count_repeated_keys, _KEY_COUNTS_SCHEMA
        )


def pack_messages(addresses: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Build one row per destination address, packing each field's values into a binary column."""
    order = np.argsort(addresses, kind="stable")
    offsets = run_offsets(addresses[order])
    columns = {
        "address": addresses[order[offsets[:-1]]],
        "sender": np.full(len(offsets) - 1, sender),
    }
    for name, values in fields.items():
        packed = values.take(order, axis=0).ravel().view(np.uint8)
        columns[name] = Texts(packed, offsets * values[:1].nbytes).to_arrow()
    return pa.table(columns)


def unpack_field(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack a field from all messages into one flat array."""
    return np.frombuffer(Texts.of(messages[field]).data, dtype)


def unpack_field_with_senders(
    messages: pa.Table, field: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a field from all messages, returning the values and the sender of each."""
    packed = Texts.of(messages[field])
    values = np.frombuffer(packed.data, dtype)
    return values, np.repeat(
        messages["sender"].to_numpy(), np.diff(packed.bounds) // values.itemsize
    )


def _bundle_batches(
    batches: Iterator[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_bytes = [], bundle_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            np.diff(Texts.of(batch["text"]).bounds) + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch[start:end])
            start, remaining_bytes = end, remaining_bytes - (
                offsets[end] - offsets[start]
            )
            if remaining_bytes <= 0:
                yield _build_bundle_row(buffer)
                buffer, remaining_bytes = [], bundle_bytes
    if buffer:
        yield _build_bundle_row(buffer)


def _build_bundle_row(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    docs = pa.concat_batches(batches)
    texts = Texts.of(docs["text"])
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": pa.ListArray.from_arrays([0, len(docs)], np.diff(texts.bounds)),
            "size": [len(texts.data)],
            "data": [zstandard.compress(texts.data, 1)],
        }
    )


def _codes(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    return hash_to_bucket(fingerprints, num_buckets) << 32 | fingerprints.astype(
        np.uint32
    )


def _count_local_keys(
    bundle_id: int, kinds: Sequence[np.ndarray], num_buckets: int
) -> pa.Table:
    value_counts = [
        np.unique(_codes(fingerprints, num_buckets), return_counts=True)
        for fingerprints in kinds
    ]
    codes = np.concatenate([values for values, _ in value_counts])
    offsets = lengths_to_offsets([len(values) for values, _ in value_counts])
    counts = np.zeros((len(codes), len(kinds)), np.uint16)
    for kind, (_, kind_counts) in enumerate(value_counts):
        counts[offsets[kind] : offsets[kind + 1], kind] = np.minimum(
            kind_counts, MAX_COUNT
        )
    return pack_messages(
        codes >> 32, bundle_id, keys=codes.astype(np.uint32), counts=counts
    )


def _count_repeated_keys(messages: pa.Table) -> pa.Table:
    keys, senders = unpack_field_with_senders(messages, "keys", np.uint32)
    counts = unpack_field(messages, "counts", np.uint16).reshape(len(keys), -1)
    first_indices = lookup_indices(keys, keys)
    totals = np.array(
        [np.bincount(first_indices, kind_counts) for kind_counts in counts.T]
    )
    repeated_indices = np.flatnonzero((totals.sum(axis=0) > 1).take(first_indices))
    capped_counts = (
        np.minimum(totals.take(first_indices[repeated_indices], axis=1), MAX_COUNT)
        .astype(np.uint16)
        .T
    )
    bucket_id = messages["address"][0].as_py()
    return pack_messages(
        senders[repeated_indices],
        bucket_id,
        keys=keys[repeated_indices],
        counts=capped_counts,
    )
