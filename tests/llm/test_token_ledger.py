"""Tests for incrementally maintained token totals against a full recount of the live documents."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, length

from blockwatt.llm.token_counts import WORD_TOKENIZER, Tokenizer, load_tokenizer
from blockwatt.llm.token_ledger import TokenLedger
from blockwatt.sources.storage import SharedPath
from tests.llm import brute_force
from tests.llm.support import (
    as_multiset,
    documents,
    table,
    text,
    with_colliding_columns,
)
from tests.support import rows

CHANGES_SCHEMA = "doc_id long, text string, source string, lang string, deleted boolean"
TEXTS = [
    None,
    "",
    "It's  <|endoftext|>\n\n  日本語 😀 ",
    text(1, 12_000).replace("ba ", "ba \n "),
]


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(SharedPath(spark, tmp_path), [WORD_TOKENIZER])


def create_changes_df(spark, *records):
    return with_colliding_columns(table(spark, CHANGES_SCHEMA, records))


def test_totals_match_full_recount_after_every_batch(spark, ledger):
    rng, latest_records = random.Random(3), {}
    for batch_id in range(3):
        batch = []
        for doc_id in rng.sample(range(30), 20):
            content = rng.choice([None, "", text(rng.random(), doc_id)])
            group = (rng.choice(["a", "b", None]), rng.choice(["en", None]))
            batch.append((doc_id, content, *group, rng.choice([True, False, None])))
            latest_records[doc_id] = batch[-1]
        assert ledger.commit(create_changes_df(spark, *batch), batch_id)
        doc_counts, token_counts = Counter(), Counter()
        for _, content, source, lang, deleted in latest_records.values():
            doc_counts[source, lang] += not deleted
            token_counts[source, lang] += (
                0 if deleted else len(brute_force.words(content))
            )
        expected = [
            (*group, WORD_TOKENIZER.version, doc_counts[group], token_counts[group])
            for group in +doc_counts
        ]
        assert as_multiset(rows(ledger.totals())) == as_multiset(expected)


def test_batch_commits_exactly_once_despite_failure_and_redelivery(
    spark, ledger, monkeypatch
):
    batch = create_changes_df(spark, (1, "a b c", "s", "en", False))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "rename", lambda *_: 1 / 0)
        ledger.commit(batch, 5)
    assert ledger.batches() == rows(ledger.totals()) == []
    assert ledger.commit(batch, 5)
    assert ledger.commit(create_changes_df(spark, (1, "a", "s", "en", False)), 6)
    assert not ledger.commit(batch, 5)
    assert rows(ledger.totals(), "n_docs", "n_tokens") == [(1, 1)]
    with pytest.raises(ValueError, match="older"):
        ledger.commit(batch, 4)


def test_handles_conflicting_changes_null_ids_and_new_tokenizer_version(spark, ledger):
    ledger.commit(create_changes_df(spark), 0)
    conflicts = [
        (1, "a b", False),
        (1, "a b", False),
        (1, "a", False),
        (2, "a", False),
        (2, "", True),
    ]
    other_changes = [(None, "a", False), (3, "a b c", False)]
    ledger.commit(
        create_changes_df(
            spark,
            *(
                (doc_id, content, "s", "en", deleted)
                for doc_id, content, deleted in conflicts + other_changes
            ),
        ),
        1,
    )
    assert rows(ledger.totals(), "n_docs", "n_tokens") == [(2, 5)]

    char_tokenizer = Tokenizer("letters@1", lambda column: length(column).cast("long"))
    update = create_changes_df(spark, (3, "a b c", "s", "en", None)).drop("deleted")
    TokenLedger(ledger.folder, [char_tokenizer]).commit(update, 2)
    assert [row[2:] for row in rows(ledger.totals())] == [
        ("letters@1", 1, 5),
        ("words@1", 1, 2),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_encoding_full_text_in_one_call(spark, name):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_dir / name)
        ).encode
    else:
        reference_tokenizer = tokenizers.Tokenizer.from_file(
            str(tokenizer_dir / "byte_bpe_50k.json")
        )
        reference_tokenizer.encode_special_tokens = True
        encode = reference_tokenizer.encode
    token_count = load_tokenizer(spark, tokenizer_dir / name).count(col("text"))
    expected = [
        (doc_id, len(encode(content or ""))) for doc_id, content in enumerate(TEXTS)
    ]
    assert rows(documents(spark, enumerate(TEXTS)), "doc_id", token_count) == expected
