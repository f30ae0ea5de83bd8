"""Tests for toxicity features and held-out accuracy. All insults are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from blockwatt.llm.toxicity import _learn_lexicon, fit_toxicity
from blockwatt.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_features,
    hash_word_list,
)
from tests.llm.support import (
    colliding_columns_preserved,
    documents,
    edge_case_documents,
    generate_words,
    table,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"


def is_toxic(doc_id: int) -> bool:
    return doc_id % 5 == 0


def make_post(doc_id: int) -> str:
    """Generate a post. Toxic posts contain variants of an invented slur that is in no word list."""
    rng = random.Random(doc_id)
    words = generate_words(doc_id, 30 + doc_id % 90)
    for _ in range(is_toxic(doc_id) * rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), f"grobnik{rng.choice(words)}")
    return " ".join(words)


def extract_feature_dicts(*texts) -> list[dict]:
    lexicon = Lexicon(hash_word_list("idiot moron"), np.ones((2, 1)))
    matrix = extract_features(
        pa.array(texts, pa.string()), lexicon, np.zeros(len(texts), int)
    )
    return [dict(zip(FEATURE_NAMES, row)) for row in matrix]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(doc_id, make_post(doc_id)) for doc_id in range(400)] + edge_case_documents(),
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (-5, 0),
        (900, 0),
        (123_456, 1),
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(is_toxic(n))) for n in range(400)] + edge_case_labels,
    )
    return fit_toxicity(docs, labels, max_training_rows=350, rounds=4)


def test_features_detect_obfuscation_and_second_person_address():
    [features] = extract_feature_dicts("YOU are an 1d10t, idiot moron!! sooo")
    assert (features["seed_hits"], features["seed_variety"], features["seed_peak"]) == (
        3,
        2,
        3,
    )
    assert features["seed_density"] == features["obfuscation_rate"] == 3 / 7
    assert features["second_person_rate"] == features["elongation_rate"] == 1 / 7
    assert features["second_person_proximity"] == 1 / 3
    assert features["capital_rate"] == features["punctuation_rate"] == 3 / 36


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["moron you", "idiot aa", "a", "1", None, "", "moron " * 300]
    assert extract_feature_dicts(*texts) == [
        extract_feature_dicts(text)[0] for text in texts
    ]


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    scored = model.score(
        documents(spark, [(n, make_post(n)) for n in range(1000, 1200)])
    )
    doc_ids, scores = map(np.array, zip(*rows(scored, "doc_id", "score")))
    assert np.mean((scores >= 0.7) == is_toxic(doc_ids)) >= 0.98
    assert scores.mean() == pytest.approx(0.2, abs=0.03)


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_text(spark, model):
    toxic_suffix_doc = (
        7,
        " ".join(generate_words(1, 100) + ["grobnikba", "grobnikke", "grobnikli"]),
    )
    docs = documents(spark, [*edge_case_documents(), toxic_suffix_doc])
    scored = model.score(docs)
    scores = rows(scored, "doc_id", "score")
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-5] == dict(scores)[-4] < 0.7 <= dict(scores)[7]
    assert colliding_columns_preserved(scored)
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(1, "a b c"), (2, None)])
    fitted_model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert rows(fitted_model.score(docs), "score") == [(expected,)] * 2


def test_lexicon_learns_rare_toxic_term_among_more_frequent_neutral_terms(spark):
    neutral_text = " ".join(map("".join, product("abcdefghijklmnopqr", repeat=4)))
    long_docs = [(n, neutral_text + " zuzz" * (n < 4)) for n in range(10)]
    training_rows = [(text, n % 8, int(n < 5)) for n, text in long_docs]
    training_rows += [("hello", n % 8, 0) for n in range(200)]
    fold_label_counts = np.zeros((8, 2))
    for _, fold, label in training_rows:
        fold_label_counts[fold, label] += 1
    lexicon = _learn_lexicon(
        table(spark, "text string, fold long, label int", training_rows),
        fold_label_counts,
    )
    [strengths] = lexicon.strengths[lexicon.terms == hash_word_list("zuzz")]
    lower_bound, base_rate = 4 / (4 + 2.5**2), 6 / 212
    assert strengths[-1] == pytest.approx((lower_bound - base_rate) / (1 - base_rate))
    assert strengths[:4].max() < strengths[4:].min()


def test_fits_with_only_two_labelled_rows(spark):
    docs = documents(spark, [(1, "you stupid idiot"), (2, "")])
    fitted_model = fit_toxicity(
        docs, table(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]), rounds=1
    )
    assert rows(fitted_model.score(docs), "doc_id", "score") == [(1, 1.0), (2, 0.0)]
