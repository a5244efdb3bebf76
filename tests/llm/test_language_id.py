"""Tests for error-correcting output codes and language identification accuracy on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    random_text,
)
from tests.rows import collect_sorted
from tillroll.llm import language_id, reports
from tillroll.llm.corpus import read_documents

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"el": "αβγδεζηθικ", "la": "abcdefghij", "ru": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, random_text((lang, doc_id), 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(30)
    ]
    return language_id.train(
        documents(
            spark,
            [*rows, rows[0], (None, None, "la"), (1, "unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = language_id.make_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_weights_bits_by_accuracy():
    codewords = language_id.make_codewords(4)
    classifier = language_id.Model(
        tuple("abcd"), "", codewords, np.ones(7), np.zeros(7), np.full((4, 7), 1 / 7)
    )
    assert (
        language_id.decode(classifier, 5.0 * codewords[2] * (1 - 2 * np.eye(7)))
        .argmax(axis=1)
        .tolist()
        == [2] * 7
    )

    ambiguous_scores = 5.0 * codewords[0]
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    ambiguous_scores[flipped_bits] *= -1
    assert np.ptp(
        language_id.decode(classifier, ambiguous_scores[None])[0, :2]
    ) == pytest.approx(0)
    classifier.decoding_weights[0] = np.where(
        np.isin(np.arange(7), flipped_bits), 0.05, 0.18
    )
    assert language_id.decode(classifier, ambiguous_scores[None])[0, 0] > 0.5


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 345 -- ²",
        "ΑΒΓΔ εζηθ",
        random_text(1, 30_000, ALPHABETS["ru"]),
        "abc def ghij",
    ]
    predictions = collect_sorted(
        language_id.identify_languages(documents(spark, list(enumerate(texts))), model)
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "el", "ru", "la"]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0] and all(
        0.5 < row[2] <= 1 for row in predictions[3:]
    )
    assert language_id.identify_languages(
        documents(spark, edge_case_rows()), model
    ).count() == len(edge_case_rows())


def test_only_balanced_language_mixtures_are_ambiguous(spark, model):
    greek, russian = ALPHABETS["el"], ALPHABETS["ru"]
    mixtures = [
        (
            greek_count,
            f"{random_text(1, greek_count, greek)} {random_text(2, 200 - greek_count, russian)}",
        )
        for greek_count in range(201)
    ]
    docs = documents(spark, [*mixtures, (None, None)])
    ambiguous_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            language_id.identify_languages(docs, model).filter("ambiguous"), "doc_id"
        )
    }
    assert ambiguous_ids and ambiguous_ids < set(range(70, 130))
    unambiguous_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in mixtures
        if row[0] not in ambiguous_ids
    ]
    assert (
        collect_sorted(language_id.filter_by_language(docs, model)) == unambiguous_rows
    )
    assert (
        min(
            collect_sorted(
                language_id.filter_by_language(docs, model, ["el"]), "doc_id"
            )
        )[0]
        == max(ambiguous_ids) + 1
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_training_with_zero_or_one_language(spark, label, expected):
    docs = documents(
        spark, [(1, "some words", label), (2, "42", label)], LABELLED_SCHEMA
    )
    model = language_id.train(docs)
    assert collect_sorted(
        language_id.identify_languages(docs, model), "lang_pred", "score"
    ) == [expected, ("und", 0.0)]
    assert collect_sorted(language_id.filter_by_language(docs, model), "doc_id") == [
        (1,)
    ]


def test_distinguishes_many_languages_in_one_script(spark):
    alphabets = {
        f"l{i}": "".join(random.Random(i).sample("abcdefghijklmnopqrst", 9))
        for i in range(20)
    }
    rows = [
        (doc_id, random_text((lang, doc_id), 60, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for doc_id in range(40)
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    model = language_id.train(docs.filter("doc_id < 30"), sample_per_language=20)
    predictions = collect_sorted(
        language_id.identify_languages(
            docs.filter("doc_id >= 30").withColumn("doc_id", col("lang")), model
        )
    )
    assert np.mean([row[0] == row[1] for row in predictions]) > 0.97


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    predictions_df = reports.document_languages(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    held_out = collect_sorted(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        len(held_out) > 300
        and np.mean([label == prediction for label, prediction in held_out]) > 0.97
    )
