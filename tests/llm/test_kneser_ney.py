"""Test Kneser-Ney scoring against a direct implementation of the formulas, and test model storage."""

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import documents, sort_rows, edge_case_rows, read_sample_rows
from tests.rows import collect_sorted
from tillroll.llm import kneser_ney, packed_rows, reports
from tillroll.llm.hash_arrays import HashArrays

START, END = object(), object()
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: str | None) -> list:
    return [*re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER)), END]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [START] * (order - 1) + tokens(text)
    return list(zip(*(padded[shift:] for shift in range(order))))


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        self.size = self.words.total() + len(self.words) + 1
        self.discounted = {}
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = kneser_ney.estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += discounts[min(count, 3) - 1]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (
                self.discounted.get(ngram, 0)
                + self.set_aside[ngram[:-1]] * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def scores(self, text: str | None) -> tuple:
        token_counts = [self.words[token] for token in tokens(text)]
        unigram_log_prob = sum(
            math.log10((count + 1) / self.size) for count in token_counts
        )
        smoothed_log_prob = sum(
            math.log10(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_log_prob,
            smoothed_log_prob,
        )


def skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(600)]
    weights = [1 / (rank + 1) for rank in range(600)]
    return [
        (100 + i, " ".join(rng.choices(words, weights, k=rng.randrange(40))))
        for i in range(count)
    ]


def assert_scores(
    actual: list[tuple], rows: list[tuple], reference_model: ReferenceModel
) -> None:
    expected = sort_rows(
        (doc_id, *reference_model.scores(text)) for doc_id, text in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_sharded_model_scores_match_reference(spark, order):
    rows = edge_case_rows() + skewed_rows(300)
    model = kneser_ney.train(documents(spark, rows[:-50]), order, shard_tokens=12_000)
    actual = collect_sorted(
        kneser_ney.score(documents(spark, rows), model).drop("perplexity")
    )
    assert model.vocabulary.shards > 1
    assert_scores(actual, rows, ReferenceModel([text for _, text in rows[:-50]], order))


def test_model_too_large_for_one_worker_gives_same_scores(spark, cluster_like):
    rows = edge_case_rows() + skewed_rows(300)
    docs = documents(spark, rows)
    model = kneser_ney.train(documents(spark, rows[5:-50]), shard_tokens=12_000)
    assert collect_sorted(
        kneser_ney.score(docs, model, max_mapped_tokens=0)
    ) == collect_sorted(kneser_ney.score(docs, model))


@pytest.mark.parametrize(
    "context",
    [(START, START), (START, "w0"), ("w0", "w1"), ("new", "w2"), ("new", "new")],
)
def test_reference_probabilities_sum_to_one(context):
    reference_model = ReferenceModel([text for _, text in skewed_rows(300)], 3)
    assert sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.words, "new"]
    ) == pytest.approx(1)


def test_discounts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts([100, 0, 20, 10]) == kneser_ney.FALLBACK_DISCOUNTS
    )
    assert (
        kneser_ney.estimate_discounts([100, 1, 90, 10]) == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    model = kneser_ney.train(documents(spark, []))
    assert collect_sorted(
        kneser_ney.score(documents(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_report_excludes_held_out_documents_from_training(spark, data_dir):
    rows = read_sample_rows(data_dir)
    held_out = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out], 3
    )
    actual = collect_sorted(reports.language_model_scores(spark, data_dir))
    assert {row[0] for row in actual if row[1]} == held_out and {
        row[4] for row in actual
    } == {reference_model.words.total()}
    assert_scores(
        [(row[0], *row[2:4], *row[5:7]) for row in actual], rows, reference_model
    )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


@pytest.mark.parametrize(("shards", "count"), [(1, 0), (1, 5), (1, 5000), (7, 5000)])
def test_hash_arrays_return_stored_values_and_zero_for_missing_keys(
    tmp_path, shards, count
):
    random_hashes = np.random.default_rng(2).integers(
        0, 1 << 64, 2 * count + 1, np.uint64
    )
    hashes = np.unique(np.append(random_hashes, ~np.uint64(0)))
    table = HashArrays(str(tmp_path / "table"), shards, 2)
    stored_keys = hashes[::-2][:count][::-1]
    values = np.stack([stored_keys % 7 + 1, stored_keys % 70_000]).astype(np.int64)
    for shard in range(shards):
        table.write_shard(
            shard,
            stored_keys[table.shard_of(stored_keys) == shard],
            values[:, table.shard_of(stored_keys) == shard],
        )
    actual, indices = table.look_up(hashes[::-1])
    expected = np.stack([hashes % 7 + 1, hashes % 70_000]) * np.isin(
        hashes, stored_keys
    )
    assert actual[:, indices[::-1]].tolist() == expected.tolist()


def test_packed_rows_round_trip():
    first = np.array([[2**63 - 1, 0, 0], [127, 128, 2**63 - 1]])
    second = np.array([[70_000], [0]])
    blocks = [packed_rows.pack(first), packed_rows.pack(second)]
    assert packed_rows.unpack(blocks, 2).tolist() == np.hstack([first, second]).tolist()
