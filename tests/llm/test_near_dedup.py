"""Test SetSketch, and check near-duplicate groups against an all-pairs reference."""

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
)
from tests.rows import collect_sorted
from tillroll.llm import near_dedup, set_sketch
from tillroll.llm.ragged import Ragged


def reference_near_dedup(rows: list[tuple]) -> list[tuple]:
    distinct_rows = list(dict.fromkeys((doc_id, text or "") for doc_id, text in rows))
    shingle_sets = {}
    groups = {row: frozenset([row]) for row in distinct_rows}
    for row in distinct_rows:
        words = re.findall(rb"[^ \t-\r]+", row[1].encode().lower())
        shingle_sets[row] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    for a, b in combinations(distinct_rows, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    results = []
    for row in ((doc_id, text or "") for doc_id, text in rows):
        canonical_row = min(
            groups[row], key=lambda member: (member[0] is None, member[0])
        )
        results.append(
            (row[0], len(shingle_sets[row]), canonical_row[0], row == canonical_row)
        )
    return sort_rows(results)


def build_sketches(sets: list, registers: int = 128) -> np.ndarray:
    return set_sketch.sketch(Ragged.of_lists(sets, np.uint64), registers)


def random_hashes(*shape: int) -> np.ndarray:
    return np.random.default_rng(1).integers(0, 1 << 64, shape, np.uint64)


@pytest.mark.parametrize("size", [1, 30, 100_000])
def test_merged_sketches_equal_sketch_of_union(size):
    hashes = random_hashes(2 * size)
    left = build_sketches([hashes[:size]])[0]
    right = build_sketches([hashes[size // 2 :], [], hashes[:1]])[0]
    assert (
        set_sketch.merge(left, right).tolist()
        == build_sketches([hashes[::-1]])[0].tolist()
    )
    assert not build_sketches([[]]).any()


@pytest.mark.parametrize(
    ("size", "shift", "similarity"),
    [(70, 10, 0.75), (60, 20, 0.5), (50, 50, 0), (50, 0, 1)],
)
def test_mean_joint_estimate_approximates_jaccard_similarity(size, shift, similarity):
    hashes = random_hashes(300, size + shift)
    sizes = np.full(300, size)
    left = build_sketches(hashes[:, :size])
    right = build_sketches(hashes[:, shift:])
    estimates = set_sketch.JointLikelihood(left, right, sizes, sizes).estimate()
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.05
    )
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)


def test_groups_match_reference_near_threshold_and_on_edge_cases(spark):
    rng = random.Random(2)
    base_text = random_text("family", 150)
    passage = random_text("passage", 90)
    chain_text = random_text("chain", 400)
    texts = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(2, 5)), mark=f"e{i}x"
        )
        for i in range(150)
    ]
    texts += [f"{passage} {random_text(i, rng.randrange(8, 40))}" for i in range(150)]
    texts += [
        " ".join(chain_text.split()[start : start + 74])
        for start in (0, 10, 20, 30, 41, 51)
    ]
    texts += [
        "Few WORDS",
        "few\twords",
        "few words here",
        "É",
        "é",
        edge_case_rows()[-1][1] + " more",
    ]
    rows = edge_case_rows() + list(zip(rng.sample(range(100, 1000), len(texts)), texts))
    assert collect_sorted(
        near_dedup.find_near_duplicates(documents(spark, rows))
    ) == reference_near_dedup(rows)


def test_large_duplicate_group_needs_few_comparisons_per_document(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_confirmed", Mock(wraps=near_dedup._confirmed))
    base_text = random_text("family", 100)
    rows = [
        (doc_id, replace_words(base_text, doc_id % 100, mark=f"e{doc_id}x"))
        for doc_id in range(4000)
    ]
    rows += [(doc_id, base_text) for doc_id in range(4000, 8000)] + [
        rows[0],
        (9000, None),
        (9001, ""),
        (None, random_text(1, 50)),
    ]
    docs = documents(spark, rows)
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert (
        collect_sorted(deduplicated_df)
        == [(*row, *CONFLICTING_COLUMN_NAMES) for row in sort_rows(rows[-4:])]
        and deduplicated_df.columns == docs.columns
    )
    assert (
        sum(call.args[0].count() for call in near_dedup._confirmed.call_args_list)
        < 6 * 4000
    )
