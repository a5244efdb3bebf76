"""Test suffix arrays against naive sorting, and passage deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.rows import collect_sorted
from tillroll.llm import passage_dedup, reports
from tillroll.llm.suffix_array import permuted_lcp, suffix_array


def reference_passage_dedup(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + size])
        for text in texts
        for start in range(len(text) - size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if window_counts[hash(text[start : start + size])] > 1:
                removal_mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


def edge_case_strings() -> list[bytes]:
    rng, fibonacci = random.Random(1), [b"a", b"ab"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    random_strings = [
        bytes(rng.choices(b"\0a\xff"[: rng.randint(1, 3)], k=rng.randrange(40)))
        for _ in range(300)
    ]
    patterned_strings = [
        b"a" * 1500,
        b"ab" * 700,
        bytes(range(256)) * 4,
        bytes(range(255, -1, -1)),
        fibonacci[-1],
    ]
    repeated_text = random_text(1, 200).encode() * 3
    return [
        *random_strings,
        *patterned_strings,
        rng.randbytes(20_000),
        bytes(rng.choices(b"abc", k=20_000)),
        repeated_text,
    ]


def test_suffix_and_lcp_arrays_match_reference():
    for text in edge_case_strings():
        expected = sorted(
            range(len(text)), key=lambda start: text[start : start + 4000]
        )
        suffixes = suffix_array(np.frombuffer(text, np.uint8))
        assert suffixes.tolist() == expected
        adjacent_pairs = zip([len(text), *expected], expected)
        expected_lcp = [
            len(commonprefix([text[a : a + 4000], text[b : b + 4000]]))
            for a, b in adjacent_pairs
        ]
        assert (
            permuted_lcp(np.frombuffer(text, np.uint8), suffixes)[suffixes].tolist()
            == expected_lcp
        )


def test_handles_minimum_length_passages_and_edge_case_rows(spark):
    at_minimum, too_short, split_passage = (
        random_text(seed, 99, "abcdefg")[:size]
        for seed, size in ((1, 400), (2, 399), (3, 400))
    )
    texts = [
        f"x{at_minimum}y{too_short}z",
        f"{at_minimum}!{too_short}",
        split_passage[:200],
        split_passage[200:],
        split_passage,
        "q" * 401,
        "r" * 400,
    ]
    texts += [
        f"é{random_text(4, 90)}é",
        f"©{random_text(4, 90)}è",
        random_text(5, 90) * 2,
        edge_case_rows()[-1][1][30_000:110_000],
    ]
    rows = edge_case_rows() + list(enumerate(texts, start=100))
    assert collect_sorted(
        passage_dedup.remove_duplicate_passages(documents(spark, rows))
    ) == reference_passage_dedup(rows, 400)


def test_repartitioning_hot_anchors_preserves_results(spark, cluster_like):
    rng = random.Random(2)
    line = random_text("line", 20, "abcdefg")[:47]
    texts = [
        f"{random_text(rng.random(), 6, 'ab')}{line}{random_text(rng.random(), 6, 'ab')}"
        for _ in range(400)
    ]
    texts += [random_text("copy", 30)] * 200 + [
        "ha" * rng.randrange(20, 900) + str(i) for i in range(30)
    ]
    rows = list(enumerate(texts))
    assert collect_sorted(
        passage_dedup.remove_duplicate_passages(
            documents(spark, rows), 48, shard_bytes=2000
        )
    ) == reference_passage_dedup(rows, 48)


def test_rejects_zero_passage_length(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        passage_dedup.remove_duplicate_passages(documents(spark, []), 0)


def test_report_matches_reference_on_sample_data(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_passage_dedup(
            read_sample_rows(data_dir), 400
        )
    ]
    assert collect_sorted(reports.repeated_passages(spark, data_dir)) == expected
