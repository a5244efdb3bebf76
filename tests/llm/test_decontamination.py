"""Test the Hamming index and sliding-window search against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.rows import create_df, collect_sorted
from tillroll.llm import decontamination, reports, simhash
from tillroll.llm.corpus import BENCHMARK


def shingles(text: str | None, width: int = 5) -> list[tuple]:
    words = re.findall(r"\w+", (text or "").lower())
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def total_shingle_weight(shingle_counts: Counter) -> int:
    return sum(
        count * sum(min(len(word.encode()), 12) for word in shingle)
        for shingle, count in shingle_counts.items()
    )


def reference_matches(text: str, items: list[tuple]) -> list[tuple]:
    matches = []
    for item_id, item in items:
        doc_shingles = shingles(text, width=len(shingles(item)[0]))
        item_counts, size = Counter(shingles(item)), len(shingles(item))
        windows = [
            Counter(doc_shingles[start : start + size])
            for start in range(max(len(doc_shingles) - size, 0) + 1)
        ]
        similarities = [
            total_shingle_weight(window & item_counts)
            / total_shingle_weight(window | item_counts)
            for window in windows
        ]
        if max(similarities) >= 0.75:
            matches.append(
                (item_id, similarities.index(max(similarities)), max(similarities))
            )
    return sorted(matches, key=lambda match: (-match[2], match[1]))


@pytest.mark.parametrize("radius", [0, 3, 7, 8, 19, 24])
def test_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    spread_masks = [
        sum(1 << bit % 8 * 8 + bit // 8 for bit in range(start, start + radius))
        for start in range(8)
    ]
    flip_masks = spread_masks + [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(292)
    ]
    fingerprints, queries = np.array(fingerprints, np.uint64), np.array(
        [a ^ b for a, b in zip(fingerprints, flip_masks)], np.uint64
    )
    actual = simhash.find_within_radius(
        simhash.build_index(fingerprints, radius), fingerprints, queries, radius
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        np.hstack([np.stack(pairs) for pairs in actual]).tolist()
        == np.stack(expected).tolist()
    )


def test_fingerprint_bits_follow_weighted_majority():
    hashes = np.array([0b0011, 0b0110, 0b1100], np.uint64)
    weights = np.array([2, 3, 2])
    assert simhash.compute_fingerprints(
        hashes, weights, np.array([0, 0, 2]), np.array([2, 3, 3])
    ).tolist() == [6, 6, 12]


@pytest.mark.parametrize(("changed", "most_missed"), [(5, 0.008), (3, 0.0005), (1, 0)])
def test_false_negative_rate_is_low_for_similar_windows(changed, most_missed):
    """Changing 5, 3 or 1 of 35 shingles gives a similarity of about 75%, 84% or 94%, respectively."""
    rng = np.random.default_rng(changed)
    num_pairs = 10_000
    size = 35
    hashes = rng.integers(0, 1 << 64, num_pairs * (size + changed), np.uint64)
    weights = rng.integers(15, 45, len(hashes))
    starts = np.arange(num_pairs) * (size + changed)
    items, windows = (
        simhash.compute_fingerprints(hashes, weights, offsets, offsets + size)
        for offsets in (starts, starts + changed)
    )
    assert (
        np.mean(
            np.bitwise_count(items ^ windows) > decontamination.DEFAULT_SETTINGS.radius
        )
        <= most_missed
    )


def test_matches_agree_with_brute_force_window_search(spark):
    rng = random.Random(1)
    items = [
        (item_id, random_text(item_id, rng.randint(5, 70))) for item_id in range(12)
    ]
    items += [(12, "to and fro " * 9), (13, "so short")]
    texts = [
        f"{items[3][1]} {items[4][1]}",
        "to and fro " * 7,
        "to and fro " * 30,
        "So short!",
        "not so short",
    ]
    for i in range(150):
        words = rng.choice(items)[1].split()
        passage = replace_words(
            " ".join(words[rng.randrange(5) :]),
            *rng.sample(range(70), rng.randrange(3)),
        )
        texts.append(
            f"{random_text((i, 0), rng.choice([0, 20]))} {passage} {random_text((i, 1), rng.choice([0, 9]))}"
        )
    docs = documents(spark, list(enumerate(texts)))
    benchmark = create_df(spark, BENCHMARK, items)
    expected = [reference_matches(text, items) for text in texts]
    assert 50 < sum(map(bool, expected)) < 140

    exhaustive_index = decontamination.index_benchmark(
        benchmark, decontamination.Settings(radius=64), part_bytes=1000
    )
    actual = collect_sorted(decontamination.find_contamination(docs, exhaustive_index))
    assert (
        len(exhaustive_index.parts) > 1
        and [list(map(tuple, matches)) for *_, matches in actual] == expected
    )
    default_index = decontamination.index_benchmark(benchmark)
    flagged = [
        row[1]
        for row in collect_sorted(
            decontamination.find_contamination(docs, default_index)
        )
    ]
    assert flagged == list(map(bool, expected))


@pytest.mark.parametrize("part_bytes", [40, decontamination.PART_BYTES])
def test_items_shorter_than_a_shingle_are_found_inside_documents(spark, part_bytes):
    items = [
        (
            num_words,
            " ".join(f"item{num_words}word{position}" for position in range(num_words)),
        )
        for num_words in range(1, 7)
    ]
    index = decontamination.index_benchmark(
        create_df(spark, BENCHMARK, items), part_bytes=part_bytes
    )
    contaminated_rows = [
        (num_words, f"{random_text(1, 20)} {item.upper()}! {random_text(2, 9)}")
        for num_words, item in items
    ]
    contaminated_rows += [
        (7, f"{items[1][1]} {items[5][1]} {items[2][1]}"),
        (8, items[3][1]),
    ]
    clean_rows = [
        (20, "item2word1 item2word0"),
        (21, f"{random_text(3, 9)} {replace_words(items[3][1], 2)}"),
        (22, "item3word0"),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    contaminated_df = decontamination.find_contamination(docs, index).filter(
        "contaminated"
    )
    assert collect_sorted(
        contaminated_df,
        "doc_id",
        "matches.item_id",
        "matches.first_word",
        "matches.similarity",
    ) == [
        *((num_words, [num_words], [20], [1.0]) for num_words, _ in items),
        (7, [2, 6, 3], [0, 2, 8], [1.0] * 3),
        (8, [4], [0], [1.0]),
    ]
    assert (
        collect_sorted(decontamination.drop_contaminated(docs, index), "doc_id", "text")
        == clean_rows
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    item = random_text("item", 40)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, random_text("long item", 3000)),
    ]
    index = decontamination.index_benchmark(create_df(spark, BENCHMARK, items))
    reformatted_item = f"“{item.upper().replace(' ', '!! ')}”"
    contaminated_rows = [
        (90, reformatted_item),
        (None, f"{random_text(1, 20_000)} {item}"),
        (91, f"Q: {items[-1][1]}"),
    ]
    docs = documents(spark, edge_case_rows() + contaminated_rows)
    contaminated_df = decontamination.find_contamination(docs, index).filter(
        "contaminated"
    )
    assert collect_sorted(contaminated_df, "doc_id", "matches.item_id") == [
        (None, [1, None]),
        (90, [1, None]),
        (91, [5]),
    ]
    assert collect_sorted(decontamination.drop_contaminated(docs, index)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in sort_rows(edge_case_rows())
    ]


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_benchmark_without_words_flags_no_documents(spark, items):
    index = decontamination.index_benchmark(create_df(spark, BENCHMARK, items))
    assert decontamination.drop_contaminated(
        documents(spark, edge_case_rows()), index
    ).count() == len(edge_case_rows())


def test_report_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(text) for _, text in read_sample_rows(data_dir, "benchmark")
    ]
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in read_sample_rows(data_dir)
    ]
    assert collect_sorted(
        reports.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
    ) == sorted(expected)
