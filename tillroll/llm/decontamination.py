"""Benchmark decontamination: find benchmark items in documents using SimHash over item-sized sliding windows.

Text is lowercased, stripped of punctuation and split into five-word shingles. Shingles are weighted by word length,
so runs of short common words contribute little. A document window matches an item with the same shingle count if
their fingerprints are within a Hamming radius and their exact weighted Jaccard similarity meets the threshold. At
exactly 75% similarity, the default radius has a false negative rate of about 1 in 250.

A window can only match if the threshold fraction of its weight comes from shingles in the benchmark. All other
windows, nearly all in a clean corpus, are pruned with no loss of recall. Executors write the index to the shared
folder in size-bounded parts, which workers memory-map. The corpus is scanned once, with no shuffle or broadcast.

An item with fewer than five words is a single shingle and matches wherever its words appear consecutively: documents
are also shingled at every smaller width that occurs in the benchmark.
A document shorter than an item is a single window. Null, blank and wordless texts never match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tillroll.llm import array_files, simhash
from tillroll.llm.array_files import Arrays
from tillroll.llm.batches import Batches, filter_texts, map_batches, map_texts
from tillroll.llm.corpus import sanitized_text
from tillroll.llm.ragged import (
    Ragged,
    slices_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillroll.llm.words import normalized_words, hash_shingles, shingles

# Target bytes of benchmark text per index part.
PART_BYTES = 4 << 20

_MAX_WORD_WEIGHT = 12
_BATCH_BYTES = 4 << 20
_WINDOWS_PER_CHUNK = 1 << 14
_SHINGLES_PER_CHUNK = 1 << 19
_MATCHES_SCHEMA = (
    "matches array<struct<item_id:bigint,first_word:bigint,similarity:double>>"
)


@dataclass(frozen=True)
class Settings:
    """Similarity threshold in percent, words per shingle, and Hamming radius in bits out of 64."""

    percent: int = 75
    shingle_words: int = 5
    radius: int = 19


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class BenchmarkIndex:
    """The index parts as (shingle width, path) pairs, and the settings used to build them."""

    parts: tuple[tuple[int, str], ...]
    settings: Settings


def _weighted_shingles(texts: pa.Array, width: int) -> tuple[Ragged, np.ndarray]:
    hashes, weights = [], []
    for chunk in slices_by_size(Ragged.of_bytes(texts).lengths):
        words = normalized_words(texts[chunk])
        lengths = np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT).astype(
            np.int16
        )
        hashes.append(shingles(words, width))
        weights.append(hash_shingles(Ragged(lengths, words.offsets), width, 1).values)
    return Ragged.concatenate(hashes), np.concatenate(weights)


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & len(table) - 1


def _index_part(items: pa.RecordBatch, width: int, radius: int) -> Arrays:
    """Index items with at least one word, sorted by shingle count, with one SimHash multi-index per count."""
    hashes, weights = _weighted_shingles(items["text"], width)
    order = np.argsort(hashes.lengths, kind="stable")
    hashes, weights = (
        hashes.take(order),
        Ragged(weights, hashes.offsets).take(order).values,
    )
    present = np.zeros(1 << (16 * len(weights)).bit_length(), bool)
    present[_hash_slots(hashes.values, present)] = True
    fingerprints = np.zeros(len(order), np.uint64)
    for chunk in slices_by_size(hashes.lengths, _WINDOWS_PER_CHUNK):
        fingerprints[chunk] = _fingerprints(
            hashes.values, weights, hashes.starts[chunk], hashes.offsets[1:][chunk]
        )

    size_offsets = run_offsets(hashes.lengths)
    part = {
        "item_ids": items["item_id"].fill_null(0).to_numpy()[order],
        "item_id_is_null": items["item_id"]
        .is_null()
        .to_numpy(zero_copy_only=False)[order],
        "item_weights": Ragged(weights, hashes.offsets).sums(),
        "hashes": hashes.values,
        "offsets": hashes.offsets,
        "present": present,
        "prints": fingerprints,
        "size_offsets": size_offsets,
    }
    for item_start, group_fingerprints in zip(
        size_offsets, Ragged(fingerprints, size_offsets)
    ):
        index = simhash.build_index(group_fingerprints, radius)
        part |= {
            f"entries{item_start}": index.values,
            f"cells{item_start}": index.offsets,
        }
    return part


def _write_parts(
    folder: str, settings: Settings, batches: Batches
) -> Iterator[Sequence]:
    """Write one index part per shingle width for a partition. The width is capped at each item's word count."""
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    items = pa.concat_batches(non_empty_batches)
    widths = np.minimum(
        np.diff(normalized_words(items["text"]).offsets), settings.shingle_words
    )
    for width in np.unique(widths[widths > 0]).tolist():
        location = f"{folder}/items-{TaskContext.get().partitionId():05}-{width}.arrays"
        array_files.save(
            location, _index_part(items.filter(widths == width), width, settings.radius)
        )
        yield [width], [location]


def index_benchmark(
    benchmark: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    part_bytes: int = PART_BYTES,
) -> BenchmarkIndex:
    """Index the ``item_id`` and ``text`` of a benchmark in a new folder, by default in the scratch space."""
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    num_parts = (
        1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // part_bytes
    )
    write = partial(
        _write_parts,
        array_files.make_folder(benchmark.sparkSession, "benchmark", folder),
        settings,
    )
    manifest = map_batches(
        items.repartition(num_parts), write, "width int, location string"
    )
    return BenchmarkIndex(
        tuple(sorted((row.width, row.location) for row in manifest.collect())), settings
    )


def _fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute SimHash fingerprints for windows given in ascending order, reading only the shingles they cover."""
    disjoint_starts = np.maximum(starts, np.append(0, stops[:-1]))
    covered = concat_ranges(disjoint_starts, stops - disjoint_starts)
    ends = np.cumsum(stops - disjoint_starts)
    return simhash.compute_fingerprints(
        hashes[covered], weights[covered], ends - (stops - starts), ends
    )


class _BatchSearch:
    """Matches a batch of documents against one index part."""

    def __init__(
        self, hashes: Ragged, weights: np.ndarray, part: Arrays, settings: Settings
    ):
        self._hashes = hashes
        self._weights = weights
        self._part = part
        self._settings = settings
        self._weight_before = lengths_to_offsets(weights)
        self._known = np.flatnonzero(
            part["present"][_hash_slots(hashes.values, part["present"])]
        )
        self._known_weight_before = lengths_to_offsets(weights[self._known])
        rows = hashes.row_at(self._known)
        self._text_starts = hashes.offsets[rows]
        self._text_stops = hashes.offsets[rows + 1]

    def _known_weight(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        prefix_sums = self._known_weight_before
        return (
            prefix_sums[np.searchsorted(self._known, stops)]
            - prefix_sums[np.searchsorted(self._known, starts)]
        )

    def _windows(
        self, size: int, min_item_weight: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows with enough weight from indexed shingles, each anchored on its first such shingle."""
        known = self._known
        percent = self._settings.percent
        lookahead_weights = self._known_weight(
            known, np.minimum(known + size, self._text_stops)
        )
        anchors = np.flatnonzero(100 * lookahead_weights >= percent * min_item_weight)
        text_starts = self._text_starts[anchors]
        text_stops = self._text_stops[anchors]
        min_starts = np.maximum.reduce(
            [known[anchors] - size + 1, np.append(-1, known)[anchors] + 1, text_starts]
        )
        max_starts = np.minimum(
            known[anchors], np.maximum(text_stops - size, text_starts)
        )
        counts = np.maximum(max_starts - min_starts + 1, 0)
        starts = concat_ranges(min_starts, counts)
        stops = np.minimum(starts + size, np.repeat(text_stops, counts))
        weights = np.maximum(
            self._weight_before[stops] - self._weight_before[starts], min_item_weight
        )
        meets_threshold = 100 * self._known_weight(starts, stops) >= percent * weights
        return starts[meets_threshold], stops[meets_threshold]

    def _candidates(
        self, item_start: int, item_stop: int, size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, stops, items) for windows within the Hamming radius of an item in the given range."""
        part, radius = self._part, self._settings.radius
        starts, stops = self._windows(
            size, part["item_weights"][item_start:item_stop].min()
        )
        index = Ragged(part[f"entries{item_start}"], part[f"cells{item_start}"])
        for chunk in slices_by_size(
            np.minimum(np.diff(stops, prepend=0), size), _WINDOWS_PER_CHUNK
        ):
            queries = _fingerprints(
                self._hashes.values, self._weights, starts[chunk], stops[chunk]
            )
            for windows, items in simhash.find_within_radius(
                index, part["prints"][item_start:item_stop], queries, radius
            ):
                for pairs in slices_by_size(
                    np.full(len(items), size), _SHINGLES_PER_CHUNK
                ):
                    yield starts[chunk][windows[pairs]], stops[chunk][
                        windows[pairs]
                    ], items[pairs] + item_start

    def _shared_weight(
        self, starts: np.ndarray, stops: np.ndarray, items: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the weighted intersection of each window-item pair: the sum of shingle weight times minimum count."""
        positions = starts[:, None] + np.arange(size)
        item_hashes = self._part["hashes"][
            self._part["offsets"][items][:, None] + np.arange(size)
        ]
        hashes = np.hstack(
            [self._hashes.values.take(positions, mode="clip"), item_hashes]
        )
        window_weights = self._weights.take(positions, mode="clip") * (
            positions < stops[:, None]
        )
        weights = np.hstack([window_weights, np.zeros_like(positions)])
        order = np.argsort(hashes, axis=1)
        hashes, weights = (
            np.take_along_axis(values, order, axis=1).ravel()
            for values in (hashes, weights)
        )
        pair_ids = np.repeat(np.arange(len(items)), 2 * size)
        run_starts = run_offsets(hashes, pair_ids)[:-1]
        item_counts = np.add.reduceat(order.ravel() >= size, run_starts)
        overlap = np.minimum(
            np.add.reduceat(weights, run_starts),
            item_counts * np.maximum.reduceat(weights, run_starts),
        )
        return np.bincount(pair_ids[run_starts], overlap).astype(np.int64)

    def matches(self) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield (document index, item id, first word offset, similarity) for every matching window."""
        part = self._part
        for item_start, item_stop in zip(
            part["size_offsets"][:-1], part["size_offsets"][1:], strict=True
        ):
            size = int(part["offsets"][item_start + 1] - part["offsets"][item_start])
            for starts, stops, items in self._candidates(item_start, item_stop, size):
                overlap = self._shared_weight(starts, stops, items, size)
                union = (
                    self._weight_before[stops]
                    - self._weight_before[starts]
                    + part["item_weights"][items]
                    - overlap
                )
                rows = self._hashes.row_at(starts)
                for match in np.flatnonzero(
                    100 * overlap >= self._settings.percent * union
                ).tolist():
                    row, item = rows[match], items[match]
                    item_id = (
                        None
                        if part["item_id_is_null"][item]
                        else int(part["item_ids"][item])
                    )
                    yield row, item_id, starts[match] - self._hashes.offsets[
                        row
                    ], overlap[match] / union[match]


def best_matches(index: BenchmarkIndex, texts: pa.Array) -> list[list[tuple]]:
    """Return each text's best window per matched item, most similar first. Ties go to the earliest window."""
    best: list[dict] = [{} for _ in range(len(texts))]
    for width, parts in groupby(index.parts, key=lambda part: part[0]):
        hashes, weights = _weighted_shingles(texts, width)
        for _, location in parts:
            search = _BatchSearch(
                hashes, weights, array_files.mapped(location), index.settings
            )
            for row, item_id, first_word, similarity in search.matches():
                sort_key = (-similarity, first_word, item_id is None, item_id)
                best[row][item_id] = min(sort_key, best[row].get(item_id, sort_key))
    return [
        [
            (item, offset, -neg_sim)
            for neg_sim, offset, _, item in sorted(matches.values())
        ]
        for matches in best
    ]


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each input row.

    Each match has an ``item_id``, the window's zero-based ``first_word`` and its ``similarity``. Texts are never
    truncated. Duplicate rows and null ids are preserved, and duplicate benchmark items count once. Other columns
    are ignored. Empty input returns an empty result, and an empty benchmark flags nothing.
    """
    results = map_texts(
        docs,
        lambda texts: [best_matches(index, texts)],
        _MATCHES_SCHEMA,
        batch_bytes=_BATCH_BYTES,
    )
    return results.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop rows that match any benchmark item, leaving the rest unchanged."""
    return filter_texts(
        docs,
        lambda texts: np.array([not hits for hits in best_matches(index, texts)]),
        _BATCH_BYTES,
    )
