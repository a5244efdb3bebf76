"""Exact substring deduplication across a corpus, using suffix arrays over shards of bounded size.

A *window* is a substring of the minimum match length, 400 bytes by default. A byte is removed if any window covering
it also occurs at another position, in the same document or a different one. All occurrences are removed, windows
never cross document boundaries, and a duplicate row counts as a repeat of its entire text. Null, empty and short
texts have no windows. See Lee et al., "Deduplicating training data makes language models better", ACL 2022.

The suffix array of a large corpus does not fit on one machine, so windows are partitioned with identical ones in
the same shard. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, and consecutive
windows with the same anchor form a *segment*. An anchor that occurs only once cannot be in a repeated window. The
segments of every other anchor are routed by its first occurrence, which keeps a repeated passage contiguous. Each
shard then finds byte-exact matches using its suffix array and longest common prefix (LCP) array.

An anchor is *hot* if its text exceeds the shard size. Its identical segments are reduced to two copies, which are
repartitioned by longer anchors and finally by whole windows. This prevents task skew from duplicates and boilerplate.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    octet_length,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.batches import Batches, split_batches, column_ddl, map_batches
from tillroll.llm.corpus import document_key, checkpoint_to_storage, sanitized_text
from tillroll.llm.ragged import Ragged, concat_ranges, run_offsets
from tillroll.llm.suffix_array import permuted_lcp, suffix_array
from tillroll.llm.words import GOLDEN_GAMMA
from tillroll.operators.skew import (
    find_hot_key_hashes,
    lookup_join,
    get_shuffle_partitions,
)
from tillroll.sources.scratch import materialize

MIN_BYTES = 400
SHARD_BYTES = 1 << 20

# Windows per chunk when computing anchors, and the approximate maximum number of windows per extracted piece.
_CHUNK_WINDOWS = 1 << 15
_PIECE_WINDOWS = 1 << 16


@cache
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the rolling hash base and of its inverse modulo 2**64."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    )


def _anchor_changes(
    content: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, with each new anchor's position and hash."""
    powers, inverse_powers = _rolling_hash_powers(_CHUNK_WINDOWS + window)
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * powers[: len(content)], out=sums[1:])
    hashes = (
        (sums[anchor:] - sums[:-anchor])
        * inverse_powers[: len(sums) - anchor]
        * GOLDEN_GAMMA
    )
    position_bits = (_CHUNK_WINDOWS + window).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, window - anchor + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    run_starts = run_offsets(minimizers)[:-1]
    positions = minimizers[run_starts].view(np.int64) & (1 << position_bits) - 1
    return run_starts, positions, hashes[positions].view(np.int64)


def split_segments(texts: Ragged, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, first window offset, window count, anchor hash and anchor occurrence count."""
    changes = [(np.zeros(0, np.int64),) * 3]
    for start in range(0, len(texts.values) - window + 1, _CHUNK_WINDOWS):
        chunk = texts.values[start : start + _CHUNK_WINDOWS + window - 1]
        run_starts, positions, hashes = _anchor_changes(chunk, window, anchor)
        changes.append((run_starts + start, positions + start, hashes))
    run_starts, positions, hashes = map(np.concatenate, zip(*changes, strict=True))
    change_idx = run_offsets(positions)[:-1]
    run_starts = run_starts[change_idx]
    hashes = hashes[change_idx]

    starts = np.union1d(run_starts, texts.starts[texts.lengths >= window])
    rows = texts.row_at(starts)
    counts = (
        np.minimum(
            np.append(starts[1:], len(texts.values)),
            texts.offsets[rows + 1] - window + 1,
        )
        - starts
    )
    starts = starts[counts > 0]
    rows = rows[counts > 0]
    counts = counts[counts > 0]
    anchors = hashes[np.searchsorted(run_starts, starts, "right") - 1]
    starts = starts - texts.offsets[rows]
    # Periodic text has the same anchor throughout. Capping the segment length leaves only a few distinct segments.
    bounds = run_offsets(rows, anchors, starts // (window - anchor + 1))
    first_idx = bounds[:-1]
    return (
        rows[first_idx],
        starts[first_idx],
        Ragged(counts, bounds).sums(),
        anchors[first_idx],
        np.diff(bounds),
    )


def _segment_batches(window: int, anchor: int, batches: Batches) -> Iterator[Sequence]:
    for batch in split_batches(batches):
        rows, *columns = split_segments(Ragged.of_bytes(batch["text"]), window, anchor)
        yield batch["doc"].take(rows), *columns


def _assign_routes(
    segments: DataFrame, window: int, anchor: int, shard_bytes: int, last_round: bool
) -> DataFrame:
    """Assign each repeated anchor a ``route`` (partition key). Hot anchors get null, except in the last round.

    Anchors that first occur in the same byte range of a text share a route. The range shrinks as an anchor's total
    bytes grow, so a route roughly fits in a shard even if none of its segments can be merged.
    """
    global_position = shiftleft(xxhash64("doc"), 32) + col("first")
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(col("windows") + window).alias("bytes"),
        F.min(global_position).alias("origin"),
    )
    anchor_spacing = (window - anchor + 2) / 2
    range_bits = greatest(
        floor(log2(anchor_spacing * shard_bytes / col("bytes"))), lit(0)
    ).cast("int")
    route = xxhash64(call_function("shiftright", col("origin"), range_bits), range_bits)
    is_routable = (col("bytes") <= shard_bytes) | lit(last_round)
    return anchor_stats.filter(col("occurrences") > 1).select(
        "anchor", when(is_routable, route).alias("route")
    )


def _extract_pieces(
    texts: DataFrame, routed_segments: DataFrame, window: int, hot: list[int]
) -> DataFrame:
    """Extract the bytes of each run of consecutive segments with the same route, and of each hot segment."""
    running_frame = (
        Window.partitionBy("doc", "route")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_gap = (
        col("first") + col("windows") - F.sum("windows").over(running_frame)
    )
    runs = (
        routed_segments.select("doc", "route", "first", "windows")
        .distinct()
        .repartition("doc")
        .withColumn(
            "run", when(col("route").isNull(), col("first")).otherwise(cumulative_gap)
        )
        .groupBy("doc", "route", "run", floor(col("first") / _PIECE_WINDOWS))
        .agg(
            F.min("first").alias("first"), F.sum("windows").cast("int").alias("windows")
        )
    )
    joined = lookup_join(
        texts, runs.select("doc", "route", "first", "windows"), "doc", hot=hot
    )
    piece = substring("text", col("first") + 1, col("windows") + window - 1)
    return joined.select("doc", "route", "first", piece.alias("text"))


def find_repeated_windows(
    pieces: Ragged, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of repeated windows in a shard, returning each run's piece index, start offset and window count."""
    suffixes = suffix_array(pieces.values)
    # Suffixes that start with the same window are adjacent, so an LCP shorter than the window starts a new group.
    group_ids = np.cumsum((permuted_lcp(pieces.values, suffixes) < window)[suffixes])
    has_full_window = np.zeros(len(suffixes), bool)
    has_full_window[concat_ranges(pieces.starts, pieces.lengths - window + 1)] = True
    valid_ranks = np.flatnonzero(has_full_window[suffixes])
    match_idx = np.flatnonzero(np.diff(group_ids[valid_ranks]) == 0)
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[suffixes[valid_ranks[match_idx]]] = is_repeated[
        suffixes[valid_ranks[match_idx + 1]]
    ] = True

    bounds = np.union1d(run_offsets(is_repeated), pieces.offsets)
    starts = bounds[:-1][is_repeated[bounds[:-1]]]
    counts = np.diff(bounds)[is_repeated[bounds[:-1]]]
    rows = pieces.row_at(starts)
    return rows, starts - pieces.offsets[rows], counts


def _rebatch_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch pieces sorted by route, targeting half of ``shard_bytes`` per batch without splitting a route."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        routes, start = batch["route"].to_numpy(), 0
        offsets = Ragged.of_bytes(batch["text"]).offsets
        continues_route = bool(buffer) and buffer[-1]["route"][-1].as_py() == routes[0]
        for boundary in run_offsets(routes)[int(continues_route) : -1].tolist():
            if buffered_bytes + offsets[boundary] - offsets[start] > shard_bytes // 2:
                yield pa.concat_batches([*buffer, batch[start:boundary]])
                buffer, buffered_bytes, start = [], 0, boundary
        buffer = [*buffer, batch[start:]]
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shards(
    window: int, shard_bytes: int, batches: Batches
) -> Iterator[Sequence]:
    for shard in _rebatch_into_shards(batches, shard_bytes):
        rows, starts, counts = find_repeated_windows(
            Ragged.of_bytes(shard["text"]), window
        )
        yield shard["doc"].take(rows), shard["first"].to_numpy()[rows] + starts, counts


def _find_repeated_runs(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    hot: list[int],
) -> DataFrame:
    """Return runs of repeated windows as ``doc``, ``first`` and ``windows``. Each ``doc`` must map to one ``text``."""
    run_schema = f"{column_ddl(texts, 'doc')}, first int, windows int"
    segment_fn = partial(_segment_batches, window, anchor_sizes[0])
    segments = materialize(
        map_batches(texts, segment_fn, f"{run_schema}, anchor bigint, occurrences int")
    )
    routes = _assign_routes(
        segments,
        window,
        anchor_sizes[0],
        shard_bytes,
        last_round=len(anchor_sizes) == 1,
    )
    routed_segments = checkpoint_to_storage(lookup_join(segments, routes, "anchor"))
    pieces = checkpoint_to_storage(_extract_pieces(texts, routed_segments, window, hot))

    num_partitions = get_shuffle_partitions(texts.sparkSession)
    partitioned = (
        pieces.filter(col("route").isNotNull())
        .repartition(num_partitions, "route")
        .sortWithinPartitions("route")
    )
    runs = map_batches(
        partitioned, partial(_search_shards, window, shard_bytes), run_schema
    )
    hot_segments = pieces.filter(col("route").isNull()).withColumn(
        "content", unhex(sha2("text", 256))
    )
    if hot_segments.isEmpty():
        return runs

    capped_copies = array_repeat("text", least(F.count("*"), lit(2)).cast("int"))
    hot_texts = hot_segments.groupBy("content", "text").agg(
        capped_copies.alias("copies")
    )
    hot_texts = checkpoint_to_storage(
        hot_texts.select(col("content").alias("doc"), explode("copies").alias("text"))
    )
    segment_runs = _find_repeated_runs(
        hot_texts, window, anchor_sizes[1:], shard_bytes, hot=[]
    ).toDF("content", "offset", "windows")
    hot_runs = lookup_join(
        hot_segments.select("doc", "first", "content"), segment_runs, "content"
    )
    return runs.union(hot_runs.select("doc", col("first") + col("offset"), "windows"))


def _merge_runs_into_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent runs of windows into maximal byte ``spans`` for each ``doc``."""
    intervals = runs.distinct().select(
        "doc",
        col("first").alias("start"),
        (col("first") + col("windows") + window - 1).alias("stop"),
    )
    window_spec = Window.partitionBy("doc").orderBy("start")
    with_gap_flags = intervals.withColumn(
        "after_gap", col("start") > lag("stop").over(window_spec)
    )
    with_span_ids = with_gap_flags.withColumn(
        "span", count_if("after_gap").over(window_spec)
    )
    spans = with_span_ids.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def remove_duplicate_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages, returning each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``remainder``.

    Spans are maximal, sorted, half-open UTF-8 byte ranges ``[start, stop)``. A span may split a multibyte character,
    so the remainder is binary. ``shard_bytes`` bounds memory use per task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeated passage has at least one byte")
    texts = docs.select(document_key(), sanitized_text().cast("binary").alias("text"))
    # The first round with whole-window anchors reduces each hot window to two copies for the final round.
    anchor_sizes = (
        -(-min_bytes // 3),
        min_bytes - min_bytes // 16,
        min_bytes,
        min_bytes,
    )
    hot = find_hot_key_hashes(texts, "doc")
    spans = checkpoint_to_storage(
        _merge_runs_into_spans(
            _find_repeated_runs(texts, min_bytes, anchor_sizes, shard_bytes, hot),
            min_bytes,
        )
    )
    joined = lookup_join(texts, spans, "doc", "left", hot=hot).withColumn(
        "spans", coalesce("spans", array())
    )

    n_bytes = octet_length("text")
    gap_starts = array_prepend("spans.stop", 0)
    gap_stops = array_append("spans.start", n_bytes)
    gaps = zip_with(
        gap_starts,
        gap_stops,
        lambda start, stop: substring("text", start + 1, stop - start),
    )
    remainder = array_join(gaps.cast("array<string>"), "").cast("binary")
    return joined.select(
        "doc.doc_id",
        n_bytes.cast("bigint").alias("n_bytes"),
        "spans",
        remainder.alias("remainder"),
    )
