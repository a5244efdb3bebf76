"""Tests for array files, word splitting and size-limited batches."""

import re
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from tests.llm.texts import EDGE_CASE_TEXTS
from tillroll.llm import array_files, batches, words

ARRAYS = {
    "none": np.zeros((2, 0), np.int16),
    "flags": np.array([True, False]),
    "grid": np.arange(6.0).reshape(2, 3).T,
}


def to_comparable(arrays) -> dict:
    return {name: (array.dtype, array.tolist()) for name, array in arrays.items()}


def test_retried_task_can_overwrite_memory_mapped_file(tmp_path):
    location = f"file:{tmp_path}/model.arrays"
    array_files.save(location, ARRAYS)
    mapped_arrays = array_files.mapped(location)
    array_files.save(location, ARRAYS)
    assert (
        to_comparable(mapped_arrays)
        == to_comparable(array_files.read(location))
        == to_comparable(ARRAYS)
    )
    assert [file.name for file in tmp_path.iterdir()] == ["model.arrays"]


def test_remote_file_is_fetched_once(spark, tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    resolve = array_files._resolve
    monkeypatch.setattr(
        array_files,
        "_resolve",
        lambda uri: (store, "model") if uri == "store://model" else resolve(uri),
    )
    array_files.save("store://model", ARRAYS)
    assert to_comparable(array_files.mapped("store://model")) == to_comparable(ARRAYS)
    (tmp_path / "model").write_bytes(b"corrupted for the test")
    assert to_comparable(array_files.mapped("store://model")) == to_comparable(ARRAYS)
    with pytest.raises(ValueError, match="not an array file"):
        array_files.read("store://model")


def test_hashes_match_if_and_only_if_words_match():
    suffix_variants = " ".join(
        "x" * length + suffix
        for length in range(80)
        for suffix in ("", "\0", "A", "a", "b")
    )
    texts = [*EDGE_CASE_TEXTS[1:], suffix_variants, "x", "x"]
    expected = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    hashes = words.split_on_whitespace(pa.array(texts)).hashes()
    pairs = set(
        zip(
            (word for text in expected for word in text),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_only_single_text_batches_exceed_size_limit():
    batch = pa.record_batch({"text": ["x" * size for size in (4, 6, 0, 25, 1, 10)]})
    assert [len(part) for part in batches.split_batches([batch], 10)] == [3, 1, 1, 1]


def test_filtering_preserves_columns_of_any_name_and_type(spark):
    schema = "`a.b` timestamp, text string, tags map<string,int>, `column_0` array<struct<n:int>>"
    rows = [
        (datetime(2020, 1, 2, 3), None, {"x": 1}, [(1,)]),
        (None, "drop", None, None),
    ]
    docs = spark.createDataFrame(rows, schema).coalesce(1)
    filtered_df = batches.filter_texts(
        docs, lambda texts: np.array(texts.to_pylist()) != "drop"
    )
    assert filtered_df.dtypes == docs.dtypes and filtered_df.collect() == docs.take(1)
