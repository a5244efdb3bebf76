"""Tests for BPE, token files and prefix counts, using the tokenizers library as the reference."""

import hashlib
import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.rows import collect_sorted
from tillroll.llm import (
    array_files,
    bit_packing,
    bpe,
    reports,
    token_counts,
    token_files,
    transducer,
)
from tillroll.llm.corpus import tokenizer_file
from tillroll.llm.merges import Merges
from tillroll.llm.pretokens import Pretokenizer
from tillroll.llm.ragged import Ragged
from tillroll.llm.tokenizer import TokenizerFile

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [reports.BYTE_TOKENIZER, reports.WORD_TOKENIZER]
)
TEXT_FRAGMENTS = [
    *"'''   \n\t.!<|stdmrevlaSİΣé7²日😀 ̸́",
    "ing",
    "the",
    "'re",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(name: str, texts: list) -> list[list[int]]:
    reference = Tokenizer.from_file(tokenizer_file(name))
    return [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def encode_with_merges(tokenizer: TokenizerFile, texts: list[str]) -> list[list[int]]:
    ids = tokenizer.encode(
        pa.array(texts),
        lambda words: tokenizer.part(Merges).encode(Ragged.of_bytes(words)),
    )
    return [row.tolist() for row in ids]


@PARAMETRIZE_TOKENIZERS
def test_pretokenization_and_merges_match_reference(spark, name):
    rng = random.Random(2)
    sampled_chars = [
        chr(code)
        for code in rng.sample(range(0xE000, 0x20000), 1500)
        + rng.sample(range(0xD800), 1500)
    ]
    texts = (
        random_texts(5000)
        + [f"a{char}1{char} {char}!" for char in sampled_chars]
        + EDGE_CASE_TEXTS[1:]
    )
    assert encode_with_merges(
        TokenizerFile(spark, tokenizer_file(name)), texts
    ) == reference_token_ids(name, texts)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(tokenizer_file(reports.BYTE_TOKENIZER)).read_text())
    with pytest.raises(ValueError, match="not supported"):
        Pretokenizer(json.dumps(config | {"normalizer": {"type": "NFKC"}}))


def test_transducer_accepts_exactly_its_lexicon():
    rng = random.Random(3)
    words = sorted(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[::2]
    }
    accepted, ids = transducer.look_up(
        transducer.build(entries.items()), Ragged.of_lists(words, np.uint8)
    )
    assert accepted.tolist() == [word in entries for word in words]
    assert [tuple(row.tolist()) for row in ids] == list(entries.values())


def test_transducer_shares_common_suffixes():
    stems = {b"jump": 1, b"talk": 2, b"walk": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    fst = transducer.build(
        (stem + suffix, (stems[stem], suffixes[suffix]))
        for stem in stems
        for suffix in suffixes
    )
    # Entries: j-u-m-p, the initial t and w, the shared a-l-k, e-d and i-n-g, and one terminal entry.
    assert len(fst["targets"]) == 4 + 2 + 3 + 2 + 3 + 1


@PARAMETRIZE_TOKENIZERS
def test_encodes_edge_case_rows_with_partial_lexicon(spark, name):
    rows = edge_case_rows()
    docs_df = documents(spark, rows)
    lexicon = bpe.compile_lexicon(docs_df, tokenizer_file(name), max_words=500)
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(name, [text for _, text in rows]),
    )
    assert collect_sorted(bpe.encode(docs_df, lexicon)) == sort_rows(expected)


def test_lexicon_contains_most_frequent_words(spark):
    docs_df = documents(
        spark, [(1, " tie rare often often"), (2, " often tie knot knot")]
    )
    lexicon = bpe.compile_lexicon(
        docs_df, tokenizer_file(reports.BYTE_TOKENIZER), max_words=2
    )
    words = Ragged.of_lists([b" often", b" knot", b" tie", b" rare"], np.uint8)
    assert transducer.look_up(array_files.mapped(lexicon.location), words)[
        0
    ].tolist() == [True, True, False, False]


def test_decoding_restores_every_text(spark):
    docs_df = documents(spark, edge_case_rows())
    lexicon = bpe.compile_lexicon(
        docs_df.limit(0), tokenizer_file(reports.BYTE_TOKENIZER)
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, lexicon), lexicon.tokenizer)
    assert collect_sorted(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_decoding_handles_invalid_utf8_and_nulls_and_rejects_unknown_ids(spark):
    path = tokenizer_file(reports.BYTE_TOKENIZER)
    schema = "doc_id int, ids array<int>"
    tokenizer = TokenizerFile(spark, path)
    rng = random.Random(4)
    rows = [(doc_id, rng.choices(range(94, 256), k=6)) for doc_id in range(300)]
    reference = Tokenizer.from_file(path)
    expected = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in rows
    ]
    encoded_df = spark.createDataFrame(
        [*rows, (300, None), (301, [0, None, 1])], schema
    )
    assert collect_sorted(bpe.decode(encoded_df, tokenizer), "doc_id", "text") == [
        *expected,
        (300, ""),
        (301, '!"'),
    ]
    with pytest.raises(PythonException, match="between 0 and 50256"):
        bpe.decode(spark.createDataFrame([(1, [50257])], schema), tokenizer).collect()


def test_round_trip_report_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir)
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )
        for (doc_id, text), ids in zip(
            rows,
            reference_token_ids(reports.BYTE_TOKENIZER, [text for _, text in rows]),
        )
    ]
    assert collect_sorted(reports.bpe_round_trip(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("bits", range(1, 33))
def test_unpacks_arbitrary_ranges_of_packed_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 9001)
    packed, block_offsets = bit_packing.pack(ids, bits)
    expected_prefix = sum(
        int(token_id) << bits * index for index, token_id in enumerate(ids[:16])
    )
    assert int.from_bytes(packed[: 2 * bits], "little") == expected_prefix
    assert len(packed) == 1126 * bits
    for start, stop in [
        (0, 9001),
        (0, 0),
        (4095, 4097),
        (4096, 8192),
        (8999, 9001),
        (9001, 9001),
    ]:
        assert (
            bit_packing.unpack(packed, block_offsets, bits, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert list(map(bit_packing.bits_for, [1, 2, 3, 32_000, 65_536, 65_537])) == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        bit_packing.pack(np.array([8]), 3)


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(reports.WORD_TOKENIZER, 1, 16), (reports.BYTE_TOKENIZER, 70_000, 17)],
)
def test_token_files_store_edge_case_rows_in_id_order(
    spark, cluster_like, tmp_path, name, end_id, bits
):
    rows = sorted(
        edge_case_rows(),
        key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()),
    )
    target = str(tmp_path / "token files")
    output_dir = token_files.write_token_files(
        documents(spark, rows), tokenizer_file(name), end_id, target, file_ids=300
    )
    ids = [
        [*row, end_id] for row in reference_token_ids(name, [text for _, text in rows])
    ]
    stored_rows = collect_sorted(
        token_files.read_token_files(spark, output_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    starts = accumulate(map(len, ids), initial=0)
    assert stored_rows == [
        (start, row[0], len(tokens), np.array(tokens, "<u4").tobytes())
        for start, row, tokens in zip(starts, rows, ids)
    ]

    first_file = token_files.TokenFile(
        f"{output_dir}/{spark.read.parquet(f'{output_dir}/manifest').orderBy('start').first().file}"
    )
    assert (
        first_file.bits == bits
        and first_file.ids(5000, 5003).tolist() == ids[0][5000:5003]
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, rows), tokenizer_file(name), end_id, target
        )


def test_token_files_avoid_skew_from_duplicate_rows_and_null_ids(spark, cluster_like):
    rows = [(7, "again")] * 600 + [
        (None, f"The same long opening, then {i}") for i in range(600)
    ]
    streams = []
    for docs_df in (
        documents(spark, rows).repartition(12),
        documents(spark, rows[::-1]).repartition(9),
    ):
        output_dir = token_files.write_token_files(
            docs_df, tokenizer_file(reports.WORD_TOKENIZER), 1
        )
        assert max(
            collect_sorted(spark.read.parquet(f"{output_dir}/manifest"), "n_documents")
        ) < (300,)
        streams.append(
            collect_sorted(
                token_files.read_token_files(spark, output_dir),
                "start",
                "doc_id",
                "ids",
            )
        )
    assert streams[0] == streams[1]
    assert [doc_id for _, doc_id, _ in streams[0]] == [doc_id for doc_id, _ in rows]
    assert len({ids for *_, ids in streams[0]}) == 601


def test_token_reports_on_sample_data(spark, data_dir):
    rows = sorted(read_sample_rows(data_dir))
    ids = reference_token_ids(reports.WORD_TOKENIZER, [text for _, text in rows])
    starts = accumulate((len(tokens) + 1 for tokens in ids), initial=0)
    assert collect_sorted(reports.packed_tokens(spark, data_dir)) == [
        (doc_id, start, len(tokens) + 1, zlib.crc32(np.array([*tokens, 1], "<u4")))
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert collect_sorted(
        reports.token_budgets(spark, data_dir).drop("chars_within_limit")
    ) == [
        (doc_id, len(text.encode()), len(tokens), len(tokens) > 2048)
        for (doc_id, text), tokens in zip(rows, ids)
    ]


def test_prefix_counts_match_encoding_each_prefix_separately(spark):
    tokenizer = TokenizerFile(spark, tokenizer_file(reports.WORD_TOKENIZER))
    texts = [
        *random_texts(1500),
        *EDGE_CASE_TEXTS[1:],
        random_text(5, 60),
        random_text(6, 90).replace(" ", ""),
    ]
    prefix_counts = Ragged.concatenate(
        [
            counts
            for _, counts in token_counts.count_prefixes(tokenizer, pa.array(texts))
        ]
    )
    normalized_texts = [
        "".join(tokenizer.part(Pretokenizer).parts(text)) for text in texts
    ]
    prefixes = [
        text[:stop] for text in normalized_texts for stop in range(1, len(text) + 1)
    ]
    assert prefix_counts.lengths.tolist() == list(map(len, normalized_texts))
    assert prefix_counts.values.tolist() == list(
        map(len, reference_token_ids(reports.WORD_TOKENIZER, prefixes))
    )


def test_token_totals_for_edge_case_rows(spark):
    rows = edge_case_rows()
    counts_df = token_counts.prefix_token_counts(
        documents(spark, rows), tokenizer_file(reports.WORD_TOKENIZER)
    )
    ids = reference_token_ids(reports.WORD_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, ids)
    ]
    assert collect_sorted(
        counts_df.select("doc_id", "n_bytes", token_counts.total_tokens())
    ) == sort_rows(expected)
    two_step_df = counts_df.select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens(),
        token_counts.max_prefix_length(7),
    )
    one_step_df = token_counts.fit_budget(
        documents(spark, rows), tokenizer_file(reports.WORD_TOKENIZER), 7
    )
    assert collect_sorted(one_step_df) == collect_sorted(
        two_step_df.toDF(*one_step_df.columns)
    )


@pytest.mark.parametrize("budget", [0, 1, 3, 99])
def test_truncation_returns_longest_prefix_within_budget(spark, budget):
    text = "Understanding, we're told, takes 12 years"
    prefixes = [text[:stop] for stop in range(len(text) + 1)]
    counts = list(map(len, reference_token_ids(reports.WORD_TOKENIZER, prefixes)))
    counts_df = token_counts.prefix_token_counts(
        documents(spark, [(1, text)]), tokenizer_file(reports.WORD_TOKENIZER)
    )
    result_df = counts_df.select(
        token_counts.truncate_to_budget(budget), token_counts.tokens_in_prefix(budget)
    )
    longest_prefix = max(
        prefix for prefix, count in zip(prefixes, counts) if count <= budget
    )
    assert collect_sorted(result_df.toDF("text", "tokens")) == [
        (longest_prefix, counts[min(budget, len(text))])
    ]
