"""Tests for password guess cost estimation and secret detection. All credentials are synthetic."""

import hashlib
import random
from functools import cache

import pytest

from tests.llm.texts import documents, edge_case_rows, random_text, write_corpus
from tests.rows import collect_sorted
from tillroll.llm import guess_cost, reports, secret_scan
from tillroll.llm.batches import BATCH_BYTES

RANKS = {
    word: rank
    for rank, word in enumerate(
        [*secret_scan.COMMON_PASSWORDS, "horse", "incorrect"], start=1
    )
}


def found(text: str) -> list[tuple]:
    return [
        (kind, text[start:end])
        for kind, start, end, *_ in secret_scan.find_secret_spans(text, RANKS)
    ]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("horse24.12.1987", ["word", "date"]),
        ("xcvbnm,./", ["keyboard"]),
        ("k9Zk9Zk9Zhorse", ["repeat", "word"]),
        ("admin%u8Lq", ["word", "brute force"]),
    ],
)
def test_segments_values_into_patterns(value, patterns):
    assert [
        part.pattern for part in guess_cost.min_cost_segmentation(value, RANKS)[1]
    ] == patterns


def test_segmentation_has_minimum_cost():
    rng = random.Random(1)
    for _ in range(300):
        value = "".join(
            rng.choices(
                ["horse", "1999", "asdf", "aa", "x", "7", "Q", "key", "01"],
                k=rng.randint(1, 6),
            )
        )
        parts = [
            part[:2] + part[3:] for part in guess_cost.candidate_parts(value, RANKS)
        ]
        parts += [
            (start, stop, stop - start)
            for stop in range(len(value) + 1)
            for start in range(stop)
        ]

        @cache
        def min_cost_from(offset: int) -> float:
            return min(
                (
                    cost + 0.5 + min_cost_from(stop)
                    for start, stop, cost in parts
                    if start == offset
                ),
                default=-0.5,
            )

        cost, segments = guess_cost.min_cost_segmentation(value, RANKS)
        assert (
            cost == pytest.approx(min_cost_from(0))
            and "".join(value[part.start : part.stop] for part in segments) == value
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('My_PassWord\' :  "changeme"', [("assign", "PassWord' :  \"changeme")]),
        ("token=12345 apikey:123456", [("assign", "apikey:123456")]),
        ("toKen=qwerty ſecret=qwerty", []),
        (f"xAKIA{'Q' * 16}z AKIA{'Q' * 15}", [("access", f"AKIA{'Q' * 16}")]),
        (f"g{'a1' * 12}G {'b' * 23}", [("hex", "a1" * 12)]),
        ("the password is k#9Vw!2pQz.", [("password", "k#9Vw!2pQz")]),
        ("the password is incorrect, pwd: aaaaaaaaaaaaaaaa, pwd=qwertyuiop", []),
        (
            "db://ann:Zx8%rT2m@host --pwd 'two Odd w0rdz'",
            [("password", "Zx8%rT2m"), ("password", "two Odd w0rdz")],
        ),
        (
            "secret=Jx7Qm2#u8Lq",
            [("assign", "secret=Jx7Qm2"), ("password", "Jx7Qm2#u8Lq")],
        ),
        ("pwd=${DB_PASSWORD_9} pwd: <fill-this-in> pwd = vault.fetch(name)", []),
    ],
)
def test_finds_secret_spans(text, expected):
    assert found(text) == expected


def test_handles_edge_case_rows_long_values_and_corpus_words(spark):
    rows = [
        *edge_case_rows(),
        (90, f"{random_text(1, 20_000)} token={'Zq8' * 10_000}"),
        (None, "😀 pwd: wqpzvkrnx"),
    ]
    rows += [(91, "Das Passwort ist erforderlich."), (92, "erforderlich, ERFORDERLICH")]
    spans = collect_sorted(
        secret_scan.find_secrets(documents(spark, rows)),
        "doc_id",
        "spans.kind",
        "spans.start",
    )
    assert len(spans) == len(rows)
    assert [row for row in spans if row[1]] == [
        (None, ["password"], [7]),
        (10, ["hex"], [1200]),
        (90, ["assign"], [len(random_text(1, 20_000)) + 1]),
    ]


@pytest.mark.parametrize("copies", [1, 3, 1000])
def test_reports_password_in_every_duplicate_document(spark, copies):
    # These credentials are synthetic.
    leaks = [
        ("pwd: wqpzvkrnx", "password"),
        ("😀 the password is Jxmqbvzhl.", "password"),
        ("run --password fzkwpxmbq", "password"),
        ("db://ann:vhqz7xlbm@host", "password"),
        ("pwd: gxpqmzvkw and then type gxpqmzvkw again", "password"),
        ("token=bqlxhzmwp", "assign"),
    ]
    rows = [
        (doc_id, f"{text} (copy {copy})")
        for doc_id, (text, _) in enumerate(leaks)
        for copy in range(copies)
    ]
    rows += [
        (90, "Das Passwort ist erforderlich."),
        (91, "erforderlich, ERFORDERLICH"),
    ] * copies
    flagged_df = secret_scan.find_secrets(documents(spark, rows)).filter(
        "size(spans) > 0"
    )
    counts = collect_sorted(
        flagged_df.groupBy("doc_id", "spans.kind", "spans.guesses_log10").count()
    )
    assert counts == [
        (doc_id, [kind], [9.0], copies) for doc_id, (_, kind) in enumerate(leaks)
    ]


def test_scans_every_slice_of_large_batch(spark):
    # The password is synthetic.
    filler = "é " * (BATCH_BYTES // 8)
    docs_df = documents(
        spark, [(doc_id, f"{filler}pwd: wqpzvkrnx") for doc_id in range(6)]
    ).coalesce(1)
    spans = collect_sorted(
        secret_scan.find_secrets(docs_df, dictionary=[]), "doc_id", "spans.start"
    )
    assert spans == [(doc_id, [len(filler) + 5]) for doc_id in range(6)]


def test_report_sorts_spans_by_start_offset(spark, tmp_path):
    docs = [
        {"doc_id": 1, "text": f"é pwd: k#9Vw!2pQz token = \"{'0a' * 12}\""},
        {"doc_id": 2},
    ]
    report_df = reports.document_secrets(spark, write_corpus(tmp_path, docs, [])).drop(
        "max_guesses_log10"
    )
    base_spans = "assign:18:51,hex:27:51"
    assert collect_sorted(report_df) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"password:7:17,{base_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
