"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import arrow_table, create_df
from tillroll.llm.corpus import BENCHMARK, DOCUMENTS

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "mark",
    "row",
    "kept",
    "value",
    "name",
    "ids",
    "node",
    "size",
    "spans",
    "score",
    "column_0",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's we'RE I'll 'tis ''s x'd'm 'r 've' !'s\n's",
    "two  spaces,\n\nlines \n and a trailing one ",
    "<|endoftext|>a <|endoftext|> b.<|startoftext|><|endoftext|≯<|ENDOFTEXT|><|endof",
    "İstanbul ΟΔΟΣ ẞ K é Ạ̊ 각 naïve",
    "no break wide\u0085next\x1cfile\x00nul   x",
    "日本語のテキスト 😀👩‍👩‍👧 ١٢٣ ²½ 1234567 ภาษาไทย",
    "z" * 700 + "!" * 300 + " " * 200 + "ab" * 200,
]


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, a very long text, a duplicate row and an ID shared by two texts."""
    duplicate = (50, random_text("twice", 120))
    id_conflicts = [
        (51, random_text("one", 30)),
        (51, random_text("other", 30)),
        (None, random_text("no id", 30)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate,
        duplicate,
        *id_conflicts,
        (-7, random_text("long", 30_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching ``tests.rows.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(output_dir: Path, docs: list, benchmark: list) -> str:
    """Write the documents and benchmark tables that the reports read, and return the directory path."""
    pq.write_table(arrow_table(DOCUMENTS, docs), output_dir / "documents.parquet")
    pq.write_table(arrow_table(BENCHMARK, benchmark), output_dir / "benchmark.parquet")
    return str(output_dir)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns (ID and text) of a sample table."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
            )
        )
    )
