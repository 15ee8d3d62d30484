"""Synthetic documents and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ne ri so tu ka mé dö fu ga he jo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc facts spans score replacement item family kept table ids a.b".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no sequence of several words with other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "one"),
    (None, generate_text(9005, 70)),
    (None, None),
    (9006, generate_text(9006, 80)),
    (9006, generate_text(9006, 80)),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9008, 60)),
    (-9009, "Ünï 😀 日本語 nbsp em \x00 ﻿\x85\n\n" + generate_text(9009, 55)),
    (9010, generate_text(9010, 60_000)),
    (9011, "x" * 50_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with metadata columns and conflicting column names."""
    docs = make_df(spark, rows, "doc_id bigint, text string")
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return docs.withColumns(
        metadata_cols | {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_documents(docs: DataFrame) -> list[Document]:
    """Collect (doc_id, text) pairs, asserting that the columns from ``documents`` are intact."""
    assert docs.columns == [
        "doc_id",
        "text",
        "lang",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]
    rows = docs.collect()
    for row in rows:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert list(row[4:]) == CONFLICTING_COLUMN_NAMES
    return [(row.doc_id, row.text) for row in rows]
