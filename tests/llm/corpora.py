"""Small test corpora. All texts, including any PII in them, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tu sa vel o dri pan es un".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size count offset group label score kept spans base first words lines item origin"
    " path host bytes runs set copies weight n_tokens a.b"
).split()


def generate_text(
    seed: int, num_words: int = 120, syllables: list[str] = SYLLABLES
) -> str:
    """Generate seeded random text with twelve synthetic words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, num_words, 12))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r\v\f") for line in (text or "").split("\n")} - {""}


def paragraph_jaccard(old: str | None, new: str | None) -> float:
    union = split_paragraphs(old) | split_paragraphs(new)
    return (
        len(split_paragraphs(old) & split_paragraphs(new)) / len(union)
        if union
        else 1.0
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    columns = ("doc_id", "text", "lang", "source")
    return create_df(
        spark,
        SCHEMA,
        [dict(zip(columns, row), n_chars=len(row[1] or "")) for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_corpus_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "a"),
    (1, generate_text(1), "en", "a"),
    (1, generate_text(2), "en", "a"),
    (None, generate_text(3), "en", "a"),
    (None, None, None, None),
    (2, generate_text(1), None, "b"),
    (3, None, "en", None),
    (4, "", "fr", "B"),
    (5, " \t\r\n\v\f", "fr", "b"),
    (6, "one", "en", "é"),
    (7, "ONE\n", "en", "\U0001f600"),
    (8, "\ufeffÉ\u00a0é 語\U0001f600\x00 <s> </s>  x\r\n\r\n" * 9, "fr", "\uffff"),
    (9, generate_text(4, 30_000), "en", None),
    (10, "again " * 3_000, "en", "a"),
    (11, "x" * 20_000, "en", "b"),
    (-(2**63), generate_text(3) + " more", "en", "b"),
    (2**63 - 1, "12 345 # $ |", "en", "b"),
]
