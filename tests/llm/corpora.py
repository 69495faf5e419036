"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import make_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    kept score spans row count window start tokens template bytes component digest license fields
    n_tokens n_words token_ids removed listed_key high low item_id found size lot total
""".split()


def generate_text(seed: int, n_words: int = 120, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    raw = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (raw.lower() if lower else raw).decode())


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Ünï cödé 漢字 😀 \x00 \x1c İ ß 12"),
    (6, generate_text(6, 30_000)),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (8, generate_text(7)),
    (9, "x" * 5000),
    (None, generate_text(10)),
    (None, generate_text(11)),
    (None, None),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, or from texts using their index as doc_id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_dataframe(spark, "doc_id bigint, text string", pairs).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    metadata_exprs = [
        "'en' AS lang",
        "CAST(NULL AS string) AS source",
        "CAST(NULL AS bigint) AS n_chars",
    ]
    return docs.selectExpr(
        "*", *metadata_exprs, *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
