"""Small synthetic test corpora, including edge cases."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc row_id text_hash place hash cut fingerprint component first node words line line_no key
    serial score length offset sequence_id n_words kept label held_out size tokens removed
""".split()

EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "  Leading and trailing \n\n"),
    (9006, "ÉCOLE Straße 東京 no\u00a0break\u2003wide\u0085next 🙂🙂 \x00\x1c nul"),
    (9007, "a row that comes twice"),
    (9007, "a row that comes twice"),
    (9008, "one id with a first text"),
    (9008, "and the same id with another"),
    (None, "a text without any id"),
    (None, None),
    (-5, "x" * 3000),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_intact(result_df: DataFrame) -> None:
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {tuple(row) for row in result_df.select(*CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def generate_fuzz_texts(rng: random.Random, count: int) -> list[str]:
    """Generate random strings from characters likely to expose token boundary bugs."""
    fragments = [
        *"    \n\n\t\r''stdm17.,-é東🙂\u00a0\u2003\u0085\x1c\u0301",
        "'ll",
        "'re",
        "the",
        "ing",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]
