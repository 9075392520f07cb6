"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.scratch import create_local_dataframe

Row = tuple[int | None, str | None]

SYLLABLES = {
    "north": "ka ri sto vel nor ung bra ski".split(),
    "south": "ma lo cio ne tta gui pa ñe".split(),
    "east": "ша ло ви ке ну ста ро ми".split(),
}
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row count score value label kept size start ids lang_pred document number".split()
)


def words(random: Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int, language: str = "north") -> str:
    return " ".join(words(random, count, language))


def edge_case_rows() -> list[Row]:
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, unusual and long texts."""
    rng = Random(0)
    duplicate_text = prose(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\r\n"),
        (4, "Één  WOORD \U0001f600 \x00 中文 <|endoftext|> it's 1,5"),
        (5, prose(rng, 30_000)),
        (6, "x" * 20_000),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, prose(rng, 12)),
        (None, duplicate_text),
        (None, prose(rng, 3)),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], schema_suffix: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that expose name collisions."""
    df = create_local_dataframe(
        spark, list(rows), f"doc_id bigint, text string{schema_suffix}"
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("untouched")))


def collect_ids_and_texts(filtered_df: DataFrame, input_df: DataFrame) -> list[Row]:
    """Return (doc_id, text) pairs, asserting that the schema and pass-through columns are unchanged."""
    rows = filtered_df.collect()
    assert filtered_df.dtypes == input_df.dtypes
    assert all(
        row[name] == "untouched" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return [(row.doc_id, row.text) for row in rows]


def split_ascii_words(text: str | None) -> list[bytes]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
