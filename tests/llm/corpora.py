"""Small test corpora and helpers. All texts, IDs and sources are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "data",
    "id",
    "size",
    "spans",
    "kept",
    "group",
    "count",
    "draw",
    "target",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "ta",
    "su",
    "vor",
    "ne",
    "di",
    "pa",
    "qué",
    "zü",
    "o",
    "wel",
    "is",
    "an",
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    for index in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if index % 36 == 35 else ". " if index % 12 == 11 else " "
        parts.append((word.capitalize() if index % 12 == 0 else word) + separator)
    return "".join(parts).rstrip()


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(24):x}"
    return " ".join(words)


# Covers nulls, empty and very long texts, special characters, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c ", "en", ""),
    (4, "one", "en", "Web"),
    (5, "ONE", None, "web"),
    (6, "two words", "de", None),
    (
        7,
        "a b c \x00 \x1f 😀😀 é ß İ <|endoftext|> it's  #$%\n\n\nx\r\nx\r\n",
        "en",
        "é",
    ),
    (8, generate_text(120, 8), "en", "web"),
    (8, generate_text(120, 8), "en", "web"),
    (9, generate_text(90, 9), "en", "web"),
    (-10, generate_text(90, 9), "fr", "news"),
    (2**62, generate_text(30_000, 11), "en", "news"),
    (None, generate_text(80, 12), "en", "web"),
    (13, "a" * 9000, "en", "web"),
    (14, "語" * 3500 + " " * 9000 + "end", "en", "web"),
    (15, "round and round " * 300, "en", "web"),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full_rows = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENT_SCHEMA)


def make_df(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Build a three-partition DataFrame from tuples and an Arrow schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of CONFLICTING_COLUMNS as a literal column whose value is its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_generated_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a generated Parquet table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def to_sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to tuples, sorted by repr to handle nulls."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
