"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ta to mi mo ra ri na no shi".split(),
    "bb": "sch ein ung ber ach keit ver gel tz ie".split(),
    "cc": "eau oi que ment ré è ai tion le eux".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label row rows key size seed tokens node block pattern draw slice weight count digest class_id copy copies "
    "position trained features host rule verdict target start"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "!!! 123",
    "\x00 \U0001f600 İß ǅ",
    "a" * 100_000,
    generate_text(-1, 400_000),
]


def documents(
    spark: SparkSession, texts: list[str | None], **overrides: list
) -> DataFrame:
    """Create a documents DataFrame. IDs are sequential from 0 unless ``overrides`` provides ``doc_id``."""
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["aa"] * len(texts),
        "source": ["web"] * len(texts),
    }
    return spark.createDataFrame(
        pa.table(defaults | {"text": texts} | overrides, DOCUMENT_SCHEMA)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents 0 to 7 from ``EDGE_CASE_TEXTS``, a duplicated row, and a row with null ID, language and source.

    Also adds ``CONFLICTING_COLUMNS`` to exercise column name collisions.
    """
    num_edge_cases = len(EDGE_CASE_TEXTS)
    df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "twice the same row",
            "twice the same row",
            "a row without an id",
        ],
        doc_id=[*range(num_edge_cases), num_edge_cases, num_edge_cases, None],
        lang=["aa"] * (num_edge_cases + 2) + [None],
        source=["web"] * (num_edge_cases + 2) + [None],
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def labels(spark: SparkSession, values: list[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by ``doc_id``, with null IDs last."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the given DataFrames, registered under their keyword names."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
