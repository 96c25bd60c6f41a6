"""Helpers for small test corpora. All texts, names, addresses, numbers and keys in this directory are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from paxdesk.sources.tables import local_table
from tests.comparing import records

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
WORKING_NAMES = (
    "row",
    "data",
    "bucket",
    "node",
    "count",
    "id",
    "own",
    "content",
    "start",
    "_work0",
    "_WORK1",
    "a.b",
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return local_table(spark, rows, schema).coalesce(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ID."""
    return table(spark, list(enumerate(texts)))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column holding the literal 'extra' for each name in ``WORKING_NAMES`` and ``names``."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*WORKING_NAMES, *names))
    )


def keeps_extras(row: dict) -> bool:
    """Return whether the ``WORKING_NAMES`` columns were passed through unchanged."""
    return all(row[name] == "extra" for name in WORKING_NAMES)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows sorted by ID, with nulls last."""
    return sorted(
        records(df), key=lambda row: (row[id_column] is None, row[id_column] or 0)
    )


def random_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi tú ren sha vo ße ni dar"
) -> list[str]:
    """Generate synthetic words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
