"""Small synthetic document tables for tests."""

import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "doc content count size start kept rank score label word quality copies fingerprint node "
    "pii masked n_words n_units removed token_ids failed_rules perplexity slice shard row weight"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random five-letter words, so texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=5)) for _ in range(n_words)
    )


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    n_chars = None if text is None else len(text)
    return dict(zip(SCHEMA.names, (doc_id, text, "en", "web", n_chars))) | overrides


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


@cache
def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls in every column, empty and long texts, duplicate rows,
    and duplicate or extreme IDs."""
    passage = make_random_text(1, 60)
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c"),
        make_document(4, "one"),
        make_document(5, passage, lang=None),
        make_document(6, passage, source=None),
        make_document(
            7,
            f"{make_random_text(2, 40)}\n{passage}\n{make_random_text(3, 40)}",
            n_chars=None,
        ),
        make_document(8, make_random_text(4, 70)),
        make_document(8, make_random_text(4, 70)),
        make_document(9, make_random_text(5, 80)),
        make_document(9, make_random_text(6, 80)),
        make_document(None, make_random_text(7, 90)),
        make_document(
            None, f"{make_random_text(8, 30)} {passage}", lang=None, source=None
        ),
        make_document(
            -(2**63), f"{make_random_text(9, 55)} 日本語 \U0001f600 a\u00a0b \x00"
        ),
        make_document(10, make_random_text(10, 200_000)),
        make_document(11, "x" * 30_000),
        make_document(12, "la " * 3_000),
    ]


def table(spark: SparkSession, rows: list[dict], clashing: bool = True) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``.

    If ``clashing`` is true, add extra columns to test for column name collisions.
    """
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("extra")) | {
        "tags": F.expr("map(1, 2)")
    }
    return docs.withColumns(extra_columns) if clashing else docs


def id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
