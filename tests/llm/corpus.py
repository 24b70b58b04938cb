"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "Found",
    "row_key",
    "document",
    "pattern",
    "copied",
    "hash",
    "draw",
    "a.b",
)

_DOCUMENT_SCHEMA = pa.struct(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    records = pa.array([(*row, "web")[:3] for row in rows], _DOCUMENT_SCHEMA)
    docs = spark.createDataFrame(pa.Table.from_struct_array(records)).repartition(parts)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_extra_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random six-letter words, which are unlikely to repeat."""
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = make_random_text(rng, 1)
    return " ".join(words)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
