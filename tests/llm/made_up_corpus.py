"""Small test corpora. All text is synthetic, including the malformed samples."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

TABLES = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Padded   and\tTABBED \n\n lines \r\n",
    "it's they'RE 1984... 3.14,15 a-b (x). <|endoftext|> <|ENDOFTEXT|>.",
    "Café cafe\u0301 \u0301alone ÉTÉ, İstanbul ΟΔΟΣ. straße",
    "no\u00a0break\u2003em\u0085next\x1fend",
    "日本語のテキスト。🙂👩‍👩‍👧 \x00nul\x7f",
    "a" * 5_000,
]


def words(n_words: int, seed: object, vocabulary: int = 5_000) -> list[str]:
    """Sample ``n_words`` words from a vocabulary of the given size, deterministically per seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_text(n_words: int, seed: object, vocabulary: int = 5_000) -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(n_words, seed, vocabulary))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "a.b c"], lit("mine")))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet, empty unless rows are given, and return the directory."""
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
