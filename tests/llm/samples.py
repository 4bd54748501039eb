"""Synthetic texts and small DataFrames for testing the text operators."""

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's 3.14, isn't it?  We'll   see…\n\nÉtude naïve: straße İstanbul ΣΟΦΟΣ",
    "漢字と絵文字 🙂🙂 👩‍👩‍👧 e\u0301 \x00\x01\x1c\x7f\x85\xa0\u2028 end ",
    "<|endoftext|> <s> ▁ <0x41> " + "=" * 300,
]


def generate_text(seed: int, word_count: int) -> str:
    """Generate random pseudo-words, varied enough that different seeds share no passage."""
    rng = random.Random(seed)
    syllables = (
        "an bel cor dé el fa gü hin is jo ka lu mer no op qui ra sol tu ve".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` (the list index by default) and ``text``."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def read_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
