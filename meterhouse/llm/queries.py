"""Queries that run each operator on a full table, with digests for easy result comparison.

``data_dir`` holds the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from hashlib import sha256
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import bpe
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.frames import text_or_empty
from meterhouse.llm.html_text import extract_main_text
from meterhouse.llm.jaccard import jaccard_join
from meterhouse.llm.repeats import find_repeats
from meterhouse.llm.text_quality import evaluate_quality, build_language_profiles
from meterhouse.llm.token_counts import count_tokens, read_unigram_vocabulary
from meterhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from meterhouse.llm.url_filter import judge_urls
from meterhouse.session import apply_tuning_defaults

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
SCORED_PIECES_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5
FOLDS = 5

URL_RULES_SQL = """
VALUES ('allow', 'org', '/'),
       ('block', 'example.org', '/es/'),
       ('block', 'example.org', '/en/1'),
       ('allow', 'com', '/fr/'),
       ('block', 'com', '/de/') AS rules(action, host, path)
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Apply the session tuning defaults and read an input Parquet table."""
    return apply_tuning_defaults(spark).read.parquet(join(data_dir, f"{table}.parquet"))


def byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary of 50,256 tokens."""
    return bpe.read_vocabulary(_tokenizer_file(tokenizer_dir, BYTE_BPE_FILE))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = byte_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as plain text, with its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = read_unigram_vocabulary(
        _tokenizer_file(tokenizer_dir, SCORED_PIECES_FILE)
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeats of 200 bytes or more and hash the remaining bytes."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count at Jaccard similarity >= 0.8."""
    joined = jaccard_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "class_id", "n_links", "class_size")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching URL rule and verdict."""
    verdicts = judge_urls(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's defect counts, nearest language profile distance and verdict."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs.select("doc_id", "text"), build_language_profiles(docs)
    ).drop("text")


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    """Check whether a row is in the 20% holdout set. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _digest_ids(id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.flatten().to_numpy().astype("<u4")
    ids_per_row = np.split(flat_ids, np.cumsum(id_lists.value_lengths().to_numpy()))[
        :-1
    ]
    return pa.array([sha256(ids).hexdigest() for ids in ids_per_row], pa.string())
