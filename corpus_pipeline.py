"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and
``sf_dir`` is the directory of input tables, which includes the labels and the benchmark.
All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import bpe
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.jaccard import drop_near_duplicates
from meterhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    byte_vocabulary,
    read_table,
    toxicity_model,
)
from meterhouse.llm.repeats import find_repeats
from meterhouse.llm.toxicity import score_toxicity
from meterhouse.sources.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Null and empty texts are kept."""
    scored = score_toxicity(_wrap_documents(docs), toxicity_model(spark, sf_dir))
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs more than once.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain.
    All other documents are unchanged, including those with null or empty text.
    """
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    trimmed_doc = F.col("document")
    for name in updates.keys() & docs.columns:
        trimmed_doc = trimmed_doc.withField(
            name, updates[name].cast(docs.schema[name].dataType)
        )
    is_unchanged = F.col("n_removed") == 0
    doc_array = F.when(is_unchanged, F.array("document")).when(
        F.col("kept_text").rlike(r"\S"), F.array(trimmed_doc)
    )
    # Inline an array of zero or one documents; a filter would evaluate the passage removal twice.
    return find_repeats(_wrap_documents(docs)).select(F.inline(doc_array))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    flagged = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether decoding restores its text."""
    encoded = bpe.encode_and_verify(docs.select("doc_id", "text"), byte_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trips")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize the documents in ``sf_dir``.

    Intermediate results are materialised in the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a ``document`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
