"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed into one node. The chosen-path search uses small
sketches to group candidate nodes (see ``chosen_path``). Only the texts in those candidate groups
are compared to compute exact similarities (see ``tiles``).
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm import batches, chosen_path
from meterhouse.llm.chosen_path import Wave
from meterhouse.llm.components import connected_components
from meterhouse.llm.frames import (
    hint_shuffle_join,
    row_key,
    unique_column_name,
    text_or_empty,
    join_results,
)
from meterhouse.llm.shingles import shingle_sets
from meterhouse.llm.tiles import SimilarityVerifier
from meterhouse.schemas import quoted
from meterhouse.sources.scratch import Store, stored, working_tables

SET_SCHEMA = "digest binary, size long, sketch binary, paths array<long>"


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each connected component of linked rows is a duplicate class. Adds ``n_links`` (number of other
    rows linked to the row), ``class_id`` (lowest id in the class), ``class_size`` (its row count)
    and ``leads_class`` (whether the row is its representative). There are no false positives. A
    pair at the threshold is found with probability at least ``recall``, and more similar pairs are
    far less likely to be missed.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words is a
    single shingle, so null, empty and blank texts are duplicates of each other. Ids need not be
    unique, and null ids sort last. Rows with the same id and text are linked and share a result.
    """
    texts = _keyed_texts(docs, id_col, text_col)
    classes = _classify(
        texts, threshold, shingle_words, recall, SimilarityVerifier.all_links
    )
    return join_results(docs, row_key(id_col, text_col), hint_shuffle_join(classes))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the lowest id, per ``jaccard_join`` class. Columns are unchanged.

    The remaining columns break ties between rows with the same id and text. Links are not counted,
    so the cost of a large group of near-duplicates is linear in its size rather than quadratic.
    """
    texts = _keyed_texts(docs, id_col, text_col)
    classes = _classify(
        texts, threshold, shingle_words, recall, SimilarityVerifier.connecting_links
    )
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    representatives = classes.filter("leads_class").select(F.col("key").alias(key_col))
    tiebreak_cols = [quoted(name) for name in docs.columns if name != text_col]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(key_col, *tiebreak_cols))
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(hint_shuffle_join(representatives), key_col)
        .drop(key_col, rank_col)
    )


def _keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(row_key(id_col, text_col), id_col, text_or_empty(text_col))
    return texts.toDF("key", "id", "text")


def _classify(
    texts: DataFrame,
    threshold: float,
    width: int,
    recall: float,
    verify: Callable[[SimilarityVerifier, DataFrame], DataFrame],
) -> DataFrame:
    """Compute the ``jaccard_join`` result columns for each row ``key``."""
    if not (0 < threshold <= 1 and 0 < recall < 1 and width >= 1):
        raise ValueError(
            "needs 0 < threshold <= 1, 0 < recall < 1 and shingles of a word or more"
        )
    first_wave = Wave.planned(threshold, 1 - recall, seed=0)

    with working_tables(texts.sparkSession) as store:
        row_sketches = store(_sketch_shingle_sets(texts, width, first_wave))
        sets = store(_distinct_sets(row_sketches))
        nodes = sets.select("digest", "node")

        def get_sketch(wave: Wave) -> DataFrame:
            if wave == first_wave:
                return sets
            new_sketches = _sketch_shingle_sets(texts, width, wave).dropDuplicates(
                ["digest"]
            )
            return store(new_sketches.join(nodes, "digest"))

        groups = _candidate_groups(get_sketch, first_wave, 1 - recall, store).toDF(
            "node", "group"
        )
        candidates = groups.join(
            sets.select("node", "first.key", "size", "copies"), "node"
        )
        members = (
            texts.join(hint_shuffle_join(candidates), "key")
            .dropDuplicates(["key"])
            .drop("key", "id")
        )
        verified_links = verify(
            SimilarityVerifier(width, threshold, store), store(members)
        )
        classes = _assign_duplicate_classes(sets, verified_links, store)
        return stored(
            row_sketches.select("key", "digest")
            .distinct()
            .join(classes, "digest")
            .selectExpr(
                "key",
                "class_id",
                "class_size",
                "n_links",
                "key = leader AS leads_class",
            )
        )


def _sketch_shingle_sets(texts: DataFrame, width: int, wave: Wave) -> DataFrame:
    """Compute the ``digest``, ``size`` and sketch of each row's shingle set."""

    def sketch_batch(text_batch: pa.Array) -> pa.Array:
        sets = shingle_sets(text_batch, width)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return batches.make_struct_array(
            digest=digests, size=list(map(len, sets)), **wave.sketch(sets)
        )

    sketch_struct = batches.map_texts("text", lambda: sketch_batch, SET_SCHEMA)
    return texts.select("key", "id", sketch_struct.alias("set")).select(
        "key", "id", "set.*"
    )


def _distinct_sets(row_sketches: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per shingle set, with its ``first`` row and ``copies`` count.

    Node ids are nondeterministic, so materialize the result to keep them stable.
    """
    sets = row_sketches.groupBy("digest").agg(
        F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key")).alias("first"),
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("size", "sketch", "paths")],
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _candidate_groups(
    get_sketch: Callable[[Wave], DataFrame],
    wave: Wave,
    max_miss_prob: float,
    store: Store,
) -> DataFrame:
    """Search until the target recall is met and return each candidate node's ``component``."""
    links = []
    while True:
        wave_links, miss_prob = chosen_path.search(get_sketch(wave), wave, store)
        links.append(wave_links)
        if miss_prob <= max_miss_prob:
            return connected_components(reduce(DataFrame.unionByName, links), store)
        max_miss_prob /= miss_prob
        wave = Wave.planned(wave.threshold, max_miss_prob, wave.seed + 1)


def _assign_duplicate_classes(
    sets: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Compute ``n_links`` and the class id, size and ``leader`` row key for each ``digest``."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = store(
        sets.join(connected_components(links, store), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "copies",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    classes = labelled.groupBy("component").agg(
        F.min("first")["id"].alias("class_id"),
        F.min("first")["key"].alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    return labelled.select("digest", "n_links", "component").join(
        store(classes), "component"
    )
