"""Tests that the Jaccard join finds the same edges and clusters as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm import chosen_path, queries, tiles
from meterhouse.llm.chosen_path import Wave
from meterhouse.llm.components import connected_components
from meterhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from meterhouse.sources.scratch import stored
from tests.comparison import values
from tests.llm.samples import documents, collect_by_doc_id, generate_text, read_texts

RESULT_COLUMNS = ("class_id", "n_links", "class_size")


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts, threshold=0.8):
    word_lists = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in word_lists
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]
    degrees = np.bincount(
        np.array(edges, int).ravel(), minlength=len(shingles)
    ).tolist()
    labels = label_connected_components(len(shingles), edges)
    return [
        (label, degree, labels.count(label)) for label, degree in zip(labels, degrees)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force_on_stored_documents(spark, small_dir):
    result = collect_by_doc_id(
        queries.near_duplicate_classes(spark, small_dir), *RESULT_COLUMNS
    )
    assert result == brute_force_clusters(read_texts(small_dir))


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = [f"w{n}" for n in range(400)]
    at_threshold = ["a b c d e f g h", "A  b c d e f g h\ni"]
    below_threshold = ["k l m n o p q", "k l m n o p q r"]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts = [
        *at_threshold,
        *below_threshold,
        None,
        "",
        " \n",
        "two words",
        "Two Words",
        "words two",
        *chain,
    ]
    result = collect_by_doc_id(jaccard_join(documents(spark, texts)), *RESULT_COLUMNS)
    assert result == brute_force_clusters(texts)
    assert result[:5] == [(0, 1, 2), (0, 1, 2), (2, 0, 1), (3, 0, 1), (4, 2, 3)]


@pytest.fixture
def small_limits(monkeypatch):
    """Lower limits so a few hundred documents trigger deep recursion, extra waves and many tiles."""
    monkeypatch.setattr(chosen_path, "BRUTE_FORCE_SETS", 40)
    monkeypatch.setattr(chosen_path, "PLANNED_DEPTH", 1)
    monkeypatch.setattr(tiles, "MAX_BLOCK_SETS", 16)


@pytest.fixture(scope="module")
def crowded_texts():
    rng = random.Random(1)
    template = generate_text(1, 150)
    boilerplate = generate_text(2, 40)
    near_duplicates = [
        apply_random_edits(template, rng.randint(1, 4), rng) for _ in range(150)
    ]
    with_boilerplate = [f"{boilerplate} {generate_text(n, 60)}" for n in range(10, 160)]
    with_suffix = [f"{text} end" for text in with_boilerplate[:20]]
    return near_duplicates + near_duplicates[:1] * 100 + with_boilerplate + with_suffix


def test_large_clusters_and_shared_boilerplate(spark, small_limits, crowded_texts):
    result = collect_by_doc_id(
        jaccard_join(documents(spark, crowded_texts)), *RESULT_COLUMNS
    )
    assert result == brute_force_clusters(crowded_texts)


def test_deduplication_matches_brute_force_on_large_clusters(
    spark, monkeypatch, crowded_texts
):
    monkeypatch.setattr(tiles, "MAX_BLOCK_SETS", 8)
    retained_ids = values(
        drop_near_duplicates(documents(spark, crowded_texts)), "doc_id"
    )
    assert retained_ids == sorted(
        {class_id for class_id, _, _ in brute_force_clusters(crowded_texts)}
    )


def test_meets_target_recall_for_pairs_at_threshold(spark):
    tokens = np.random.default_rng(3).integers(
        1 << 64, size=(1500, 50), dtype=np.uint64
    )
    token_sets = [subset for union in tokens for subset in (union[:45], union[5:])]
    wave = Wave.planned(0.8, miss_chance=0.01, seed=0)
    sketches_df = spark.createDataFrame(
        pa.table({"node": range(len(token_sets)), **wave.sketch(token_sets)})
    )
    edges_df, miss_probability = chosen_path.search(sketches_df, wave, stored)
    matched_pairs = set(values(edges_df, "other", "node"))
    assert matched_pairs <= {(node, node + 1) for node in range(0, len(token_sets), 2)}
    assert 1 - len(matched_pairs) / len(tokens) <= 0.01 and miss_probability <= 0.01


def test_link_counts_include_each_duplicate_row_once(spark):
    text = generate_text(1, 60)
    joined_df = jaccard_join(
        documents(spark, [text] * 3 + [f"{text} more"] * 2, [1, 1, 1, 2, 2])
    )
    assert collect_by_doc_id(joined_df, *RESULT_COLUMNS) == [(1, 4, 5)] * 5


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (7, text_a, "b"),
        (7, text_a, "a"),
        (7, text_a, "a"),
        (None, text_a, "c"),
        (9, f"{text_a} more", "d"),
    ]
    rows += [(7, text_b, None), (None, text_c, "e"), (None, text_c, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    deduplicated_df = drop_near_duplicates(docs)
    assert set(deduplicated_df.collect()) == {
        (7, text_a, "a"),
        (7, text_b, None),
        (None, text_c, "e"),
    }
    assert deduplicated_df.count() == 3


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, node) for node in range(200, 400))]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(200)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long"), stored
    )
    labels = label_connected_components(700, edges)
    connected_nodes = sorted({n for edge in edges for n in edge})
    assert values(components_df, "node", "component") == [
        (node, labels[node]) for node in connected_nodes
    ]
