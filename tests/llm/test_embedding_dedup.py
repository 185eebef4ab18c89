import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from migration_lens.llm import embedding_dedup, queries
from migration_lens.llm.embedding_dedup import IndexSettings, find_near_duplicates
from migration_lens.llm.product_quantiser import ProductQuantiser
from tests.llm.support import find_connected_components
from tests.support import to_multiset, make_df

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows):
    ids, vectors, labels = zip(*rows)
    vectors = unit(np.array(vectors, np.float32).astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(degree), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_corpus_components_match_brute_force(spark, corpus):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/embeddings.parquet").to_pylist()
    ]
    assert to_multiset(queries.embedding_components(spark, corpus)) == to_multiset(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize(
    "dimensions, settings",
    [
        (64, IndexSettings()),
        (5, IndexSettings(lists=40, sample_rows=60, tile_rows=50)),
        (16, IndexSettings(lists=3, tile_rows=12)),
    ],
)
def test_full_recall_across_inverted_lists_and_tiles(spark, dimensions, settings):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(150, dimensions)))[
        np.maximum(0, rng.integers(-75, 150, 1500))
    ]
    vectors = centres + rng.normal(size=centres.shape) * 0.14 / math.sqrt(dimensions)
    vectors = np.concatenate(
        [vectors * rng.uniform(0.1, 9, (1500, 1)), np.repeat(vectors[:20], 4, axis=0)]
    )
    rows = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.tolist(),
            rng.integers(2, size=1580).tolist(),
        )
    )
    expected = brute_force_dedup(rows)
    assert sum(row[1] for row in expected) > 20_000
    assert to_multiset(
        find_near_duplicates(
            make_df(spark, SCHEMA, rows).repartition(3), 0.98, settings
        )
    ) == to_multiset(expected)


def test_pq_codes_prune_most_pairs():
    points = unit(np.random.default_rng(2).normal(size=(3000, 64))).astype(np.float32)
    index = ProductQuantiser.fit(points[:2000], lists=1)
    codes, errors = index.encode(points[2000:], np.zeros(1000, int))
    candidate_mask = index.candidates(
        points[2000:], np.zeros(1000, int), codes, errors, radius=0.2
    )
    assert (
        codes.shape == (1000, 8)
        and candidate_mask.diagonal().all()
        and candidate_mask.mean() < 0.01
    )


def test_list_count_scales_with_dataset_and_only_candidate_vectors_are_reshuffled(
    spark, monkeypatch
):
    original_screen = embedding_dedup._screen
    stats = {}

    def screen_spy(tiles, quantiser, *args):
        candidates_df = original_screen(tiles, quantiser, *args)
        stats.update(
            tiles.selectExpr("count(vector) AS vectors", "count(codes) AS visits")
            .first()
            .asDict()
        )
        stats.update(
            lists=len(quantiser.value["centroids"]), fetched=candidates_df.count()
        )
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_screen", screen_spy)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4900, 64))
    vectors[:50] = vectors[50:100] + rng.normal(size=(50, 64)) * 0.2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicates(
        make_df(spark, SCHEMA, rows), settings=IndexSettings(sample_rows=1000)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows))
    assert (
        (stats["lists"], stats["vectors"]) == (70, 4900)
        and stats["visits"] > 4 * 4900
        and stats["fetched"] < 490
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (7, [3e38, -0.0]),
        (None, [1e-40, 0.0]),
    ]
    higher_dim_rows = [(8, [0.0] * 20 + [1.0], 1), (9, [0.0] * 20 + [2.0], 1)]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons, 10)),
        *((*row, 1) for row in duplicates),
        *higher_dim_rows,
    ]
    colliding_columns = {name: F.lit("extra") for name in ("node", "vector", "kept")}
    assert to_multiset(
        find_near_duplicates(
            make_df(spark, SCHEMA, rows).withColumns(colliding_columns)
        )
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))),
            *((vec_id, 3, 5, vec_id == 5) for vec_id, _ in duplicates),
            *((vec_id, 1, 8, vec_id == 8) for vec_id in (8, 9)),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_df(spark, SCHEMA, [])).collect() == []


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1),
        (2, [1.0, 1.0, 1.0, 1.0], 1),
        (3, [1.0, -1.0, -1.0, -1.0001], 1),
    ]
    result_df = find_near_duplicates(make_df(spark, SCHEMA, rows), min_cosine=0.5)
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )
