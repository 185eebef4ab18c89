import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from migration_lens.errors import InputError
from migration_lens.llm import jaccard_join, queries
from migration_lens.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_similarity_components,
)
from migration_lens.llm.token_groups import (
    SPLIT_FAMILY_FLAG,
    Columns,
    TokenSets,
    shared_cells,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    find_connected_components,
    generate_prose,
)
from tests.support import to_multiset, session_settings


def brute_force_clusters(rows, shingle_size, threshold):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(bool(words), len(words) - shingle_size + 1))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= Fraction(threshold)
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


def generate_near_duplicates(rng, num_clusters):
    """Generate clusters of texts, each a small edit of an earlier one, so many pairs are near the threshold."""
    texts = []
    shared_passage = generate_prose(rng, 25).split()
    for _ in range(num_clusters):
        cluster = [
            generate_prose(rng, rng.randrange(1, 50), 40).split()
            + shared_passage * rng.randrange(2)
        ]
        for _ in range(rng.randrange(14)):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(3)] = generate_prose(
                    rng, rng.randrange(3), 40
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def test_corpus_components_match_brute_force(spark, corpus, corpus_texts):
    assert to_multiset(queries.shingle_components(spark, corpus)) == to_multiset(
        brute_force_clusters(corpus_texts, 4, "0.85")
    )


@pytest.mark.parametrize(
    "width, threshold, members, column_bits", [(2, "0.8", 3, None), (3, "0.6", 1, 11)]
)
def test_matches_brute_force_with_small_groups(
    spark, monkeypatch, width, threshold, members, column_bits
):
    if column_bits:
        # Force hash collisions: with so few columns, most of them hold several tokens.
        few_columns = Columns(column_bits)
        monkeypatch.setattr(
            jaccard_join,
            "Columns",
            type("FewColumns", (), {"for_tokens": lambda count: few_columns}),
        )
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(random.Random(width), 120),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            -5,
        )
    )
    config = JaccardConfig(width, float(threshold), group_members=members)
    assert to_multiset(
        find_similarity_components(make_documents_df(spark, rows), config)
    ) == to_multiset(brute_force_clusters(rows, width, threshold))


def test_handles_clusters_spanning_batches_with_exact_duplicates(spark):
    texts = generate_near_duplicates(random.Random(7), 60)
    rows = list(enumerate([*texts, *texts[::3], *[None] * 60]))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        components = to_multiset(
            find_similarity_components(
                make_documents_df(spark, rows), JaccardConfig(3, 0.7)
            )
        )
    assert components == to_multiset(brute_force_clusters(rows, 3, "0.7"))


def test_shared_cells_returns_exactly_the_columns_in_multiple_groups():
    rng, columns = random.Random(3), Columns(36)
    batches, groups_by_column = [], defaultdict(set)
    for _ in range(5):
        token_sets = TokenSets.of(
            pa.array([generate_prose(rng, rng.randrange(40), 2000) for _ in range(30)]),
            1,
        )
        group_ids = np.array(
            rng.choices([0, 1, 2**31, 2**32 + 1, 2**47, SPLIT_FAMILY_FLAG | 1], k=30)
        )
        batches.append(columns.parcels(token_sets, group_ids))
        for column, group_id in zip(
            columns.of(token_sets.tokens), np.repeat(group_ids, token_sets.sizes)
        ):
            groups_by_column[column].add(group_id)
    table = pa.Table.from_batches(batches)
    actual = [
        shared_cells(table.filter(pc.field("bucket") == bucket))
        for bucket in pc.unique(table["bucket"])
    ]
    expected = {
        (column, group_id)
        for column, groups in groups_by_column.items()
        if len(groups) > 1
        for group_id in groups
    }
    assert set(to_multiset(pa.concat_tables(actual))) == expected


def test_exact_duplicates_do_not_increase_bucket_size():
    token_sets = TokenSets.of(pa.array(["one two three"] * 1000), 1)
    for group_ids in (np.zeros(1000, np.int64), np.arange(1000)):
        assert (
            sum(
                map(
                    len,
                    Columns(36).parcels(token_sets, group_ids)["columns"].to_pylist(),
                )
            )
            == 3 * 4
        )


def test_large_cluster_join_scales_linearly(spark, monkeypatch):
    candidate_counts = []
    original_open = jaccard_join._open
    monkeypatch.setattr(
        jaccard_join,
        "_open",
        lambda candidates_df, *args: candidate_counts.append(
            candidates_df.distinct().count()
        )
        or original_open(candidates_df, *args),
    )
    base_text = generate_prose(random.Random(1), 100)
    components_df = find_similarity_components(
        make_documents_df(spark, [(n, f"{base_text} {n}") for n in range(3000)]),
        JaccardConfig(group_members=8),
    )
    assert to_multiset(components_df.groupBy("component_id").count()) == to_multiset(
        [(0, 3000)]
    )
    assert sum(candidate_counts) <= 3000


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    first_text = generate_prose(rng, 60)
    second_text = generate_prose(rng, 60)
    long_text = generate_prose(rng, 300_000)
    retained_rows = [
        (1, first_text),
        (1, second_text),
        (None, "no id"),
        (5, None),
        (6, None),
        (7, ""),
        (8, long_text),
        (20, "a b c d e f g h"),
    ]
    duplicate_rows = [
        (1, first_text),
        (None, first_text),
        (3, second_text.upper() + " more"),
        (7, ""),
        (9, long_text[:-50]),
        (21, "a b c d e f g h i"),
    ]
    docs_df = make_documents_df(
        spark, retained_rows + duplicate_rows, "row", "size", "row_high", "first"
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, *["extra"] * 4) for row in retained_rows
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert find_similarity_components(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InputError):
        JaccardConfig(threshold=0)
