import math

import numpy as np
import pytest

from clickmill.llm import cover_tree, embedding_dedup
from clickmill.llm.embedding_dedup import find_near_duplicates, find_similar_pairs
from tests.comparison import get_physical_plan
from tests.llm.corpora import find_connected_components, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 6,
    [None, *[1.0] * 5],
    [math.nan] * 6,
    [math.inf] * 6,
]


def clustered(seed, count, dimensions):
    """Generate vectors in clusters of varying spread, from near-duplicates to unrelated vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dimensions))
    cluster_ids = rng.integers(8, size=count)
    spreads = np.array([1e-9, 1e-3, 0.05, 0.2, 0.3, 0.5, 1, 5])[cluster_ids, None]
    return centres[cluster_ids] + spreads * rng.normal(size=(count, dimensions))


def planted(vectors):
    order, nodes = cover_tree.build_tree(vectors)
    return cover_tree.CoverTree(vectors[order], nodes)


def cosine_similarity(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def linked_rows(vectors):
    valid = {
        i: np.array([v])
        for i, v in enumerate(vectors)
        if not any(v is invalid for invalid in INVALID_EMBEDDINGS)
    }
    pairs = (
        (a, b)
        for a in valid
        for b in valid
        if a != b and valid[a].shape == valid[b].shape
    )
    return [
        (a, b) for a, b in pairs if cosine_similarity(valid[a], valid[b])[0, 0] >= 0.9
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = planted(clustered(0, 400, 4))
    points = cover_tree.normalize_vectors(tree.vectors)
    for node in np.flatnonzero(tree.radius >= cover_tree.MIN_RADIUS):
        children = tree.below(np.array([node]))
        assert tree.start[children[0]] == tree.start[node]
        assert tree.size[children].sum() == tree.size[node]
        scale = 2.0 ** math.floor(math.log2(0.999 * tree.radius[node]))
        centres = points[tree.start[children]]
        distances = np.linalg.norm(centres - centres[:, None], axis=2) + 9 * np.eye(
            len(centres)
        )
        assert (
            tree.radius[children].max() <= scale * 1.0001
            and distances.min() >= scale * 0.9999
        )


@pytest.mark.parametrize("dimensions", [1, 3, 64])
@pytest.mark.parametrize("threshold", [-0.3, 0.9, 0.999999])
def test_traversal_covers_every_similar_pair_exactly_once(
    dimensions, threshold, monkeypatch
):
    monkeypatch.setattr(cover_tree, "TILE_PAIRS", 500)
    left, right = map(planted, np.split(clustered(dimensions, 500, dimensions), [200]))
    pair_counts = np.zeros((200, 300), int)
    for nodes in cover_tree.find_linked_node_pairs(left, right, threshold):
        for a, b in zip(*nodes):
            pair_counts[left.start[a] :, right.start[b] :][
                : left.size[a], : right.size[b]
            ] += 1
    assert (
        pair_counts == (cosine_similarity(left.vectors, right.vectors) >= threshold)
    ).all()


def test_near_duplicate_cluster_yields_one_node_pair_and_distant_cluster_is_pruned():
    cluster = 1 + np.random.default_rng(0).normal(size=(2000, 16)) / 100
    tree = planted(cluster)
    distant_tree = planted(-cluster)
    assert [
        len(left_nodes)
        for left_nodes, _ in cover_tree.find_linked_node_pairs(tree, tree, 0.9)
    ] == [1]
    assert not list(cover_tree.find_linked_node_pairs(tree, distant_tree, 0.9))


def test_counts_components_and_pairs_match_brute_force(table):
    base_vectors = clustered(1, 220, 6).tolist()
    vectors = [
        *base_vectors,
        *[base_vectors[0]] * 60,
        *INVALID_EMBEDDINGS,
        *INVALID_EMBEDDINGS,
        [1.0, 2.0],
        [2.0, 4.1],
    ]
    ids = np.random.default_rng(2).permutation(len(vectors)).tolist()
    df = with_clashing_columns(table(zip(ids, vectors), VECTOR_SCHEMA))
    edges = linked_rows(vectors)
    roots = find_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    degrees = np.bincount([a for a, _ in edges], minlength=len(ids))
    expected = [
        (id_, n, roots[id_], id_ == roots[id_]) for id_, n in zip(ids, degrees.tolist())
    ]
    assert sorted(find_near_duplicates(df, block_vectors=16).collect()) == sorted(
        expected
    )

    pairs, members = find_similar_pairs(df, block_vectors=64)
    assert "NestedLoop" not in get_physical_plan(
        pairs
    ) and "Cartesian" not in get_physical_plan(pairs)
    canonical_ids = dict(members.collect())
    distinct_pairs = {(canonical_ids[ids[a]], canonical_ids[ids[b]]) for a, b in edges}
    assert sorted(pairs.collect()) == sorted((a, b) for a, b in distinct_pairs if a < b)


@pytest.mark.parametrize("band_bytes", [1, 3000])
def test_small_bands_emit_every_pair_once(table, band_bytes, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BAND_BYTES", band_bytes)
    vectors = [*clustered(3, 160, 6).tolist(), *clustered(4, 40, 3).tolist()]
    pairs, _ = find_similar_pairs(
        table(enumerate(vectors), VECTOR_SCHEMA), block_vectors=12
    )
    assert sorted(pairs.collect()) == [(a, b) for a, b in linked_rows(vectors) if a < b]


def test_handles_threshold_ties_extreme_magnitudes_duplicate_rows_and_null_keys(table):
    rows = [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [8.99999999, -3, -3, -1])]
    rows += [(4, [0, 0, 0, -1e300]), (4, [0, 0, 0, -1e300]), (5, [0, 0, 0, -1e-300])]
    result = find_near_duplicates(
        table([*rows, (None, [1.0, 0, 0, 0])], VECTOR_SCHEMA)
    ).collect()
    assert sorted(result, key=lambda row: row.vec_id or 0) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (5, 2, 4, False),
    ]


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicates(table([], VECTOR_SCHEMA)).collect() == []
