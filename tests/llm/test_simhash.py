import itertools
import random

import pytest
import xxhash

from clickmill.llm import simhash
from clickmill.operators import joins
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_text,
    with_clashing_columns,
    words_of,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def expected_rows(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(fingerprints, 2)
        if distance(x, y) <= 2
    ]
    component_ids = find_connected_components(dict(fingerprints), edges)
    return sorted(
        (doc_id, value, component_ids[doc_id]) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_components_match_brute_force(documents, configure, broadcast_bytes):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    rng = random.Random(0)
    originals = [generate_text(rng, 600) for _ in range(4)]
    edited = [
        f"{text} {generate_text(rng, i % 9)}" for text in originals for i in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        *[originals[0].upper()] * 40,
        "a b c d",
        generate_text(rng, 60_000),
    ]
    rows = [*enumerate(texts), (9, texts[9])]
    expected = expected_rows(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    result_df = simhash.near_duplicates(
        with_clashing_columns(documents(rows)), crowd_size=4
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    ("limit", "crowd_size"), [(0, 9), (1, 9), (2, 999), (2, 6), (3, 6), (4, 30)]
)
def test_edges_respect_hamming_limit_and_connect_all_close_fingerprints(
    table, limit, crowd_size
):
    rng = random.Random(limit)
    cluster_centers = [rng.getrandbits(64) for _ in range(12)]
    bit_flips = (
        rng.sample([0, 1, 7, 20, 21, 31, 32, 33, 42, 50, 62, 63], i % 6)
        for i in range(300)
    )
    fingerprints = {
        to_signed_int64(rng.choice(cluster_centers) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    close_pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*pair) <= limit
    ]
    fingerprints_df = table([(value,) for value in fingerprints], "fingerprint bigint")
    edges = simhash.link_fingerprints(fingerprints_df, limit, crowd_size).collect()
    assert all(0 < distance(*edge) <= limit for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    documents, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    originals = [(3, "A b  c"), (7, "d"), (7, "other"), (8, None), (None, "x")]
    duplicates = [
        (5, "a b c"),
        *[originals[0]] * 30,
        (7, "D"),
        (9, ""),
        (None, "x"),
        (None, "other"),
    ]
    docs_df = with_clashing_columns(documents(duplicates + originals))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [
        (row.doc_id, row.text and row.text.replace("D", "d"))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=repr) == originals


def test_null_key_is_linked_but_not_chosen_as_component_id(documents):
    rows = simhash.near_duplicates(
        documents([(None, "a"), (4, "a"), (None, "b")])
    ).collect()
    assert {(row.doc_id, row.component_id) for row in rows} == {
        (None, 4),
        (4, 4),
        (None, None),
    }


def test_deduplication_handles_empty_input(documents):
    assert simhash.drop_near_duplicates(documents([])).collect() == []


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of every DataFrame that is given a broadcast hint."""
    row_counts = []
    original_broadcast = joins.F.broadcast

    def record_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(joins.F, "broadcast", record_broadcast)
    return row_counts


@pytest.fixture
def many_pairs(spark):
    return spark.range(200_000).selectExpr("id AS doc_id", "string(id div 2) AS text")


def test_large_component_mapping_is_not_broadcast(many_pairs, broadcast_rows):
    result_df = simhash.near_duplicates(many_pairs)
    assert result_df.filter("component_id = doc_id - doc_id % 2").count() == 200_000
    assert max(broadcast_rows) < 20_000


def test_large_duplicate_set_is_dropped_without_broadcast(many_pairs, broadcast_rows):
    deduplicated_df = simhash.drop_near_duplicates(many_pairs)
    assert deduplicated_df.selectExpr("count(*)", "max(doc_id % 2)").first() == (
        100_000,
        0,
    )
    assert max(broadcast_rows) < 20_000
