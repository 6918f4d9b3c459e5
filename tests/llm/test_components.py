import random

from clickmill.llm import components as module
from clickmill.llm.components import connected_components
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from tests.llm.corpora import find_connected_components

EDGE_SCHEMA = "a bigint, b bigint"


def test_finds_chain_and_star_components_with_small_batches(
    table, configure, monkeypatch
):
    monkeypatch.setattr(module, "LINKS_PER_CONTRACTION", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    configure(BROADCAST_LIMIT_KEY, 0)
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 501),
    ]
    random.Random(1).shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(table(edges, EDGE_SCHEMA)).collect()
    assert sorted(result) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_ignores_self_loops_duplicate_edges_and_nulls(table):
    edges = table(
        [(1, 1), (2, None), (None, None), (4, 3), (3, 4), (4, 3)], EDGE_SCHEMA
    )
    assert connected_components(edges).collect() == [(4, 3)]
    assert connected_components(edges.limit(0)).collect() == []
