from __future__ import annotations

import random
from itertools import pairwise

from habitscope.llm.components import connected_components
from tests.frames import create_df
from tests.llm.corpus import find_connected_components


def test_finds_path_and_star_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    edges = [*pairwise(nodes[:30]), *((nodes[30], leaf) for leaf in nodes[31:100])]
    edges += zip(nodes[100::2], nodes[101::2])
    degenerate_edges = [edges[0], edges[0][::-1], (7, 7), (None, 7)]
    edges_df = create_df(spark, edges + degenerate_edges, a="bigint", b="bigint")
    actual = connected_components(edges_df, links_per_task=40).collect()
    expected = find_connected_components(nodes, edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(create_df(spark, [], a="bigint", b="bigint")).collect()
        == []
    )
