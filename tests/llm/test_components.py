import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.components import union_pairs, connected_components
from shelfcast.sources.records import create_dataframe
from tests.llm.graphs import reference_connected_components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_pairs_finds_smallest_reachable_node(edges):
    roots = np.arange(20)
    for batch in np.array_split(np.array(edges, np.int64).reshape(-1, 2), 2):
        union_pairs(roots, *batch.T)
    assert roots.tolist() == reference_connected_components(20, edges)


def test_chains_stars_and_cycles_resolve_to_smallest_node(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:60]
    star = nodes[60:380]
    cycle = nodes[380:390]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    actual = connected_components(
        create_dataframe(spark, edges, "node int, other int").repartition(3)
    )
    roots = enumerate(reference_connected_components(400, edges))
    assert sorted(actual.collect()) == [
        (node, root) for node, root in roots if node != root
    ]
