import pytest

from staygrade.llm.components import connected_components
from tests.llm.support import make_documents_df, sort_rows, tuples


@pytest.mark.parametrize(
    "limit", [1000, 64, 0], ids=["broadcast", "screened", "salted"]
)
def test_resolves_star_with_non_root_centre_for_each_join_strategy(spark, limit):
    star_edges = [(50, leaf) for leaf in range(100, 400)]
    edges = [*star_edges, (3, 50), (7, 8), (8, 7), (9, 9), (None, 7)]
    components_df = connected_components(
        make_documents_df(spark, edges, "a long, b long"), limit
    )
    assert tuples(components_df) == sort_rows(
        [(8, 7), (50, 3), *((leaf, 3) for _, leaf in star_edges)]
    )
