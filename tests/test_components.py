"""Connected components and the brand identities built on them."""

from __future__ import annotations

from varejo.operators import identity
from varejo.operators.components import connected_components


def test_components_of_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 4), (7, 7), (9, 3), (2, 1), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 4: 4, 5: 4, 7: 7}


def test_a_long_chain_of_ids_and_names_is_one_brand(spark):
    rows = [(i + d, f"brand {i:04}") for i in range(1, 1001) for d in (0, 1)] + [(None, "alone")]
    found = identity.resolve(spark.createDataFrame(rows, "ID_MARCA long, MARCA string")).collect()
    assert {r["brand_key"] for r in found if r["MARCA"] != "alone"} == {1}
    assert [r["brand_key"] for r in found if r["MARCA"] == "alone"] == [None]
