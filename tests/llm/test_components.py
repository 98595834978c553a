import random
from pathlib import Path

import pytest

from caretrail.llm.components import connected_components
from caretrail.llm.tables import ScratchDir
from tests.llm.texts import find_connected_components


def test_components_match_union_find_on_chain_star_and_random_graphs(spark, frame):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1064), 64)
    edges = [*zip(chain, chain[1:]), *((2500, leaf) for leaf in range(2000, 2600))]
    edges += [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchDir(spark) as scratch:
        edges_df = frame(
            "x long, y long",
            [*edges, *edges[:9], (None, 3), (7000, None), (7001, 7001)],
        )
        actual = sorted(connected_components(edges_df, scratch).collect())
    assert actual == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )


def test_scratch_tables_are_deleted_when_context_exits_with_error(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with pytest.raises(ZeroDivisionError), ScratchDir(spark) as scratch:
        file, *_ = scratch.table(spark.range(3)).inputFiles()
        assert checkpoint_dir in file
        raise ZeroDivisionError
    assert not Path(file.removeprefix("file://")).exists()
