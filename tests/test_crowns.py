"""Tests that histogram counts for a tree's wide upper levels are pre-aggregated across blocks."""

from tests.examples import to_vector_dataframe, make_classification_data
from tipoff.ml import groves
from tipoff.ml.blocks import CachedBlocks
from tipoff.ml.groves import TreeGroup
from tipoff.ml.row_sets import TrainingProblem, all_rows
from tipoff.ml.tree_nodes import SplitRule


def test_task_emits_each_histogram_cell_once_across_blocks(
    spark, configure, monkeypatch
):
    x, y = make_classification_data(400, 3)
    df = to_vector_dataframe(spark, (2 * x + 4).clip(0, 7).round(), y, partitions=1)
    rule = SplitRule(3, 3, False, 3, 0)
    tree_group = TreeGroup(
        [TrainingProblem(all_rows, range(3))], [(0, 0), (0, 1)], rule, True, 20
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with CachedBlocks(df, "features", "label", "row_no") as blocks:
        with blocks.mapped(
            lambda block: block._replace(features=block.features.astype("u1"))
        ) as binned:
            expected = tree_group.crown(binned)
            count_dfs = []
            original_map = binned.map
            monkeypatch.setattr(
                binned,
                "map",
                lambda *args: count_dfs.append(original_map(*args)) or count_dfs[-1],
            )
            monkeypatch.setattr(groves, "SUMMED_CELLS", 0)
            monkeypatch.setattr(groves, "CELLS_PER_TABLE", 1, raising=False)
            assert tree_group.crown(binned).tolist() == expected.tolist()
            assert (
                count_dfs[-1].count() == count_dfs[-1].select("cell").distinct().count()
            )
