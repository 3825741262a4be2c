"""Test that executor loss between steps does not change operator output. Texts are synthetic."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from rentlens.llm.collocations import MiningConfig, mine_collocations
from rentlens.llm.sharding import ShardingConfig, assign_shards
from rentlens.llm.spelling import GroupingConfig, group_spellings
from tests.llm.corpus import make_documents, sort_rows, generate_prose
from tests.test_lost_executors import simulate_executor_loss

OPERATORS = {
    "sharding": partial(assign_shards, sharding=ShardingConfig(5)),
    "collocations": partial(mine_collocations, mining=MiningConfig(min_count=2)),
    "spelling": partial(
        group_spellings, grouping=GroupingConfig(min_length=4, dominance=2)
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_output_is_unchanged_after_losing_all_shuffle_data(
    spark, monkeypatch, operator
):
    docs_df = make_documents(
        spark, [(doc_id, generate_prose(doc_id, language="dd")) for doc_id in range(60)]
    )
    expected = sort_rows(operator(docs_df).collect())
    write_parquet = DataFrameWriter.parquet
    assert len(expected) > 20

    def write_then_simulate_executor_loss(*args, **kwargs):
        write_parquet(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_executor_loss)
    result_df = operator(docs_df.repartition(3))
    for _ in range(2):
        assert sort_rows(result_df.collect()) == expected
        simulate_executor_loss(spark)
