"""Test that AQE splits skewed partitions in hot-key joins when neither side can be broadcast."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.llm.corpora import SCHEMA, prose
from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.mixing import mix_to_targets
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import near_duplicate_groups

OPERATORS = {
    "lines": (dedup_lines, {"key"}),
    "passages": (remove_repeated_passages, {"anchor", "digest"}),
    "simhash": (near_duplicate_groups, {"fingerprint"}),
    "mixing": (
        lambda docs: mix_to_targets(docs, {"source": 0.5}, 0.5, max_sweeps=1),
        {"cell"},
    ),
    "sharding": (lambda docs: assign_shards(docs, 24), {"stratum"}),
}


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Build a skewed corpus in which a third of the documents share the same text and source."""
    path = str(tmp_path_factory.mktemp("lopsided") / "documents")
    seeds = {doc_id: doc_id if doc_id % 3 else 0 for doc_id in range(4500)}
    rows = [
        (doc_id, prose(seed, 90), "en", f"site {seed}", 0)
        for doc_id, seed in seeds.items()
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


def get_skew_join_keys(df: DataFrame) -> list[str]:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Join\(skew=true\) \[(\w+)#", plan)


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_keys_trigger_skew_join_optimization(
    lopsided, configure, monkeypatch, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    skew_join_keys = set()
    original_write = DataFrameWriter.parquet

    def record_keys_and_write(writer, *args, **kwargs):
        skew_join_keys.update(get_skew_join_keys(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_keys_and_write)
    operator, hot_keys = OPERATORS[name]
    skew_join_keys.update(get_skew_join_keys(operator(lopsided)))
    assert hot_keys <= skew_join_keys
