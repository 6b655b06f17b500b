"""Test the temporary Spark configuration overrides used by operators."""

import pyarrow as pa

from tests.comparison import collect_rows
from trailmart.llm.settings import small_arrow_batches


def test_arrow_batch_limit_applies_only_inside_context_manager(spark):
    def collect_batch_sizes() -> list[int]:
        texts_df = spark.range(20, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 1048576) AS text"
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return [size for (size,) in collect_rows(sizes_df)]

    with small_arrow_batches(spark):
        batch_sizes = collect_batch_sizes()
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5
    assert collect_batch_sizes() == [20]
