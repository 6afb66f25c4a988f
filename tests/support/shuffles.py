"""Helpers for reading shuffle metrics from a query's executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame's query and return the total number of shuffle records written."""
    query = df.select("*")
    query.collect()
    return _sum_shuffle_records_written(query._jdf.queryExecution().executedPlan())


def _sum_shuffle_records_written(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _sum_shuffle_records_written(node.executedPlan())
    if name.endswith("QueryStage"):
        return _sum_shuffle_records_written(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        _sum_shuffle_records_written(node.children().apply(i))
        for i in range(node.children().size())
    )
