"""Helpers for inspecting a report's physical plans, including those of intermediate writes."""

from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def get_physical_plans(make_report):
    """Return the physical plan of each DataFrame the report writes, then that of its result."""
    written_dfs, get_writer = [], DataFrame.write.fget

    def record_write(df):
        written_dfs.append(df)
        return get_writer(df)

    with patch.object(DataFrame, "write", property(record_write)):
        result = make_report()
    return [
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, result]
    ]


def count_shuffle_rows(df):
    """Run the query and return the number of rows written by each shuffle, last shuffle first."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))
