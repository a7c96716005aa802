"""Measure the shuffle volume of a query plan."""

from pyspark.sql import DataFrame

from matside.session import session_settings


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame with auto-broadcast joins and AQE disabled and return the total shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(df.sparkSession, settings):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
