"""tasklens: task and time-tracking log analytics on Spark.

Every operator is a plain function ``DataFrame -> DataFrame`` over the logs of
many people at once.  Grouping is always by ``user_id`` so that each person
gets the answer they would get from their own log, while Spark partitions and
shuffles the work across the cluster.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
