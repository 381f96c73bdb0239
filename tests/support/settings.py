"""Spark session configuration shared across tests."""

# Disable auto broadcast joins and partition coalescing so small tables are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}
