"""Message sink: Kafka topics per cluster, or Parquet folders standing in for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings every cluster gets: acknowledged by all replicas, 3 retries,
# 16 KiB batches, 1 ms linger, 100 MiB requests and a 32 MiB buffer.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.max.request.size": "104857600",
    "kafka.buffer.memory": "33554432",
}


def publish(messages: DataFrame, out_dir: str, sink_format: str = "parquet",
            options: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Write ``cluster, topic, key, value`` rows to each cluster's sink and return what was written.

    Kafka: ``options[cluster]`` must hold ``kafka.bootstrap.servers``; a send error
    fails the write and so the job. Parquet: each cluster is a folder under
    ``out_dir``, and the returned frame is read back from it.
    """
    if sink_format == "kafka":
        if not options:
            raise ValueError("kafka sink needs options per cluster (kafka.bootstrap.servers)")
        unknown = [r[0] for r in messages.where(~F.coalesce(F.col("cluster").isin(list(options)), F.lit(False)))
                   .select("cluster").distinct().limit(10).collect()]
        if unknown:
            raise ValueError(f"no kafka options for clusters {unknown}; nothing was sent")
        for cluster, opts in options.items():
            (messages.where(F.col("cluster") == cluster)
             .select("topic", F.col("key").cast("binary").alias("key"), "value")
             .write.format("kafka").options(**{**PRODUCER_OPTIONS, **opts}).save())
        return messages
    messages.write.mode("errorifexists").partitionBy("cluster").format(sink_format).save(out_dir)
    return messages.sparkSession.read.format(sink_format).schema(messages.schema).load(out_dir)
