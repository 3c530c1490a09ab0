"""Node-to-node transfer jobs: cut files into pieces, carry them through a table,
rebuild them, check piece coverage, and write the rebuilt files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filefeed.operators.chunks import integrity, reassemble, split_chunks
from filefeed.operators.dedupe import one_per_file
from filefeed.plans.delivery import WRITE_RESULT
from filefeed.session import fresh_dir, ship_package
from filefeed.sinks.files import filesystem, write_atomic
from filefeed.sources.tables import Tables


def split_into_chunks(spark: SparkSession, tables_dir: str, chunk_size: int | None = None) -> DataFrame:
    """Each file cut into tenths (at least one byte each; one empty piece for an empty file),
    or into pieces of a fixed ``chunk_size``."""
    files = one_per_file(Tables(spark, tables_dir).landed_files.select("file_id", "content", "landed_at"))
    return split_chunks(files, chunk_size=chunk_size).select("file_id", "offset", "length", "total_size", F.md5("bytes").alias("md5"))


def chunk_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each transfer's received pieces cover its file: repeats, conflicts, missing bytes."""
    return integrity(Tables(spark, tables_dir).file_chunks)


def _writer(out_root: str):
    def write(batches):
        fs, root = filesystem(out_root)
        for pdf in batches:
            status = []
            for path, content in zip(pdf["target_path"], pdf["content"]):
                try:
                    write_atomic(fs, f"{root}/{path}", bytes(content))
                    status.append("written")
                except Exception as exc:
                    status.append(f"error: {type(exc).__name__}: {exc}")
            yield pd.DataFrame({"target_path": pdf["target_path"], "status": status})
    return write


def write_rebuilt(rebuilt: DataFrame, out_root: str, name_col: str = "filename",
                  key: str = "transfer_id") -> DataFrame:
    """Write each successful file under its name; when names repeat, the largest key wins."""
    ship_package(rebuilt.sparkSession)
    complete = rebuilt.where(F.col("route") == "success")
    # Repeated names are few and found without the bytes, which then stay where they are.
    later = F.max(key).over(Window.partitionBy(name_col))
    replaced = complete.select(key, name_col, later.alias("_last")).where(F.col(key) < F.col("_last")).select(key)
    final = complete.join(replaced, key, "left_anti").select(F.col(name_col).alias("target_path"), "content")
    return final.mapInPandas(_writer(out_root), WRITE_RESULT)


def receive_chunked_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every sent file from its pieces and write the complete ones."""
    out = out_dir or fresh_dir(spark, "received")
    rebuilt = reassemble(Tables(spark, tables_dir).file_chunks)
    rebuilt.write.mode("errorifexists").parquet(f"{out}/rebuilt")
    stored = spark.read.parquet(f"{out}/rebuilt")
    write_rebuilt(stored, f"{out}/files").write.mode("errorifexists").parquet(f"{out}/_written")
    return stored.select("transfer_id", "filename", "route",
                         F.octet_length("content").cast("long").alias("size"), F.md5("content").alias("md5"))


def transfer_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut every file into pieces, carry them through an intermediate table, rebuild them
    from that table alone, write them, and compare with the source bytes."""
    out = out_dir or fresh_dir(spark, "round_trip")
    files = one_per_file(Tables(spark, tables_dir).landed_files.select("file_id", "filename", "content",
                                                                          "landed_at"))
    pieces = split_chunks(files.drop("landed_at"))
    pieces.write.mode("errorifexists").parquet(f"{out}/pieces")
    carried = spark.read.parquet(f"{out}/pieces")
    rebuilt = reassemble(carried, key="file_id")
    counts = carried.groupBy("file_id").agg(F.count("*").alias("pieces"))
    rebuilt.write.mode("errorifexists").parquet(f"{out}/rebuilt")
    stored = spark.read.parquet(f"{out}/rebuilt")
    write_rebuilt(stored.withColumn("filename", F.concat(F.col("file_id").cast("string"), F.lit("/"), "filename")),
                  f"{out}/files", key="file_id").write.mode("errorifexists").parquet(f"{out}/_written")
    # Compared by digest, so neither side's bytes are shuffled.
    landed = Tables(spark, tables_dir).landed_files.select("file_id", "landed_at", F.sha2("content", 256).alias("_source"))
    rows = stored.select("file_id", "route", F.octet_length("content").cast("long").alias("size"), F.md5("content").alias("md5"),
                         F.sha2("content", 256).alias("_copy"))
    ok = (F.col("route") == "success") & (F.col("_copy") == F.col("_source"))
    return rows.join(one_per_file(landed), "file_id").join(counts, "file_id").select(
        "file_id", "pieces", F.when(ok, "success").otherwise("failure").alias("route"), "size", "md5")
