"""Declared schemas of the feed tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampType)

from filefeed.session import ship_package


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, T, B, I = StringType(), LongType(), TimestampType(), BooleanType(), IntegerType()
SMAP = MapType(StringType(), StringType())

SCHEMAS: dict[str, StructType] = {
    "landed_files": _schema(
        ("file_id", L), ("feed", S), ("filename", S), ("path", S), ("absolute_path", S),
        ("size", L), ("modified_at", T), ("created_at", T), ("accessed_at", T),
        ("landed_at", T), ("owner", S), ("grp", S), ("permissions", S), ("mime_type", S),
        ("content", BinaryType()), ("attributes", SMAP)),
    "remote_listing": _schema(
        ("entry_id", L), ("host", S), ("dir", S), ("name", S), ("is_dir", B), ("is_link", B),
        ("size", L), ("modified_at", T), ("permissions", S), ("owner", S), ("grp", S),
        ("depth", I), ("listed_at", T)),
    "remote_files": _schema(("object_id", L), ("host", S), ("dir", S), ("name", S), ("content", BinaryType())),
    "fetch_orders": _schema(
        ("order_id", L), ("host", S), ("port", I), ("dir", S), ("name", S),
        ("completion", S), ("move_to", S), ("requested_at", T)),
    "transfer_events": _schema(
        ("event_id", L), ("file_id", L), ("full_path", S), ("event", S), ("outcome", S),
        ("event_at", T), ("uri", S)),
    "target_listing": _schema(
        ("dir", S), ("filename", S), ("is_dir", B), ("size", L), ("modified_at", T)),
    "file_chunks": _schema(
        ("transfer_id", L), ("filename", S), ("offset", L), ("length", L), ("total_size", L),
        ("bytes", BinaryType()), ("received_at", T)),
    "outbound_requests": _schema(
        ("request_id", L), ("file_id", L), ("method", S), ("body_format", S), ("url", S),
        ("params", SMAP), ("created_at", T)),
    "feed_config": _schema(
        ("feed", S), ("topic", S), ("structured", S), ("target_dir", S), ("conflict", S),
        ("max_files", I), ("create_dirs", B), ("bundle_mode", S), ("codec", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the feed tables under one folder: ``Tables(spark, root).landed_files``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
