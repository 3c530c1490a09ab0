"""filefeed: file-feed processing on Spark.

Every job treats files as rows of a DataFrame (one row per file: name, directory,
size, times, bytes, attributes) and composes plain ``DataFrame -> DataFrame``
operators: name parsing, filters, codecs, archives, bundling, chunked transfer,
delivery planning, notices, logs and streaming ingest.
"""

__version__ = "0.1.0"
