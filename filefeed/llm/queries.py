"""Jobs over a folder of tables, one per operator of this package.

Each takes a session and the folder that holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, and returns a DataFrame over all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.llm import alignment, compression, jaccard, language, lattice, mixing, quality, repeats, templates, toxicity, warc, winnowing
from filefeed.llm.samples import remainder
from filefeed.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)))
    model = language.fit(docs.filter(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled ones."""
    held = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", held.alias("held_out"), "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held))
    return toxicity.score(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes fixed and learned quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.learn_rules(docs, _table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.with_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (quality.verdict(rules) == 0)).alias("kept"), quality.verdict(rules).alias("rule"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a similarity of 0.85 or more."""
    return jaccard.similar_groups(_table(spark, folder, "documents"), size=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in each document."""
    found = winnowing.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weights that even out sources, languages and topics, and the sample drawn by them."""
    return mixing.mix(materialize(mixing.with_topic(_table(spark, folder, "documents"), keep_text=False)), mixing.MARGINS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a WARC record, written and read back through the index."""
    index = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_records(index, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = templates.main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document, learned from six sevenths of them."""
    held = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False)).alias("held_out")
    return lattice.score(_table(spark, folder, "documents").select("doc_id", held, "text"), ~F.col("held_out"), lattice.load_pieces())


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, with corpus-wide pair counts.

    ``tokenizers`` is the folder of their files, by default that in ``TOKENIZER_DIR``.
    """
    at = tokenizers or os.environ["TOKENIZER_DIR"]
    first = alignment.load_byte_level(f"{at}/byte_bpe_50k.json")
    second = alignment.load_sentencepiece(f"{at}/piece_bpe_32k.model")
    found = alignment.align(_table(spark, folder, "documents").select("doc_id", "text"), first, second)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    saved = materialize(found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return alignment.count_links(saved, second).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def compressed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by its compressed sizes, learned from four fifths of the labelled ones."""
    held = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", held.alias("held_out"), "text")
    model = compression.fit(docs, _table(spark, folder, "labels").filter(~held))
    return compression.score(docs, model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
