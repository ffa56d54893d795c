"""The text operators as jobs over one folder of input tables.

Each function takes ``(spark, input_dir)`` and returns one result for its whole
table, with long outputs (ids, texts) given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella.llm import bpe, packing, warc
from huella.llm.languages import languages_of
from huella.llm.neardup import near_duplicates
from huella.llm.resampling import importance_sample
from huella.llm.rules import quality_rules
from huella.llm.search import top_products
from huella.llm.suffixes import removal_digests
from huella.llm.tables import scratch_path
from huella.llm.toxicity import toxicity_scores
from huella.llm.whitening import whitened
from huella.llm.windows import remove_repeated_windows


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents in sequences of at most 1,024 byte-level BPE tokens, each
    document closed by token 2: one row for each piece and its place."""
    pieces = packing.token_pieces(_table(spark, input_dir, "documents"),
                                  _tokenizer("byte_bpe_50k.json"), 1024, 2, with_ids=False)
    return packing.pack(pieces, 1024)


def word_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Token count of every document under the lower-case word BPE, with digests
    of its ids and of the text they decode to."""
    return bpe.encoding_digests(_table(spark, input_dir, "documents"),
                                _tokenizer("word_bpe_49k.json"))


def toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    return toxicity_scores(_table(spark, input_dir, "documents"),
                           _table(spark, input_dir, "labels"))


def quality_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Importance weight of every document and whether the quality sample keeps it."""
    return importance_sample(_table(spark, input_dir, "documents"),
                             _table(spark, input_dir, "labels"))


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_rules(_table(spark, input_dir, "documents"),
                         _table(spark, input_dir, "labels"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _table(spark, input_dir, "embeddings")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    folder = scratch_path(spark, "archive")
    manifest = warc.write_archive(_table(spark, input_dir, "pages"), folder)
    return warc.read_archive(manifest, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The near-duplicate group of every document; its smallest id is kept."""
    return near_duplicates(_table(spark, input_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def repeated_bytes_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    return removal_digests(_table(spark, input_dir, "documents"))


def repeated_windows_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier ones."""
    return remove_repeated_windows(_table(spark, input_dir, "documents"), digest=True)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    return languages_of(_table(spark, input_dir, "documents"))


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every embedding on the eight principal axes of all, scaled to variance 1."""
    return whitened(_table(spark, input_dir, "embeddings"))
