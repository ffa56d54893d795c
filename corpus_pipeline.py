"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, input_dir)``: the documents that the stage before
it kept, and the folder with the labels. All but the last return documents with
the columns they came with. Stages judge rows, not ids: documents that share an id,
or have none, are each kept or left out for their own text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella.llm.neardup import near_duplicates
from huella.llm.packing import pack, token_pieces
from huella.llm.resampling import importance_sample
from huella.llm.suffixes import remove_repeated_bytes
from huella.llm.tables import stored
from huella.llm.toxicity import toxicity_scores


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of its own for every row.

    The id serves where every row has one of its own. Otherwise rows are numbered and
    stored, so a row has the same key each time it is read.
    """
    shared = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if shared.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-rows")


def _labels(spark: SparkSession, rows: DataFrame, input_dir: str) -> DataFrame:
    """The labels by ``row_key``: what marks an id marks every row that has it."""
    labels = spark.read.parquet(f"{input_dir.rstrip('/')}/labels.parquet")
    return rows.select("row_key", "doc_id").join(
        labels.select("doc_id", "quality", "toxic").distinct(), "doc_id").drop("doc_id")


def _chosen(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key is the ``doc_id`` of a row in ``keys``."""
    return rows.join(keys.select(F.col("doc_id").alias("row_key")), "row_key", "left_semi").select(
        [c for c in rows.columns if c != "row_key"])


def quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents in the importance sample of good text."""
    rows = _keyed(docs)
    verdicts = importance_sample(rows, _labels(spark, rows, input_dir), id_column="row_key")
    return _chosen(rows, verdicts.filter("kept"))


def toxicity(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    rows = _keyed(docs)
    verdicts = toxicity_scores(rows, _labels(spark, rows, input_dir), id_column="row_key")
    return _chosen(rows, verdicts.filter("predicted = 0"))


def near_duplicate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.
    Any id is smaller than none, and of rows with the same id the first one stays."""
    rows = _keyed(docs)
    groups = near_duplicates(rows, id_column="row_key").withColumnRenamed("doc_id", "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(
        first.alias("first"))
    return _chosen(rows, kept.select(F.col("first.row_key").alias("doc_id")))


def repeated_text(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere, too."""
    rows = _keyed(docs)
    left = remove_repeated_bytes(rows, id_column="row_key").withColumnsRenamed(
        {"doc_id": "row_key", "text": "left_text"})
    return rows.drop("text", "n_chars").join(left, "row_key").withColumns({
        "text": F.col("left_text"), "n_chars": F.length("left_text")}).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer, 1024, 2), 1024)


STAGES = [
    ("quality classifier", quality),
    ("toxicity", toxicity),
    ("MinHash near-dedup", near_duplicate),
    ("suffix-array dedup", repeated_text),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each returns is stored first."""
    docs = spark.read.parquet(f"{input_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return docs
