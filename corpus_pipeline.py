"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes (spark, docs, data_dir) and returns the rows that the next one
reads. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.contamination import contaminated
from touchline.llm.jobs import END_ID, SEQUENCE_TOKENS
from touchline.llm.lines import drop_repeated_lines
from touchline.llm.near import later_copies
from touchline.llm.packing import best_fit_packing, token_pieces
from touchline.llm.quality import quality_sample
from touchline.llm.text import row_key
from touchline.llm.tokens import read_tokenizer
from touchline.session import scratch_path


def _only(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose row key is (left_semi) or is not (left_anti) in ``rows``."""
    rows = rows.select(F.col("row").alias("_row")).distinct()
    return docs.join(rows, row_key() == F.col("_row"), how)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _only(docs, quality_sample(docs.withColumn("row", row_key()), labels, key="row"), "left_semi")


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated lines out of all but the first document; a document that had nothing else goes."""
    cleaned = drop_repeated_lines(docs).where("n_removed = 0 or length(text) > 0").drop("n_removed", "n_lines")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = later_copies(docs).checkpoint()
    repeated = copies.where("first")
    return _only(docs, copies, "left_anti").unionByName(_only(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = contaminated(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _only(docs, found.withColumnRenamed("doc_id", "row"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its place in a training sequence."""
    return best_fit_packing(token_pieces(docs, read_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", clean_lines),
    ("near-duplicate removal", keep_one_near_copy),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored as Parquet below the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
