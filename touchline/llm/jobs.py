"""Jobs over whole text tables, one for each operator; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.codes import compress_vectors
from touchline.llm.contamination import contaminated
from touchline.llm.curriculum import curriculum_mix, dealt_schedules
from touchline.llm.exact import exact_duplicates
from touchline.llm.html import extract_main_text
from touchline.llm.language_model import document_scores
from touchline.llm.lines import drop_repeated_lines
from touchline.llm.near import near_duplicates
from touchline.llm.packing import best_fit_packing, token_pieces
from touchline.llm.quality import quality_sample
from touchline.llm.repeats import drop_repeated_strings
from touchline.llm.tokens import read_tokenizer, token_counts

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKEN_LIMIT = 1024

# Weights over training time, dealt to the sources in turn: mostly early, mostly late, even.
# Their integrals are 5, 2 and 1.
CURRICULUM = [[7, 5, 3], [1, 2, 3], [1, 1, 1]]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that start in an earlier one."""
    return drop_repeated_strings(_table(spark, data_dir, "documents")).drop("kept_text")


def sample_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents worth training on, with their log weight and sampling key."""
    return quality_sample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), read_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID)
    return best_fit_packing(pieces, SEQUENCE_TOKENS)


def clean_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one has, up to small edits."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the one of their identical copies that stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their log-likelihood; a seventh of them, by doc_id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return document_scores(_table(spark, data_dir, "documents"), held_out)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their token count and whether it exceeds the limit."""
    counts = token_counts(_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the component of near copies they belong to, by four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=4)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training order, with the words that the mix of sources takes from each."""
    docs = _table(spark, data_dir, "documents")
    return curriculum_mix(docs, dealt_schedules(docs, CURRICULUM))


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings as short codes, with the error that each leaves."""
    return compress_vectors(_table(spark, data_dir, "embeddings"))
