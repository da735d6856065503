"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from foldwise.llm import quality
from foldwise.llm.corpus import load
from foldwise.llm.decontamination import find_contamination
from foldwise.llm.line_dedup import deduplicate_lines
from foldwise.llm.packing import pack_documents
from foldwise.llm.simhash import near_duplicate_groups
from foldwise.llm.substring_dedup import deduplicate_substrings
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.token_files import read_token_files, write_token_files
from foldwise.llm.tokenizer import tokenizer_file
from foldwise.llm.vector_search import quantize, top_k
from foldwise.workspace import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 2
TOKEN_LIMIT = 1024

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed 1,024 tokens."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token ids, then read back each document's offset, length and checksum."""
    docs = load(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(docs, tokenizer_file(WORD_VOCABULARY), output_dir, WORD_END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    return pack_documents(
        load(spark, data_dir, "documents"),
        tokenizer_file(BYTE_VOCABULARY),
        BYTE_END_ID,
        payload=lambda token_ids: crc32(token_ids).alias("ids_crc32"),
    )


def labelled_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model to the documents and labels in ``data_dir``."""
    ratings = quality.labels_to_grades(load(spark, data_dir, "labels"))
    return quality.fit_quality_model(load(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and keep flag."""
    model = labelled_quality_model(spark, data_dir)
    return quality.grade_documents(load(spark, data_dir, "documents"), model)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line sequences from the documents, keeping the first occurrence."""
    return deduplicate_lines(load(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word passages and return word counts and a hash of each remaining text."""
    deduplicated = deduplicate_substrings(load(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contaminated words and matching benchmark items for each document."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
