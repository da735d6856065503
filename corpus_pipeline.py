"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the document schema. Each stage drops rows with a null ``doc_id``, deduplicates
by ``doc_id``, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.corpus import load
from foldwise.llm.decontamination import select_uncontaminated
from foldwise.llm.line_dedup import drop_repeated_lines
from foldwise.llm.packing import pack_documents
from foldwise.llm.quality import select_documents
from foldwise.llm.queries import BYTE_END_ID, BYTE_VOCABULARY, labelled_quality_model
from foldwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from foldwise.llm.tokenizer import tokenizer_file
from foldwise.workspace import materialize_parquet


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir`` labels. Drops null and blank texts."""
    return select_documents(docs, labelled_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans, and drop documents that become empty.

    Texts that were already null or empty are kept.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return select_uncontaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. A null text yields only the end token."""
    return pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), BYTE_END_ID)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
