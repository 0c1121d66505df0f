"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret masking and tokenization.

Each stage takes a session, the output of the previous stage, and the directory of corpus tables.
All stages except the last preserve the input columns. Texts are never truncated, and null texts are
treated as empty. Duplicate rows and null ids are allowed, extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from playstats.llm import decontamination, quality, secret_scan, simhash
from playstats.llm.corpus import (
    held_out,
    prepare_session,
    read_table,
    resolve_tokenizer_path,
)
from playstats.llm.queries import SENTENCEPIECE_MODEL_FILE
from playstats.llm.sentence_pieces import SentencePieceModel, with_round_trip
from playstats.scratch import IterationState


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on `labels`, excluding the held-out split."""
    return quality.drop_low_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates, choosing the smallest id."""
    prepare_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match an item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each document without dropping any rows."""
    return secret_scan.mask_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and a `lossless` round-trip flag."""
    prepare_session(spark)
    model = SentencePieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return with_round_trip(docs, model).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs
