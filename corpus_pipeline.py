"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output and reads the `labels` and `benchmark` tables from the data directory
as needed. All stages except the last preserve their input columns, even if the names collide with the operators'
internal columns.

No stage truncates long texts. The near-duplicate stage keeps one copy of duplicate rows; the other stages process
all copies identically, keeping or dropping them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from slopewise.llm import (
    decontamination,
    pieces,
    quality,
    settings,
    simhash,
    substrings,
)
from slopewise.llm.frames import set_default_arrow_batch_size, read_table
from slopewise.llm.piece_model import PieceModel
from slopewise.sources.reports import write_table
from slopewise.sources.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null text is treated as empty; without labels, nothing is dropped."""
    rules = quality.fit_quality(
        docs, settings.filter_training_rows(read_table(spark, sf_dir, "labels"))
    )
    return quality.drop_low_quality(docs, rules, settings.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and empty texts form a single group."""
    set_default_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, recompute `n_chars`, and drop documents with no words left.

    Documents with nothing removed pass through unchanged, including those with null or empty text.
    """
    set_default_arrow_batch_size(spark)
    metadata = struct("*").withField("text", lit("")).alias("rest")
    deduped_df = substrings.remove_duplicate_passages(
        docs.select("doc_id", "text", metadata)
    ).filter("n_removed = 0 OR n_removed < n_words")
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(n_removed > 0, length(text), rest.n_chars)")
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and round-trip decoding check. Null text yields null ids."""
    set_default_arrow_batch_size(spark)
    return pieces.Tokenizer(spark, PieceModel.load(settings.TOKENIZER_FILE)).tokenize(
        docs
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes a Parquet table named after the stage, which the next stage reads. Tables go in `output_dir`,
    which defaults to a new directory under `spark.checkpoint.dir`. All stages support empty input.
    """
    resolved_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(resolved_dir, name, stage(spark, docs, sf_dir))
    return docs
