"""Settings shared by the corpus jobs and the pipeline: holdout split, quality threshold, URL rules and tokenizer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from slopewise.llm.urls import ALLOW, BLOCK

MIN_QUALITY = 0.3
TOKENIZER_FILE = "piece_bpe_32k.model"

NUM_NEIGHBOURS = 20
# Every vector whose id is a multiple of this is a query.
QUERY_STRIDE = 20
# Every vector whose id is a multiple of this is an anchor for hard negatives.
ANCHOR_STRIDE = 100

# Document columns covered by each leaf hash in the manifest.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def is_held_out() -> Column:
    """Return a predicate that is true for the 20% of `doc_id` values held out from training, and false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("doc_id").isNotNull() & ~is_held_out())
