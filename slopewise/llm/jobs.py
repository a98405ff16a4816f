"""Corpus jobs. Each applies one operator, with its production settings, to full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from slopewise.llm import (
    decontamination,
    extraction,
    hard_negatives,
    licenses,
    merkle,
    neighbours,
    pieces,
    quality,
    settings,
    simhash,
    substrings,
    suffix_dedup,
    urls,
)
from slopewise.llm.frames import as_text, read_table
from slopewise.llm.language import LanguageBloomFilters
from slopewise.llm.piece_model import PieceModel
from slopewise.llm.segmentation import WordCounts
from slopewise.llm.words import SEPARATOR_PATTERN
from slopewise.sources.tables import local_table, spread

_SCRIPTS_AND_TAGS = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*>)"


def _read_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *more_columns)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark passage, allowing up to two substitutions per 13 words.

    A document that only matches a short, common item, such as the answer "Yes", is listed but not `contaminated`.
    """
    overlaps = decontamination.find_overlaps(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.groupBy("doc_id").agg(
        bool_or(~col("by_chance")).alias("contaminated"),
        count("*").alias("n_overlaps"),
        F.min("item_id").alias("first_item"),
        F.max(col("stop") - col("start")).alias("longest_overlap"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = spread(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extraction.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with Bloom filters fitted on the training split."""
    docs = _read_documents(spark, data_dir, "lang")
    predictions = LanguageBloomFilters.fit(
        settings.filter_training_rows(docs)
    ).identify(docs)
    held_out = settings.is_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, col("found.language").alias("lang_pred"), "found.score"
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in `files`, from its own notice or the nearest license file up its path."""
    return licenses.scan_licenses(read_table(spark, data_dir, "files"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), SEPARATOR_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a hostname-word classifier labelled from page text."""
    pages = spread(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    text = regexp_replace(as_text("html"), _SCRIPTS_AND_TAGS, " ")
    examples = urls.label_by_text(pages, as_text("url"), text)
    classifier = urls.UrlClassifier.fit(
        examples, col("url"), col("blocked"), WordCounts.learn(pages, text)
    )
    return urls.classify_urls(
        pages, local_table(spark, settings.URL_RULES, urls.RULE_SCHEMA), classifier
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % settings.QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(embeddings, queries, settings.NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules fitted on the training labels."""
    docs = _read_documents(spark, data_dir)
    rules = quality.fit_quality(
        docs, settings.filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    prediction = (col("score") >= settings.MIN_QUALITY).cast("int").alias("predicted")
    held_out = settings.is_held_out().alias("held_out")
    return quality.score_quality(docs, rules).select(
        "doc_id", held_out, "score", prediction
    )


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document into SentencePiece ids and report whether they round-trip to the original text."""
    model = PieceModel.load(settings.TOKENIZER_FILE, tokenizer_dir)
    return pieces.Tokenizer(spark, model).tokenize(_read_documents(spark, data_dir))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle root over all documents, a subroot per language and an inclusion proof per document."""
    return merkle.build_manifest(
        read_table(spark, data_dir, "documents"),
        settings.MANIFEST_FIELDS,
        "lang",
        "doc_id",
    )


def contrastive_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five same-label positives for every 100th embedding, and ten hard negatives per positive."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, embeddings.filter(col("vec_id") % settings.ANCHOR_STRIDE == 0)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, and return byte counts and a digest of each document's remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
