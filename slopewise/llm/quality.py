"""Score text quality with a sparse rule ensemble over text statistics.

The statistics and the fitted rules are both column expressions, so scoring needs no Python UDF and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    xxhash64,
)

from slopewise.functions.columns import projection_barrier, literal
from slopewise.llm.frames import as_long_id, as_text, normalize_id
from slopewise.llm.rule_ensemble import RuleEnsemble
from slopewise.sources.workspace import materialize

SAMPLE_ROWS = 20_000


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"({numerator}) / greatest({denominator}, 1)"


def _char_ratio_sql(pattern: str) -> str:
    return _ratio_sql(
        f"length(regexp_replace(marks, {literal(f'[^{pattern}]+')}, ''))", "n_chars"
    )


# SQL expression for each statistic, over a text's `words`, non-empty `lines`, length `n_chars` and `marks`
# (the text with spaces and lowercase or caseless letters removed).
STATISTICS = {
    "n_words": "size(words)",
    "characters_per_word": _ratio_sql("n_chars", "size(words)"),
    "words_per_line": _ratio_sql("size(words)", "size(lines)"),
    "distinct_words": _ratio_sql("size(array_distinct(words))", "size(words)"),
    "doubled_words": _ratio_sql(
        "size(filter(words, (word, at) -> word = get(words, at - 1)))", "size(words)"
    ),
    "distinct_lines": _ratio_sql("size(array_distinct(lines))", "size(lines)"),
    "closed_lines": _ratio_sql(
        "size(filter(lines, line -> endswith(line, '.') OR endswith(line, '?')))",
        "size(lines)",
    ),
    "capitals": _char_ratio_sql(r"\p{Lu}"),
    "digits": _char_ratio_sql(r"\p{N}"),
    "stops_and_commas": _char_ratio_sql(".,"),
    "exclamations": _char_ratio_sql("!?"),
    "symbols": _ratio_sql(
        r"length(regexp_replace(marks, r'[\p{L}\p{N}\s.,!?]+', ''))", "n_chars"
    ),
}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `sample_rows` labelled documents, sampled by a hash of their id.

    Both DataFrames must have `id_column`. Null ids and labels other than 0 and 1 are ignored, and rows are
    deduplicated. If either class is missing, no rules are fitted. With no labels at all, every text scores 0.5.
    """
    texts = docs.select(
        normalize_id(docs, id_column).alias("doc_id"),
        as_text(text_column).alias("text"),
    )
    doc_labels = labels.select(
        normalize_id(labels, id_column), as_long_id(label_column)
    ).toDF("doc_id", "label")
    valid_labels = (
        doc_labels.filter("label IN (0, 1)")
        .distinct()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    )
    features = _with_statistics(
        texts.join(broadcast(sampled_labels), "doc_id"),
        struct("doc_id", "label"),
        col("text"),
    )
    training_rows = features.select("row.*", *STATISTICS).distinct()
    sample = training_rows.orderBy(*training_rows.columns).limit(sample_rows).toArrow()
    return RuleEnsemble.fit(
        {name: sample[name].to_numpy() for name in STATISTICS},
        sample["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    rules: RuleEnsemble,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add `score_column` with each row's probability of being high quality, replacing any column of that name.

    The score depends only on the full text, so duplicate rows get the same score. Null text is scored as empty text.
    Empty input gives empty output.
    """
    features = _with_statistics(
        docs.drop(score_column), struct("*"), as_text(text_column)
    )
    return features.select("row.*", rules.probability().alias(score_column))


def drop_low_quality(
    docs: DataFrame, rules: RuleEnsemble, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows, if any, that score at least `min_score`. All columns are preserved, regardless of name."""
    features = _with_statistics(docs, struct("*"), as_text(text_column))
    return features.filter(rules.probability() >= min_score).select("row.*")


def _with_statistics(docs: DataFrame, passthrough: Column, text: Column) -> DataFrame:
    """Select the `passthrough` struct as `row`, plus one column for each entry in `STATISTICS`."""
    text = coalesce(text, lit(""))
    base_columns = projection_barrier(
        array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "").alias(
            "words"
        ),
        array_remove(split(replace(text, lit("\r")), "\n"), "").alias("lines"),
        length(text).alias("n_chars"),
        regexp_replace(text, r"[a-z \p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    statistics = projection_barrier(
        *(expr(f"double({sql})").alias(name) for name, sql in STATISTICS.items())
    )
    return docs.select(passthrough.alias("row"), base_columns).select("row", statistics)
