"""URL classification using host and path rules, with a naive Bayes fallback over URL tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from slopewise.llm.frames import (
    as_text,
    broadcast_if_small,
    build_lookup_table,
    normalize_id,
)
from slopewise.llm.segmentation import WordCounts
from slopewise.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Words in page text that indicate gambling, pornography, pill sellers, advertising, spam or piracy.
BLOCKLIST_WORDS = (
    *(
        "bet",
        "bets",
        "betting",
        "blackjack",
        "casino",
        "casinos",
        "gambling",
        "jackpot",
        "poker",
        "roulette",
        "slots",
    ),
    *("adult", "escort", "escorts", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "backlinks", "clickbait", "payday", "spam"),
    *("keygen", "warez"),
)

# A host is labelled blocked if at least this fraction of its pages contain a blocklist word, and allowed if at least
# this fraction contain none.
MIN_AGREEMENT_RATIO = 0.8

# Naive Bayes is overconfident, so a single word seen on a single blocked host must not be enough to block a URL.
BLOCK_THRESHOLD = 0.8

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end. Empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?`, `#` or the end. Empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def label_by_text(
    pages: DataFrame,
    url: Column,
    text: Column,
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Return `(url, blocked)` for each page, labelled from the text of its host's pages rather than URL tokens.

    `blocked` is null if the host's pages have no text or do not reach `MIN_AGREEMENT_RATIO`.
    """
    has_word = lower(text).rlike(rf"(?<!\p{{L}})({'|'.join(blocklist)})(?!\p{{L}})")
    match_flag = when(text.rlike(r"\p{L}"), has_word.cast("int"))
    flagged_df = materialize(
        pages.select(
            url.alias("url"), extract_host(url).alias("host"), match_flag.alias("uses")
        )
    )
    blocked = when(avg("uses") >= MIN_AGREEMENT_RATIO, True).when(
        avg(1 - col("uses")) >= MIN_AGREEMENT_RATIO, False
    )
    return flagged_df.join(
        build_lookup_table(flagged_df, ["host"], blocked.alias("blocked")), "host"
    ).select("url", "blocked")


@dataclass(frozen=True, eq=False)
class UrlClassifier:
    """Multinomial naive Bayes: the log-odds of blocking are `prior` plus the sum of the URL's token `weights`."""

    lexicon: WordCounts
    prior: float
    weights: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, url: Column, blocked: Column, lexicon: WordCounts
    ) -> UrlClassifier:
        """Fit on the rows where `blocked` is not null. Token weights are zero unless both classes are present.

        Each host's rows have a total weight of one, so large sites do not dominate. Smoothing is proportional to
        class size, so an unseen token favours neither class.
        """
        urls_df = (
            df.select(extract_host(url), extract_path(url), blocked)
            .toDF("host", "path", "blocked")
            .dropna()
        )
        hosts = materialize(
            urls_df.groupBy("host", "blocked").agg((1 / count("*")).alias("vote"))
        )
        weighted_df = _with_host_words(
            urls_df.join(hosts, ["host", "blocked"]), lexicon
        )
        class_sums = expr("sum(if(blocked, 0, vote)) AS if_allowed"), expr(
            "sum(if(blocked, vote, 0)) AS if_blocked"
        )
        counts = materialize(
            weighted_df.withColumn("token", explode(_tokenize_url()))
            .groupBy("token")
            .agg(*class_sums)
        )
        allowed_total, blocked_total = counts.selectExpr(
            "sum(if_allowed)", "sum(if_blocked)"
        ).first()
        weight = lit(0.0)
        if allowed_total and blocked_total:
            smoothing = 1 / (allowed_total + blocked_total)
            weight = log(
                (counts.if_blocked / blocked_total + smoothing)
                / (counts.if_allowed / allowed_total + smoothing)
            )
        weights = broadcast_if_small(
            counts.select("token", weight.alias("weight")), 64 + octet_length("token")
        )
        n_blocked, n_allowed = hosts.selectExpr(
            "count_if(blocked)", "count_if(NOT blocked)"
        ).first()
        return cls(lexicon, math.log((n_blocked + 1) / (n_allowed + 1)), weights)

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add `host_words` and `block_probability` to rows with a `host` and a `path`."""
        # Use a hash as the join key to avoid copying the full URL for each of its tokens.
        url_hash = unhex(sha2(concat("host", "path"), 256))
        segmented_df = _with_host_words(urls_df, self.lexicon).withColumn(
            "address", url_hash
        )
        tokens = segmented_df.select(
            "address", _tokenize_url().alias("tokens")
        ).distinct()
        weighted_df = tokens.select("address", explode("tokens").alias("token")).join(
            self.weights, "token"
        )
        scored_df = segmented_df.join(
            build_lookup_table(
                weighted_df, ["address"], F.sum("weight").alias("evidence")
            ),
            "address",
            "left",
        )
        log_odds = self.prior + coalesce("evidence", lit(0.0))
        return scored_df.withColumn("block_probability", 1 / (1 + exp(-log_odds))).drop(
            "address", "evidence"
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    classifier: UrlClassifier,
    id_column: str = "page_id",
    url_column: str = "url",
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return one `(page_id, host, path, rule, verdict, host_words, block_probability)` row per input row.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, with ties going to the longer host and then to a block rule. Rules containing
    a null are ignored. If no rule matches, a URL is blocked when its probability exceeds `threshold`.

    A null URL or one without `://` has an empty host and path. Duplicate rows and null ids are preserved, URLs are
    never truncated, other columns are ignored, and empty input gives an empty result.
    """
    url = as_text(url_column)
    urls_df = pages.select(
        normalize_id(pages, id_column), extract_host(url), extract_path(url)
    ).toDF("page_id", "host", "path")
    scored_df = classifier.score(urls_df).join(
        _find_best_matching_rules(urls_df, rules), ["host", "path"], "left"
    )
    verdict = coalesce(
        "winner.verdict",
        when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    classifier_columns = ("host_words", "block_probability")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        verdict.alias("verdict"),
        *classifier_columns,
    )


def _with_host_words(df: DataFrame, lexicon: WordCounts) -> DataFrame:
    return lexicon.with_words(df, col("host"), "host_words")


def _find_best_matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule as a `winner` struct for each distinct matched host and path, joining on domain suffix."""
    rules = rules.select("host", "path", "verdict").dropna()
    rules = rules.select(
        translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), "path", "verdict"
    )
    rules = rules.toDF("domain", "prefix", "verdict")
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(
                substring_index("host", ".", -n_labels)
                for n_labels in range(1, max_labels + 1)
            )
        )
    )
    matched_df = (
        urls_df.select("host", "path", explode(domains).alias("domain"))
        .join(
            broadcast_if_small(rules, 64 + octet_length(concat("domain", "prefix"))),
            "domain",
        )
        .filter(col("path").startswith(col("prefix")))
        .withColumn("rule", concat("domain", "prefix"))
    )
    best_rule = expr(
        "max_by(struct(rule, verdict), struct(length(rule), length(domain), verdict)) AS winner"
    )
    return build_lookup_table(matched_df, ["host", "path"], best_rule)


def _tokenize_url() -> Column:
    """Return the host words except the last (the TLD), plus the path words prefixed with `/` to keep them distinct."""
    path_tokens = regexp_extract_all(lower("path"), lit(r"\p{L}+"), 0)
    host_tokens = expr("slice(host_words, 1, greatest(size(host_words) - 1, 0))")
    return concat(
        host_tokens, transform(path_tokens, lambda word: concat(lit("/"), word))
    )
