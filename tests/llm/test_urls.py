"""Tests for hostname segmentation and URL classification. All hosts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slopewise.llm import frames, jobs
from slopewise.llm.segmentation import Lexicon, WordCounts
from slopewise.llm.settings import URL_RULES
from slopewise.llm.urls import RULE_SCHEMA, UrlClassifier, classify_urls
from tests.llm.support import frame, sorted_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
KNOWN_WORDS = "best casino bonus lucky city library garden news roads ads cross as in the them theme me men".split()
COUNTS = {word: 1 + i % 4 for i, word in enumerate(KNOWN_WORDS)}
LEXICON = Lexicon.of_counts(COUNTS)
TRAINING_URLS = [
    "bestcasinobonus.test/win",
    "luckycasino.test/win",
    "citylibrary.test/books",
    "crossroadsnews.test/",
] * 5


def word_counts(spark):
    return WordCounts.of_table(frame(spark, COUNTS.items(), "word string, n long"))


@pytest.fixture(scope="module")
def classifier(spark):
    urls = [
        None,
        *(
            f"http://{address}"
            for address in TRAINING_URLS + ["bestgardennews.test/books"] * 5
        ),
    ]
    pages_df = frame(spark, enumerate(urls), PAGES_SCHEMA)
    return UrlClassifier.fit(
        pages_df, col("url"), col("url").endswith("/win"), word_counts(spark)
    )


@pytest.mark.parametrize(
    ("name", "words"),
    [
        ("www.bestcasinobonus24.test", ["www", "best", "casino", "bonus", "test"]),
        ("crossroads-news", ["cross", "roads", "news"]),
        ("zqxgardenzqx", ["zqx", "garden", "zqx"]),
        ("10.0.0.1:80", []),
    ],
)
def test_segments_hostnames_into_words(name, words):
    assert LEXICON.split(name) == words


@pytest.mark.parametrize("name", ["themenasin", "inthemeads", "xasthemx"])
def test_segmentation_minimizes_cost(name):
    boundary_sets = (
        bounds
        for count in range(len(name))
        for bounds in combinations(range(1, len(name)), count)
    )
    splits = (
        [name[start:stop] for start, stop in zip((0, *bounds), (*bounds, None))]
        for bounds in boundary_sets
    )
    min_cost = min(sum(map(LEXICON.cost, words)) for words in splits)
    assert sum(map(LEXICON.cost, LEXICON.split(name))) == pytest.approx(min_cost)


def test_lexicon_counts_words_across_documents(spark):
    lexicon = WordCounts.learn(
        frame(spark, [(1, "Sun, sun; moon"), (2, None), (3, "")]), col("text")
    )
    assert dict(lexicon.table.collect()) == {"sun": 2, "moon": 1}
    assert (lexicon.total, lexicon.rarest) == (3, 1)


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_join_based_segmentation_matches_in_memory_lexicon(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    names = [
        "themenasin.news.news",
        "zqxgardenzqx-24.café",
        "qqq",
        "10.0.0.1",
        "",
        None,
        "crossroads" * 500,
        "qqq",
    ]
    segmented_df = word_counts(spark).with_words(
        frame(spark, enumerate(names)), col("text"), "words"
    )
    assert [row.words for row in sorted(segmented_df.collect())] == [
        LEXICON.split(name or "") for name in names
    ]


def test_rare_words_in_large_crawl_are_not_split_into_blocklisted_words(
    spark, tmp_path
):
    texts = {
        "threads": "threads",
        "tibet": "tibet",
        "toads": "toads",
        "pokercasino": "poker casino bet ads ",
    }
    texts["pokercasino"] += "to ti thre test " * 150_000
    pages = [
        (page_id, f"http://{name}.test/", text)
        for page_id, (name, text) in enumerate(texts.items())
    ]
    frame(spark, pages, f"{PAGES_SCHEMA}, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    classified_rows = sorted(jobs.url_verdicts(spark, str(tmp_path)).collect())
    assert [(row.host_words[:-1], row.verdict) for row in classified_rows] == [
        (["threads"], "allow"),
        (["tibet"], "allow"),
        (["toads"], "allow"),
        (["poker", "casino"], "block"),
    ]


def test_classifies_unseen_hosts_with_naive_bayes(spark, classifier):
    urls = ["http://luckybonus.test/win", "http://gardenroads.test/books"]
    result_df = classify_urls(
        frame(spark, enumerate(urls), PAGES_SCHEMA),
        frame(spark, [], RULE_SCHEMA),
        classifier,
    )
    blocked, allowed = sorted(result_df.collect())
    assert (blocked.verdict, allowed.verdict) == ("block", "allow")
    # Per-class counts for lucky, bonus and /win. The 2 blocked hosts have 7 tokens; the 3 allowed hosts have 10.
    counts = np.array([(1, 0), (1, 0), (2, 0)])
    odds = 3 / 4 * np.prod((counts[:, 0] / 7 + 1 / 17) / (counts[:, 1] / 10 + 1 / 17))
    assert blocked.block_probability == pytest.approx(odds / (1 + odds))


def test_url_parsing_and_rule_matching_handle_edge_cases(spark, classifier):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net?to=/en/", "example.net", "", None, "allow"),
        (
            "ftp://a.example.com/de/x://y.org/fr/",
            "a.example.com",
            "/de/x://y.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("http://luckycasino.org/fr/", "luckycasino.org", "/fr/", "org/fr/", "allow"),
        ("http://luckycasino.org/fr", "luckycasino.org", "/fr", None, "block"),
        ("://É.internet:80/\nx", "É.internet:80", "/\nx", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        ("tie.test", "/", "allow"),
        ("TIE.test", "/", "block"),
        (None, "/", "block"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA),
        "host",
        "rule",
        "verdict",
    )
    result_df = classify_urls(
        pages_df, frame(spark, rules, RULE_SCHEMA), classifier
    ).select("host", "path", "rule", "verdict")
    assert sorted_rows(result_df.collect()) == sorted_rows(case[1:] for case in cases)


def test_supports_url_as_id_column(spark, classifier):
    expected = {
        "http://luckybonus.test/win": "block",
        "http://gardenroads.test/books": "allow",
    }
    pages_df = frame(spark, [(url,) for url in expected], "url string")
    result_df = classify_urls(
        pages_df, frame(spark, [], RULE_SCHEMA), classifier, id_column="url"
    )
    assert dict(result_df.select("page_id", "verdict").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    pages_df = frame(spark, [], PAGES_SCHEMA)
    classifier = UrlClassifier.fit(
        pages_df, col("url"), lit(True), WordCounts.learn(pages_df, col("url"))
    )
    assert (
        classify_urls(
            pages_df, frame(spark, URL_RULES, RULE_SCHEMA), classifier
        ).collect()
        == []
    )


def test_long_words_are_not_split(spark):
    word = "donaudampfschifffahrtsbetrieb"
    lexicon = WordCounts.learn(
        frame(spark, [(1, f"{word} {word}sleiter bet bet")]), col("text")
    )
    segmented_df = lexicon.with_words(
        frame(spark, [(1, f"bet{word}.{'q' * 60}")]), col("text"), "words"
    )
    assert segmented_df.first().words == ["bet", word, "q" * 60]


def test_classifier_generalizes_to_held_out_hosts_without_blocklisted_words(
    spark, tmp_path
):
    spam = "lucky spin bonus win royal vegas".split()
    benign = "garden library school museum recipe travel".split()
    neutral = "best online city club daily world".split()
    rng = random.Random(1)
    hosts = {}
    while len(hosts) < 400:
        blocked = rng.random() < 0.25
        words = [
            *rng.sample(spam if blocked else benign, 2),
            rng.choice(neutral * 3 + spam + benign),
        ]
        hosts.setdefault("".join(rng.sample(words, 3)), blocked)
    texts = {
        True: " ".join([*spam, *neutral, "jackpot bet ads"]),
        False: " ".join([*benign, *neutral, "ti thre er"]),
    }
    pages = [
        (page_id, f"http://{host}.com/", texts[blocked])
        for page_id, (host, blocked) in enumerate(hosts.items())
    ]
    held_out = [(*page[:2], None) for page in pages[300:]]
    held_out += [
        (400, f"http://{host}.com/", None) for host in ("tibet", "threads", "better")
    ]
    frame(spark, pages[:300] + held_out, f"{PAGES_SCHEMA}, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = np.array(
        [
            row.verdict == "block"
            for row in sorted(jobs.url_verdicts(spark, str(tmp_path)).collect())
        ]
    )
    predicted = verdicts[300:400]
    labels = np.array(list(hosts.values()))[300:]
    # A hostname with both spam and benign words may score below the blocking threshold.
    has_benign_word = np.array(
        [any(word in host for word in benign) for host in hosts]
    )[300:]
    assert (
        (predicted == labels)[~(labels & has_benign_word)].all()
        and labels.sum() > 30
        and not verdicts[400:].any()
    )
