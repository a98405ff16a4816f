"""Test the corpus jobs on the provided tables against reference SQL, brute force or held-out labels."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import sentencepiece

from slopewise.llm import jobs, jobs_sql, settings
from slopewise.llm.piece_model import PieceModel
from slopewise.llm.urls import BLOCKLIST_WORDS
from tests.llm.support import sorted_rows
from tests.llm.test_decontamination import overlaps_by_brute_force
from tests.llm.test_simhash import components_by_brute_force, reference_fingerprint


def column(data_dir, table_name, column_name):
    """Read one column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def get_final_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_benchmark_leaks_are_detected_without_python_udfs(spark, given_dir):
    def extract_4grams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:], words[2:], words[3:]))

    # Prefilter on 4-grams: 11 matching words out of 13 always include four consecutive ones.
    items = {
        item: extract_4grams(item)
        for item in column(given_dir, "benchmark", "text").values()
    }
    texts = {
        doc_id: (text, extract_4grams(text))
        for doc_id, text in column(given_dir, "documents", "text").items()
    }
    expected = {
        doc_id
        for doc_id, (text, doc_ngrams) in texts.items()
        if any(
            item_ngrams & doc_ngrams and overlaps_by_brute_force(text, item)
            for item, item_ngrams in items.items()
        )
    }
    leaks = jobs.benchmark_leaks(spark, given_dir)
    assert expected and {row.doc_id for row in leaks.collect()} == expected
    assert not re.search("Python|Arrow|Pandas", get_final_plan(leaks))


def test_near_duplicate_groups(spark, given_dir):
    simhashes = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in column(given_dir, "documents", "text").items()
    }
    groups = components_by_brute_force(simhashes.values())
    expected = [
        (
            doc_id,
            f"{simhash % 2**64:016x}",
            min(other for other in simhashes if simhashes[other] in groups[simhash]),
        )
        for doc_id, simhash in simhashes.items()
    ]
    assert sorted_rows(
        jobs.near_duplicate_groups(spark, given_dir).collect()
    ) == sorted_rows(expected)


def test_page_texts(spark, given_dir):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column(given_dir, "pages", "html").items()
    }
    actual = (
        jobs.page_texts(spark, given_dir).select("page_id", "text", "n_chars").collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )


def test_document_languages(spark, given_dir):
    languages = column(given_dir, "documents", "lang")
    rows = jobs.document_languages(spark, given_dir).collect()
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(
        (doc_id, is_held_out(doc_id)) for doc_id in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_repeated_passages_match_reference_sql_with_single_scan(spark, given_dir):
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(f"{given_dir}/documents.parquet"))
    actual = jobs.repeated_passages(spark, given_dir)
    assert sorted_rows(actual.collect()) == sorted_rows(
        conn.sql(jobs_sql.REPEATED_PASSAGES).fetchall()
    )
    assert get_final_plan(actual).count("FileScan") == 1


def test_url_verdicts(spark, given_dir):
    urls = column(given_dir, "pages", "url")
    rows = jobs.url_verdicts(spark, given_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    pages = column(given_dir, "pages", "html")
    for row in rows:
        assert re.fullmatch(
            rf"\w+://{re.escape(row.host + row.path)}([?#].*)?", urls[row.page_id]
        )
        matching_rules = [
            (len(host + path), host + path, verdict)
            for host, path, verdict in settings.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        text_verdict = (
            "allow"
            if set(re.findall("[a-z]+", pages[row.page_id])).isdisjoint(BLOCKLIST_WORDS)
            else "block"
        )
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, text_verdict)
        )[1:]


def test_embedding_neighbours(spark, given_dir):
    vectors = column(given_dir, "embeddings", "embedding")
    rows = jobs.embedding_neighbours(spark, given_dir).collect()
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    nearest = {
        query: ids[np.argsort(-(matrix @ vectors[query]))]
        for query in ids[ids % 20 == 0]
    }
    expected = {
        (query, vec_id)
        for query, vec_ids in nearest.items()
        for vec_id in vec_ids[vec_ids != query][:20]
    }
    assert len(rows) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * len(
        expected
    )


def test_quality_scores(spark, given_dir):
    labels = column(given_dir, "labels", "quality")
    rows = jobs.quality_scores(spark, given_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.85
    )


def test_token_ids(spark, given_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=PieceModel.load(settings.TOKENIZER_FILE).serialized
    )
    expected = [
        (doc_id, tokenizer.encode(text), True)
        for doc_id, text in column(given_dir, "documents", "text").items()
    ]
    assert sorted_rows(
        row[:3] for row in jobs.token_ids(spark, given_dir).collect()
    ) == sorted_rows(expected)
