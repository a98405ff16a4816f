"""Test the pipeline on a synthetic corpus that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import random_text, words

LEAK = random_text(901, 30)
PASSAGE = random_text(902, 60)
CLEAN_DOCS = {doc_id: random_text(doc_id, 80 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: " ### ".join(words(doc_id, 100)) for doc_id in range(100, 120)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2].replace(" ", "  ", 3),
    202: f"{random_text(202, 90)} {PASSAGE}",
    203: f"{random_text(203, 90)} {PASSAGE}",
    204: f"{random_text(204, 90)} {LEAK}",
    205: random_text(50, 40),
    206: None,
    207: "",
}


def write_tables(data_dir, texts_by_id):
    ids = pa.array(list(texts_by_id), pa.int64())
    documents = {
        "doc_id": ids,
        "text": pa.array(texts_by_id.values(), pa.string()),
        "lang": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array(
            [len(text or "") for text in texts_by_id.values()], pa.int64()
        ),
        **dict.fromkeys(["n_words", "score", "row", "rest"], ids),
    }
    quality_labels = pa.array(
        [int(doc_id not in LOW_QUALITY_DOCS) for doc_id in texts_by_id], pa.int32()
    )
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality_labels}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output rows, keyed by `doc_id`."""
    data_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(
        spark,
        write_tables(data_dir, CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS),
        output_dir=str(data_dir),
    )
    tables = [
        pq.read_table(data_dir / name)
        for name in ["documents.parquet", *dict(corpus_pipeline.STAGES)]
    ]
    assert all(table.schema.equals(tables[0].schema) for table in tables[:-1])
    return [{row["doc_id"]: row for row in table.to_pylist()} for table in tables]


def test_each_stage_drops_only_expected_documents(stages):
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(stages, stages[1:])
    ]
    assert dropped_ids == [set(LOW_QUALITY_DOCS), {200, 201, 207}, {205}, {204}, set()]


def test_removes_duplicate_passage_from_later_document_only(stages):
    changed_rows = {
        doc_id: row for doc_id, row in stages[4].items() if row != stages[0][doc_id]
    }
    assert changed_rows == {
        203: stages[0][203]
        | {"text": random_text(203, 90), "n_chars": len(random_text(203, 90))}
    }


def test_token_ids_decode_to_retained_text(stages):
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"] or [])
        for row in stages[5].values()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_duplicate_rows_and_long_text(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, CLEAN_DOCS | {300: random_text(300, 60_000)})
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df.union(docs_df.filter("doc_id = 7")), data_dir
    )
    expected = [7, 300] if name == "simhash_near_dedup" else [7, 7, 300]
    assert (
        sorted(row.doc_id for row in result_df.collect() if row.doc_id in (7, 300))
        == expected
    )
