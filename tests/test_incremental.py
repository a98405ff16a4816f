"""Test that incremental tables read only new files, detect modified files and minimize rewrites."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slopewise.operators import incremental
from slopewise.operators.incremental import LatestRisk
from slopewise.plans import intake_sql, profiling
from slopewise.plans.inputs import load_scored_valid_forms
from slopewise.sources.tables import Table
from slopewise.streaming.editions import Edition
from tests.support import odd_tables
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_files_are_processed_once_and_failed_batches_are_replayed(spark, tmp_path):
    table = Table("numbers", "n bigint")
    source_dir = tmp_path / "in put" / "numbers.parquet"
    source_dir.mkdir(parents=True)

    def process_pending(transform=int):
        edition = Edition.open(
            spark, table, str(source_dir.parent), str(tmp_path / "out")
        )
        batches = []
        edition.catch_up(
            lambda df, batch_id: batches.append(
                (batch_id, sorted(transform(row.n) for row in df.collect()))
            )
        )
        return os.path.basename(edition.folder), batches

    pq.write_table(pa.table({"n": [1]}), source_dir / "a.parquet")
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        process_pending(lambda n: n / 0)
    pq.write_table(pa.table({"n": [2]}), source_dir / "b.parquet")
    # A newly copied file may retain an old modification time.
    os.utime(source_dir / "b.parquet", (1e9, 1e9))
    assert process_pending() == ("edition-1", [(0, [1]), (1, [2])])
    assert process_pending() == ("edition-1", [])
    pq.write_table(pa.table({"n": [3]}), source_dir / "a.parquet")
    assert process_pending() == ("edition-2", [(0, [2, 3])])
    (source_dir / "b.parquet").unlink()
    assert process_pending() == ("edition-3", [(0, [3])])


def test_modified_file_with_same_row_count_updates_moments(spark, tmp_path):
    odd_tables.add_file(tmp_path, "cohort", [{"enrolled_at": odd_tables.NEW_YEAR}])
    (file,) = (tmp_path / "cohort.parquet").iterdir()
    for target in (1.0, 101.0):
        pq.write_table(
            pq.read_table(file)
            .drop_columns("target")
            .append_column("target", [[target]]),
            file,
        )
        moments = profiling.incremental_profile_merge(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert moments.filter("col_a = 'target'").select("n", "mean_a").collect() == [
            (1, target)
        ]


def test_small_batch_writes_only_upserted_rows(spark, odd_dir, tmp_path):
    table = LatestRisk(spark, str(tmp_path))
    forms = load_scored_valid_forms(spark, odd_dir)
    table.merge("most", forms.filter("patient_id != 7 OR form_id % 2 = 0"))
    table.compact_if_due()
    assert all("compacted" in file for file in table.read().inputFiles())
    files_before = set(tmp_path.rglob("*.parquet"))
    table.merge("one", forms.filter("patient_id = 7"))
    table.compact_if_due()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        == 1
    )
    assert_matches_sql(
        table.read().drop("submitted_at"), intake_sql.UPSERT_PATIENT_RISK, odd_dir
    )


def test_interrupted_merge_leaves_table_unchanged(spark, odd_dir, tmp_path, stop_after):
    table = LatestRisk(spark, str(tmp_path))
    forms = load_scored_valid_forms(spark, odd_dir)
    table.merge("first", forms.filter("patient_id < 5"))
    snapshot = table.read().toArrow()
    stop_after(incremental, "write_table", call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        table.merge("second", forms)
    assert_same_rows(table.read(), [row.values() for row in snapshot.to_pylist()])
