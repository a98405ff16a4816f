"""Tests for schema validation, the model store, snapshot tables and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from slopewise.model import Model
from slopewise.sources import model_store
from slopewise.sources.files import RemotePath
from slopewise.sources.model_store import ModelStore
from slopewise.sources.snapshots import SnapshotTable
from slopewise.sources.tables import SchemaError, Table, local_table
from slopewise.sources.workspace import get_shared_folder

MODEL = Model(0.1 + 0.2, {("bmi", "bmi", "s5"): -1e-300, ("age",): 1 / 3}, n_train=7)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    df = local_table(
        spark, [("x", 2, 1, 0.5)], "note string, size int, id int, share double"
    )
    df.write.parquet(f"{tables_dir}/t.parquet")
    return str(tables_dir)


def test_read_selects_columns_by_name_and_widens_types(spark, stored):
    df = Table("t", "id bigint, size double").read(spark, stored)
    assert (df.dtypes, df.collect()) == (
        [("id", "bigint"), ("size", "double")],
        [(1, 2.0)],
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("weight double", "is absent"),
        ("note double", "string, not double"),
        ("share bigint", "double, not bigint"),
    ],
)
def test_read_raises_on_schema_mismatch(spark, stored, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        Table("t", columns).read(spark, stored)


def test_saved_model_round_trips_exactly_and_overwrites_previous_model(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    store = ModelStore(spark, str(tmp_path))
    assert store.is_empty()
    store.save(Model(1.0, {("sex",): 2.0}))
    store.save(MODEL)
    assert store.load() == MODEL
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_corrupt_model_raises_and_is_not_overwritten(spark, tmp_path):
    # Write a deliberately corrupt Parquet file.
    corrupt_file = tmp_path / "model" / "part-0.parquet"
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("not a model")
    with pytest.raises(Exception, match="FOOTER"):
        ModelStore(spark, str(tmp_path)).load_or_train(lambda: MODEL)
    assert corrupt_file.read_text() == "not a model"


@pytest.mark.parametrize("earlier", [None, Model(1.0, {("sex",): 2.0})])
def test_interrupted_save_leaves_store_unchanged(spark, tmp_path, monkeypatch, earlier):
    store = ModelStore(spark, f"file:{tmp_path}")
    if earlier:
        store.save(earlier)
    with monkeypatch.context() as patch:
        patch.setattr(RemotePath, "move_onto", lambda *paths: None)
        store.save(Model(2.0, {("bp",): 3.0}))
    assert (None if store.is_empty() else store.load()) == earlier
    store.save(MODEL)
    assert store.load() == MODEL


def test_save_does_not_overwrite_directory_not_written_by_a_job(spark, tmp_path):
    (tmp_path / "model").mkdir()
    (tmp_path / "model" / "thesis.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        ModelStore(spark, str(tmp_path)).save(MODEL)
    assert (tmp_path / "model" / "thesis.txt").read_text() == "kept"


def test_get_served_model_raises_on_empty_registry(spark):
    with pytest.raises(LookupError):
        model_store.get_served_model(
            local_table(spark, [], model_store.REGISTRY_COLUMNS)
        )


def add_one(table):
    return table.select((col("n") + 1).alias("n"))


@pytest.fixture
def counter(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), local_table(spark, [(0,)], "n int"))
    assert [table.apply(batch_id, add_one) for batch_id in "abab"] == [
        True,
        True,
        False,
        False,
    ]
    return table


def test_failed_update_leaves_previous_snapshot_readable(counter):
    with pytest.raises(Exception, match="disk full"):
        counter.apply(
            "c",
            lambda table: table.select(
                raise_error(lit("disk full")).cast("int").alias("n")
            ),
        )
    assert counter.read().collect() == [(2,)]
    assert counter.apply("c", add_one)
    assert counter.read().collect() == [(3,)]


def test_update_with_truncated_manifest_is_not_committed(counter, tmp_path):
    counter.apply("c", add_one)
    manifest = RemotePath(
        counter.initial.sparkSession, f"{tmp_path}/slot-1/_manifest.json"
    )
    manifest.write_text(manifest.read_text()[:-3])
    assert counter.read().collect() == [(2,)]
    assert counter.apply("c", add_one)


class StubContext:
    """Minimal SparkContext stub for resolving the shared folder."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def stub_session(master, conf):
    return SimpleNamespace(conf=conf, sparkContext=StubContext(master))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    assert (
        get_shared_folder(
            stub_session(master, {"spark.checkpoint.dir": "/shared/work/"})
        )
        == "/shared/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session(master, {}))


def test_local_session_creates_and_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = stub_session("local[4]", {})
    assert [get_shared_folder(session), get_shared_folder(session)] == [
        str(path) for path in tmp_path.iterdir()
    ] * 2
