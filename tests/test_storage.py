from pathlib import Path
from unittest.mock import Mock

import pytest

from tillcast.storage import keyed
from tillcast.storage.files import Folder
from tillcast.storage.keyed import KeyedTable
from tillcast.storage.results import write_result
from tillcast.storage.scratch import new_scratch_path, get_scratch_root
from tillcast.storage.table import LoadId, Partitioning, Table


def partition_by_modulo(divisor):
    return Partitioning(f"string(key % {divisor})")


@pytest.fixture
def rows(spark):
    def make_df(keys, value):
        return spark.range(keys.start, keys.stop, 1, 1).selectExpr(
            "id AS key", f"'{value}' AS value"
        )

    return make_df


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_reading_missing_table_raises(spark, output):
    assert not Table(spark, output).exists()
    with pytest.raises(FileNotFoundError, match="No table"):
        Table(spark, output).read()


def test_replace_preserves_earlier_snapshots_and_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(rows(range(2), "old"))
    table.replace(rows(range(1), "new"))
    assert collect_sorted(snapshot_df) == [(0, "old"), (1, "old")]
    assert collect_sorted(spark.read.parquet(*table.folders())) == [(0, "new")]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_empty_table_preserves_schema(spark, output, rows):
    stored_df = Table(spark, output, partition_by_modulo(4)).replace(
        rows(range(0), "none")
    )
    assert (stored_df.columns, stored_df.count()) == (["key", "value"], 0)


def test_append_is_idempotent_per_load_id(spark, output, rows):
    table = Table(spark, output)
    for batch_id in (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 3):
        table.append(
            rows(range(batch_id, batch_id + 1), "stream"), LoadId("stream", batch_id)
        )
    table.append(rows(range(9, 10), "other"), LoadId("other"))
    assert [key for key, _ in collect_sorted(table.read())] == list(range(10))


def test_upsert_supersedes_older_rows_and_compaction_skips_largest_layer(
    spark, output, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    table = KeyedTable(spark, output)
    layers = Table(spark, f"{output}/_layers")
    table.upsert(rows(range(20_000), "old").union(rows(range(3), "also old")), ["key"])
    (largest_layer,) = layers.folders()
    for batch_id in range(6):
        table.upsert(
            rows(range(batch_id - 1, batch_id + 1), batch_id),
            ["key"],
            LoadId("stream", batch_id),
        )
    table.upsert(rows(range(9), "replayed"), ["key"], LoadId("stream", 2))
    upserted_rows = [(key, str(min(key + 1, 5))) for key in range(-1, 6)]
    assert collect_sorted(table.read()) == upserted_rows + [
        (key, "old") for key in range(6, 20_000)
    ]
    assert largest_layer in layers.folders() and len(layers.folders()) <= 3


@pytest.mark.parametrize("pushed_values", [100, 1])
def test_read_matching_pushes_down_keys_or_falls_back_to_join(
    spark, output, rows, monkeypatch, capsys, pushed_values
):
    monkeypatch.setattr(keyed, "MAX_PUSHED_VALUES", pushed_values)
    table = KeyedTable(spark, output)
    table.upsert(rows(range(50), "old"), ["key"])
    table.upsert(rows(range(5), "new"), ["key"])
    matching_df = table.read_matching(rows(range(4, 6), "").select("key"))
    matching_df.explain()
    scans = [
        scan for scan in capsys.readouterr().out.splitlines() if "FileScan" in scan
    ]
    assert collect_sorted(matching_df) == [(4, "new"), (5, "old")]
    assert all("In(key, [4,5])" in scan for scan in scans) == (pushed_values == 100)


def test_write_with_mismatched_partitioning_or_keys_is_rejected(spark, output, rows):
    Table(spark, output, partition_by_modulo(8)).replace(rows(range(9), "old"))
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, output, partition_by_modulo(3)).append(rows(range(2), "new"))
    KeyedTable(spark, output).upsert(rows(range(9), "old"), ["key"])
    with pytest.raises(ValueError, match="has the keys"):
        KeyedTable(spark, output).upsert(rows(range(2), "new"), ["value"])


def test_write_result_overwrites_atomically_and_rejects_unmanaged_directory(
    spark, tmp_path, rows, stop_before_commit
):
    write_result(rows(range(2), "old"), str(tmp_path), "report")
    stop_before_commit("report")
    with pytest.raises(InterruptedError):
        write_result(rows(range(5), "stopped"), str(tmp_path), "report")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/report")) == [
        (0, "old"),
        (1, "old"),
    ]
    write_result(rows(range(1), "new"), str(tmp_path), "report")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/report")) == [(0, "new")]
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_result(rows(range(1), "new"), str(tmp_path), "mine")


def test_interrupted_write_leaves_table_unchanged(
    spark, output, rows, stop_before_commit
):
    table = Table(spark, output)
    table.replace(rows(range(1), "old"))
    stop_before_commit("output")
    with pytest.raises(InterruptedError):
        table.append(rows(range(1), "new"), LoadId("second"))
    assert collect_sorted(table.read()) == [(0, "old")]
    assert not table.contains(LoadId("second"))


def test_version_file_is_never_overwritten(spark, output):
    folder = Folder(spark, output)
    folder.create_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("version", "second")
    assert folder.read_text("version") == "first"


def session(master, checkpoint_dir=None):
    spark = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(session("yarn", "hdfs:///shared/"), "orders").startswith(
        "hdfs:///shared/orders-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session(master))


def test_local_session_creates_checkpoint_dir():
    spark = session("local[2]")
    scratch_root = get_scratch_root(spark)
    assert Path(scratch_root).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(scratch_root)
