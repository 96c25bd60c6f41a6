"""Tests for versioned tables and the shared workspace folder."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paxdesk.sources import files, versioned, workspace
from paxdesk.sources.tables import load, load_if_present, local_table
from paxdesk.sources.versioned import DELETED, VersionedTable


def create_key_value_df(spark, *rows):
    return local_table(spark, list(rows), "key int, value int").coalesce(1)


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_appends_and_merges_match_in_memory_reference_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_FOLD", 3)
    rng = Random(3)
    table = VersionedTable(spark, str(tmp_path))
    expected = [(key, 0) for key in range(8)]
    table.replace(create_key_value_df(spark, *expected), F.col("key") % 2)
    for step in range(1, 12):
        rows = [(rng.randrange(10), step) for _ in range(3)]
        if rng.random() < 0.3:
            table.append(create_key_value_df(spark, *rows))
            expected += rows
        else:
            table.merge(
                create_key_value_df(spark, *rows).withColumn(
                    DELETED, F.col("key") == rows[0][0]
                ),
                ["key"],
            )
            expected = [row for row in expected if row[0] not in dict(rows)] + [
                row for row in rows if row != rows[0]
            ]
        assert content(load(spark, str(tmp_path))) == sorted(expected)
    assert len(table.version.parts) == 4
    assert content(table.read(F.lit(1)).filter("key % 2 = 1")) == sorted(
        row for row in expected if row[0] % 2
    )


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    before_df = table.replace(create_key_value_df(spark, (1, 1)))
    first_folder = table.current_folder()
    after_df = table.replace(before_df.withColumn("value", F.lit(2)))
    assert (content(before_df), content(after_df)) == ([(1, 1)], [(1, 2)])
    assert table.superseded_folders() == [first_folder]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(create_key_value_df(spark, (1, 1)))
    with pytest.raises(Exception, match="stopped halfway"):
        failing_df = spark.range(9).selectExpr(
            "int(id) AS key", "if(id < 8, 0, raise_error('stopped halfway')) AS value"
        )
        VersionedTable(spark, str(tmp_path)).replace(failing_df)
    assert content(load(spark, str(tmp_path))) == [(1, 1)]
    assert content(
        VersionedTable(spark, str(tmp_path)).replace(create_key_value_df(spark, (2, 2)))
    ) == [(2, 2)]


def test_uncommitted_first_write_does_not_create_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "create_json", lambda *_: None)
    VersionedTable(spark, str(tmp_path)).replace(create_key_value_df(spark, (1, 1)))
    assert load_if_present(spark, str(tmp_path), "key int, value int") is None


def test_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.append(create_key_value_df(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(create_key_value_df(spark, (2, 2)))
    assert content(load(spark, str(tmp_path))) == [(1, 1)]


def test_concurrent_append_and_merge_succeed_but_replace_conflicts(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(create_key_value_df(spark, (1, 1)))
    append_writer, merge_writer, replace_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(3)
    )
    append_writer.append(create_key_value_df(spark, (2, 2)))
    merge_writer.merge(create_key_value_df(spark, (1, 3)), ["key"])
    with pytest.raises(FileExistsError):
        replace_writer.replace(replace_writer.read())
    assert content(load(spark, str(tmp_path))) == [(1, 3), (2, 2)]


def test_merge_on_read_uses_skew_join_for_hot_key(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    table = VersionedTable(session, str(tmp_path))
    table.replace(
        session.range(50_000, numPartitions=4).selectExpr(
            "int(if(id < 99, id, 0)) key", "int(id) value"
        )
    )
    table.merge(create_key_value_df(session, (1, 1)), ["key"])

    merged_df = table.read()
    assert len(merged_df.collect()) == 50_000
    merged_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_rejects_change_of_merge_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.merge(create_key_value_df(spark, (1, 1)), ["key"])
    with pytest.raises(ValueError):
        table.merge(create_key_value_df(spark, (1, 1)), ["value"])


def test_writes_preserve_adopted_source_files(spark, tmp_path):
    create_key_value_df(spark, (1, 1), (2, 2)).write.partitionBy("key").parquet(
        f"{tmp_path}/source"
    )
    files_before = sorted(Path(tmp_path, "source").iterdir())
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.adopt(f"{tmp_path}/source", "key int, value int")
    table.merge(create_key_value_df(spark, (2, 9)), ["key"])
    assert content(table.replace(table.read())) == [(1, 1), (2, 9)]
    assert sorted(Path(tmp_path, "source").iterdir()) == files_before


def test_scratch_folder_is_under_shared_folder(spark):
    assert workspace.scratch_folder(spark).startswith(workspace.shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
