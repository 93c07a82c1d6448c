"""Test round trips through files, batch tables and databases, and scratch directory placement."""

from itertools import product
from types import SimpleNamespace

import pytest

from ledgerlex.sources import schemas, scratch
from ledgerlex.sources.batch_table import BatchTable
from ledgerlex.sources.exports import restore_exports
from ledgerlex.sources.files import read_csv, write_and_reload
from ledgerlex.sources.literals import create_small_df
from tests.support.compare import assert_same_rows

PAIRS_SCHEMA = "name string, n int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, PAIRS_SCHEMA)


def cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_large_export_is_split_into_files_with_headers(spark, tmp_path):
    lines = [
        ("a.csv", 1, "any header"),
        *(("a.csv", i, f"O{i},u,p") for i in range(2, 12)),
    ]
    archive_df = create_small_df(spark, lines, schemas.TABLES["order_csv_lines"])
    restore_exports(archive_df, f"{tmp_path}/csv", schemas.ORDERS, lines_per_piece=4)
    assert len(list(tmp_path.glob("csv/*/part-*"))) == 3
    [first_file] = tmp_path.glob("csv/*.0/part-*")
    assert first_file.read_text() == "any header\nO2,u,p\nO3,u,p\nO4,u,p\n"
    actual_df = read_csv(spark, f"{tmp_path}/csv", schemas.ORDERS).select("order_id")
    assert_same_rows(actual_df, [(f"O{i}",) for i in range(2, 12)])


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, pairs, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_and_reload(pairs(("old", 1)), str(tmp_path), ["name"])
        stored_df = write_and_reload(
            pairs(("007", 2), ("a/é:\t", 3), ("", 4)), str(tmp_path), ["name"]
        )
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert_same_rows(stored_df, [("007", 2), ("a/é:\t", 3), (None, 4)])


def test_batch_writes_upsert_by_key(spark, pairs, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), PAIRS_SCHEMA, key=["name"], partition_by=["n"]
    )
    assert table.read().collect() == []
    table.write(pairs(("a", 1), ("a", 1), ("b", 1), (None, 1)))
    table.write(pairs(("a", 2), ("c", 2), (None, 2)))
    table.write(pairs())
    table.write(pairs(("c", 3), ("c", 4)))
    expected = [("a", 2), ("b", 1), ("c", 3), ("c", 4), (None, 2)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(before=1), [("a", 1), ("a", 1), ("b", 1), (None, 1)])
    table.compact(through=1)
    assert_same_rows(table.read(), expected)
    assert not any("batch=0" in path for path in table.read().inputFiles())


def test_uncommitted_batch_is_ignored_then_overwritten(spark, pairs, tmp_path):
    table = BatchTable(spark, str(tmp_path), PAIRS_SCHEMA)
    table.write(pairs(("a", 1)))
    table.write(pairs(("half written", 2)))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1)])
    table.write(pairs(("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_compaction_expires_only_directories_written_by_same_instance(
    spark, pairs, tmp_path
):
    BatchTable(spark, str(tmp_path), PAIRS_SCHEMA, key=["name"]).write(
        pairs(("earlier run", 0))
    )
    table = BatchTable(spark, str(tmp_path), PAIRS_SCHEMA, key=["name"])
    for batch_no in (1, 2, 3):
        table.write(pairs(("a", batch_no)))
        table.compact()
    remaining_dirs = sorted(path.name for path in tmp_path.iterdir())
    assert remaining_dirs == ["batch=0", "batch=3", "compacted=2", "compacted=3"]
    assert_same_rows(table.read(), [("earlier run", 0), ("a", 3)])


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.create_scratch_folder(
        spark, "test"
    )
