from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hoopledger.schemas import Table
from hoopledger.sources import store as store_module
from hoopledger.sources.files import create_report_df
from hoopledger.sources.scratch import (
    IntermediateTables,
    materialize,
    create_scratch_folder,
)
from hoopledger.sources.store import Store
from tests.helpers import physical_plan, collect_sorted_rows

SCORES = Table("scores", {"id": "int", "value": "int"}, key=("id",))
OTHER = Table("other", SCORES.types)
INITIAL_ROWS = [(n, 0) for n in range(10)]


@pytest.fixture
def scores(spark):
    return lambda rows: create_report_df(spark, rows, SCORES.ddl)


@pytest.fixture
def filled(store, scores):
    with store.transaction() as tx:
        tx.replace(SCORES, scores(INITIAL_ROWS))
    return store


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="scores"):
        store.read(SCORES)


def test_failed_write_rolls_back_all_tables(spark, filled, scores):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "if(id < 99, 1, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"), filled.transaction() as tx:
        tx.replace(OTHER, scores([(1, 1)]))
        tx.replace(SCORES, failing_df)
    assert collect_sorted_rows(filled.read(SCORES)) == INITIAL_ROWS
    assert not filled.snapshot().has(OTHER)


def test_snapshot_isolation_when_table_is_replaced_from_itself(filled):
    old_snapshot = filled.snapshot()
    with filled.transaction() as tx:
        assert tx.replace(
            SCORES, tx.read(SCORES).filter("id < 2"), top=F.max("id")
        ) == {"rows": 2, "top": 1}
        assert collect_sorted_rows(tx.read(SCORES)) == INITIAL_ROWS[:2]
        assert collect_sorted_rows(filled.read(SCORES)) == INITIAL_ROWS
    assert collect_sorted_rows(filled.read(SCORES)) == INITIAL_ROWS[:2]
    assert collect_sorted_rows(old_snapshot.read(SCORES)) == INITIAL_ROWS


def test_upserts_write_patches_and_compact_above_folder_limit(
    filled, scores, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = dict(INITIAL_ROWS)
    for patch, folder_count in (
        ({1: 5, 20: 5}, 2),
        ({}, 2),
        ({1: None, 2: 6}, 3),
        ({20: 7}, 1),
    ):
        with filled.transaction() as tx:
            tx.upsert(SCORES, scores(patch.items()))
        expected |= patch
        assert collect_sorted_rows(filled.read(SCORES)) == sorted(expected.items())
        assert len(filled.snapshot().folders(SCORES)) == folder_count


def test_insert_only_upsert_needs_no_join_on_read(filled, scores):
    def upsert_and_read(rows):
        with filled.transaction() as tx:
            tx.upsert(
                SCORES, scores(rows).withColumn("fresh", col("value") == 1), new="fresh"
            )
        return filled.read(SCORES)

    assert "Join" not in physical_plan(upsert_and_read([(20, 1)]))
    assert collect_sorted_rows(upsert_and_read([(20, 2), (21, 1)])) == [
        *INITIAL_ROWS,
        (20, 2),
        (21, 1),
    ]


def test_second_commit_fails_for_concurrent_transactions(filled, scores):
    with pytest.raises(FileExistsError), filled.transaction() as outer_tx:
        outer_tx.append(SCORES, scores([(30, 0)]))
        with filled.transaction() as inner_tx:
            inner_tx.append(SCORES, scores([(40, 0)]))
    assert collect_sorted_rows(filled.read(SCORES)) == [*INITIAL_ROWS, (40, 0)]


def test_adopting_draft_replaces_tables_and_defers_folder_cleanup(
    spark, filled, scores
):
    (old_folder,) = filled.snapshot().folders(SCORES)
    for name in ("abandoned", "wanted"):
        with filled.draft(name).transaction() as tx:
            tx.replace(SCORES, scores([(1, 1)]))
    with filled.transaction() as tx:
        tx.adopt(filled.draft("wanted"))
    assert collect_sorted_rows(Store(spark, f"file://{filled.root}/").read(SCORES)) == [
        (1, 1)
    ]
    assert filled.unused_folders() == [
        filled.path("drafts/abandoned"),
        filled.path(old_folder),
    ]
    assert Path(filled.path(old_folder)).exists()


def test_draft_name_rejects_path_traversal(store):
    with pytest.raises(ValueError, match="cannot name a folder"):
        store.draft("../elsewhere")


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_intermediate_tables_delete_only_their_own_files(spark):
    def is_on_disk(df):
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    with IntermediateTables(spark) as intermediates:
        first = intermediates.write(spark.range(3))
        second = intermediates.write(first.selectExpr("id + 1 AS id"))
        intermediates.release(first)
        assert not is_on_disk(first) and is_on_disk(second)
        result = materialize(second)
    assert not is_on_disk(second) and result.count() == 3


def test_local_session_without_checkpoint_dir_falls_back_to_local_folder(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    first, second = (Path(create_scratch_folder(stub_session, "any")) for _ in range(2))
    assert first != second and first.parent == second.parent and first.is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "any")
