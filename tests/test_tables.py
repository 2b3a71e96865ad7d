import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tracklake import NotStored
from tracklake.frames import create_small_df
from tracklake.sources.scratch import materialize, scratch_scope, get_scratch_root
from tracklake.sources.tables import KeyedTable, Table, filter_by_keys


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "t"))


def make_versioned_df(spark, *rows):
    return create_small_df(spark, rows, "key string, version int, value string")


def make_keyed_table(spark, path):
    return KeyedTable(spark, str(path), ["key"], ["version"])


def test_reading_unwritten_table_raises_not_stored(table):
    assert not table.exists()
    with pytest.raises(NotStored):
        table.read()


def test_failed_write_keeps_previous_version_current(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert table.read().count() == 2


def test_superseded_versions_are_listed_but_not_deleted(spark, lake):
    first_version_df = lake.gold("t").replace(spark.range(3))
    lake.gold("t").replace(spark.range(1))
    assert lake.superseded() == [f"{lake.root}/gold/t/00000001-snapshot"]
    assert first_version_df.count() == 3


def test_append_after_withdraw_excludes_previous_rows(spark, table):
    table.replace(spark.range(3))
    table.withdraw()
    assert not table.exists() and len(table.superseded()) == 1
    table.append(spark.range(7, 8))
    assert table.read().collect() == [(7,)]


def test_unseen_filters_out_existing_keys(spark, table):
    assert table.unseen(spark.range(2), "id").count() == 2
    table.append(spark.range(3))
    table.append(spark.range(4, 5))
    assert sorted(table.unseen(spark.range(2, 6), "id").collect()) == [(3,), (5,)]


def test_upserts_are_order_independent(spark, tmp_path):
    batches = [
        [("a", 1, "old"), ("b", 1, "only")],
        [("a", 3, None), ("a", 2, "middle")],
        [("a", 1, "old"), ("c", 1, "new")],
    ]
    for i, permutation in enumerate(
        itertools.islice(itertools.permutations(batches), 0, 6, 2)
    ):
        table = make_keyed_table(spark, tmp_path / str(i))
        for batch in permutation:
            table.upsert(make_versioned_df(spark, *batch))
        assert sorted(table.read().collect()) == [
            ("a", 3, None),
            ("b", 1, "only"),
            ("c", 1, "new"),
        ]


def test_rows_without_ordering_columns_have_lowest_precedence(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.replace(
        make_versioned_df(spark, ("a", 0, "loaded"), ("b", 0, "loaded")).drop("version")
    )
    table.upsert(make_versioned_df(spark, ("a", -5, "updated")))
    assert dict(table.read().select("key", "value").collect()) == {
        "a": "updated",
        "b": "loaded",
    }


def test_change_feed_is_available_until_compaction(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.replace(make_versioned_df(spark, ("a", 1, "x"), ("b", 1, "y")))
    table.upsert(make_versioned_df(spark, ("a", 2, "z"), ("b", 1, "y"), ("c", 1, "w")))
    assert sorted(table.changes_since(1).collect()) == [
        ("a", 1, "x", False),
        ("a", 2, "z", True),
        ("c", 1, "w", True),
    ]
    assert table.changes_since(2).isEmpty()

    table.upsert(make_versioned_df(spark, ("b", 0, "late")))
    assert len(table.current()) == 3
    table.compact()
    assert len(table.current()) == 1 and table.changes_since(2) is None
    assert sorted(table.read().collect()) == [
        ("a", 2, "z"),
        ("b", 1, "y"),
        ("c", 1, "w"),
    ]


def test_key_lookup_skips_non_matching_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), lookup="key")
    table.replace(
        spark.range(8000, numPartitions=8).selectExpr("md5(string(id)) AS key")
    )
    matched_df = filter_by_keys(table.read(), spark.sql("SELECT md5('77') AS key"))
    assert len(matched_df.collect()) == 1
    plan = matched_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() == 1000


def test_scratch_files_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_scratch_root(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
