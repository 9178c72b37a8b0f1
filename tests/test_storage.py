"""Tests for table storage, database copies and backups, and catalog views."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from shelftrail.execution import materialize, get_shared_dir
from shelftrail.sources import catalog
from shelftrail.sources.copies import DatabaseCopyManager, copy_tables, prototype
from shelftrail.sources.database import Database, unused_folders
from tests.feeds import make_raw_row, make_raw_df
from tests.support import row_multiset


def ids(df):
    return sorted(row.id for row in df.collect())


def collect_ids_by_table(database):
    return {name: ids(database.read(name)) for name in database.tables()}


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def copies(spark, tmp_path):
    return DatabaseCopyManager(spark, str(tmp_path / "copies"))


def test_replace_from_same_table_preserves_reader_snapshot(spark, database):
    original_df = database.replace("t", spark.range(2))
    database.replace("t", database.read("t").selectExpr("id + 10 AS id"))
    assert (ids(original_df), ids(Database(spark, database.location).read("t"))) == (
        [0, 1],
        [10, 11],
    )


def test_reader_sees_tables_published_by_another_instance(spark, database):
    reader = Database(spark, database.location)
    assert collect_ids_by_table(reader) == {}
    for row_count in (1, 2, 3):
        database.replace("t", spark.range(row_count))
    assert collect_ids_by_table(reader) == {"t": [0, 1, 2]}


def test_failed_write_leaves_table_unchanged(spark, database):
    database.replace("t", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('made-up failure'), id) AS id"
    )
    for write in (database.replace, database.append):
        with pytest.raises(PySparkException):
            write("t", failing_df)
    assert collect_ids_by_table(database) == {"t": [0, 1]}


def test_append_enforces_schema_and_skips_replayed_batches(spark, database):
    database.create("t", "id INT")
    assert collect_ids_by_table(database) == {"t": []}
    for row_id, batch in enumerate([None, ("a", 0), ("a", 0), ("b", 0), ("a", 1)]):
        database.append("t", spark.range(row_id, row_id + 1), batch)
    database.create("t", "other STRING")
    assert (database.read("t").dtypes, collect_ids_by_table(database)) == (
        [("id", "int")],
        {"t": [0, 1, 3, 4]},
    )
    with pytest.raises(ValueError):
        database.append("t", spark.range(1).selectExpr("id", "id AS extra"))


def test_only_replaced_and_unpublished_folders_are_reported_as_unused(
    spark, database, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "outside"))
    database.attach("t", "id BIGINT", str(tmp_path / "outside"))
    database.replace("t", spark.range(2))
    replaced_path = database.path(database.table("t").folders[0])
    partitioned = database.write(
        "t", spark.range(3).selectExpr("id", "id > 0 AS late"), split_by="late"
    )
    database.publish({"t": partitioned.only("late=true")})
    assert collect_ids_by_table(database) == {"t": [1, 2]}
    unpublished_path = database.path(partitioned.only("late=false").folders[0])
    assert sorted(unused_folders([database])) == sorted(
        [replaced_path, unpublished_path]
    )


def test_copy_tables_overwrites_target_with_deep_copy(spark, database, tmp_path):
    target = Database(spark, str(tmp_path / "target"))
    target.replace("outdated", spark.range(1))
    database.replace("t", spark.range(2))
    database.create("empty", "id BIGINT")
    copy_tables(database, target)
    assert collect_ids_by_table(target) == {"t": [0, 1], "empty": []}
    assert all("/target/" in path for path in target.read("t").inputFiles())

    target.append("t", spark.range(1))
    assert ids(database.read("t")) == [0, 1]


def test_backups_expire_by_age_and_rerun_overwrites_only_same_date(
    spark, database, copies
):
    for day, row_count in [(1, 1), (3, 2), (4, 3), (10, 4), (10, 5)]:
        database.replace("t", spark.range(row_count))
        copies.backup_tables(database, january(day))
    counts = {day: backup.read("t").count() for day, backup in copies.backups().items()}
    assert counts == {january(4): 3, january(10): 5}
    unused = [
        path.partition("/copies/")[2].split("/")[0] for path in copies.unused_folders()
    ]
    assert unused == ["backup_20240101", "backup_20240103", "backup_20240110"]


def test_copies_share_no_files_and_isolate_corruption(spark, database, copies):
    database.replace("t", spark.range(3))
    for day in (1, 2):
        copies.backup_tables(database, january(day), also=["dev", "eoy_2024"])
    databases = [database, *[copies[name] for name in copies.names()]]
    files = [file for db in databases for file in db.read("t").inputFiles()]
    assert len(databases) == 5 and len(files) == len(set(files))

    for file in copies["backup_20240102"].read("t").inputFiles():
        Path(file.removeprefix("file:")).write_text(
            "damage that is made up for the test"
        )
    copies.backup_tables(database, january(3))
    for name in ("backup_20240101", "backup_20240103", "dev", "eoy_2024"):
        assert collect_ids_by_table(copies[name]) == {"t": [0, 1, 2]}
    copies.backup_tables(database, january(2))
    assert collect_ids_by_table(copies["backup_20240102"]) == {"t": [0, 1, 2]}


def test_failed_backup_does_not_expire_existing_backups(
    spark, database, copies, tmp_path
):
    database.replace("t", spark.range(1))
    copies.backup_tables(database, january(1))
    database.attach("lost", "id BIGINT", str(tmp_path / "missing"))
    with pytest.raises(AnalysisException):
        copies.backup_tables(database, january(20))
    assert list(copies.backups()) == [january(1)]


def test_named_copy_is_retained_after_backup_expires(spark, database, copies):
    database.replace("t", spark.range(1))
    copies.backup_tables(database, january(1), also=["kept"])
    copies.backup_tables(database, january(20))
    assert copies.names() == ["backup_20240120", "kept"]
    assert collect_ids_by_table(copies["kept"]) == {"t": [0]}
    assert copies.unused_folders() == [copies["backup_20240101"].location]


def test_restore_matches_backup_or_leaves_database_unchanged(spark, database, copies):
    database.replace("t", spark.range(1))
    copies.backup_tables(database, january(1))
    database.replace("t", spark.range(2))
    database.replace("added_later", spark.range(1))

    with pytest.raises(LookupError, match="no backup of 2024-01-02"):
        copies.restore_tables(january(2), database)
    assert collect_ids_by_table(database) == {"t": [0, 1], "added_later": [0]}
    copies.restore_tables(january(1), database)
    assert (
        collect_ids_by_table(database)
        == collect_ids_by_table(copies.backups()[january(1)])
        == {"t": [0]}
    )


def test_prototype_cleans_up_on_error_and_leaves_source_unchanged(spark, database):
    database.replace("core.t", spark.range(1))
    with pytest.raises(ZeroDivisionError), prototype(
        database, {"core.t": {"r": "INT"}}
    ) as views:
        assert spark.table(views["core.t"]).first().asDict() == {"id": 0, "r": None}
        raise ZeroDivisionError
    assert not spark.catalog.databaseExists(views["core.t"].partition(".")[0])
    assert row_multiset(database.read("core.t")) == row_multiset([(0,)])


def test_staging_view_reflects_appends_to_raw_table(spark, tmp_path):
    database = Database(spark, str(tmp_path / "shop's data"))

    def append_and_register(*skus):
        database.append(
            "staging.raw", make_raw_df(spark, [make_raw_row(sku=sku) for sku in skus])
        )
        catalog.register_database(database, "followed", ["staging"])

    append_and_register()
    run_time = datetime(2024, 1, 1)
    catalog.save_staging_view(
        spark, "followed_staging.v", "followed_staging.raw", run_time
    )
    assert spark.table("followed_staging.v").isEmpty()
    append_and_register("a")
    append_and_register("b")
    assert row_multiset(
        spark.table("followed_staging.v").select("product_nk")
    ) == row_multiset([("a",), ("b",)])


def test_tables_are_found_by_pattern_and_by_literal_prefix(spark, tmp_path):
    for name in ("found_a", "foundxb"):
        catalog.create_database(spark, name, str(tmp_path / name))
    for name in ("found_a.day_1", "found_a.day_tmp", "found_a.dayx2", "foundxb.day_3"):
        catalog.save_view(spark, name, "SELECT 1 AS v")
    catalog.save_view(spark, "day_of_this_session", "SELECT 1 AS v")

    matched_tables = catalog.find_tables(spark, "FOUND%", "Day__", exclude="%2")
    assert matched_tables == ["found_a.day_1", "foundxb.day_3"]
    union_df = catalog.union_by_prefix(spark, "found_a", "DAY_", skip="%TMP")
    assert row_multiset(union_df) == row_multiset([("day_1", 1)])

    assert row_multiset(
        catalog.table_values(spark, "found_a.day_1", "v", default=[7])
    ) == row_multiset([(1, 1)])
    assert row_multiset(
        catalog.table_values(spark, "found_a.absent", "v", default=[7])
    ) == row_multiset([(7, 0)])
    with pytest.raises(AnalysisException):
        catalog.table_values(spark, "found_a.absent", "v")


def test_shared_dir_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(get_shared_dir(spark).removeprefix("file:")).parent == checkpoint_dir


def test_materialize_writes_to_shared_dir_and_leaves_no_persisted_rdds(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    assert ids(materialize(spark.range(3))) == [0, 1, 2]
    (output_dir,) = set(shared_dir.iterdir()) - existing_paths
    assert any(output_dir.glob("part-*"))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
