import pytest
from lintel.sources.files import Folder
from lintel.sources.tables import Table
from tests.helpers import assert_same_rows, make_df, collect_sorted

SCHEMA = "key string, n int"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


def test_table_is_missing_until_created_and_create_is_idempotent(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(SCHEMA)
    assert collect_sorted(table.read()) == []
    table.append(rows(("a", 1)))
    table.create(SCHEMA)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_replace_can_read_from_same_table_and_retains_previous_version(table, rows):
    table.replace(rows(("a", 1)))
    table.replace(table.read().selectExpr("key", "n + 1 AS n"))
    assert (collect_sorted(table.read()), collect_sorted(table.read(1))) == (
        [("a", 2)],
        [("a", 1)],
    )


def test_batch_append_is_idempotent_after_compaction(table, rows):
    table.append(rows(("a", 1)), batch="monday")
    table.compact()
    table.append(rows(("a", 1)), batch="monday")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_all_batch_ids_are_retained_until_table_is_replaced(table, rows):
    table.append(rows(("a", 1)), batch="first")
    for n in range(1001):
        table.annotate({}, batch=str(n))
    table.append(rows(("a", 1)), batch="first")
    assert collect_sorted(table.read()) == [("a", 1)]
    table.replace(rows(("b", 1)))
    for batch_id in ("new", "first"):
        table.append(rows((batch_id, 2)), batch=batch_id)
    assert collect_sorted(table.read()) == [("b", 1), ("first", 2), ("new", 2)]


def test_appends_are_compacted_to_stay_within_max_folders(spark, tmp_path):
    table = Table(spark, tmp_path, max_folders=3)
    for n in range(8):
        table.append(spark.range(n, n + 1), batch=str(n))
        assert len(table.folders()) <= 3
    assert collect_sorted(table.read()) == [(n,) for n in range(8)]


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(table, rows):
    table.create(SCHEMA)
    table.append(rows(("a", 1)).select("n", "key"))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows(("a", 1)).drop("n"))
    assert collect_sorted(table.read()) == [("a", 1)]


def test_partition_overwrite_does_not_modify_existing_files(table, rows, tmp_path):
    table.replace(rows(("a", 1), ("b", 2), (None, 3)), partition_by=["key"])
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for n in (10, 20):
        table.replace_where(rows(("a", n), ("b", n)), "key = 'a'")
    assert_same_rows(table.read().collect(), [("a", 20), ("b", 2), (None, 3)])
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_version_tracks_latest_commit(spark, table):
    commit_log = Folder(spark, f"{table.path}/_commits")
    for version in range(1, 20):
        commit_log.write_json(f"{version:08d}.json", {})
        assert table.version == version


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_json("1.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.write_json("1.json", {"by": "second"})
    assert folder.read_json("1.json") == {"by": "first"}
