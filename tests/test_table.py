import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, raise_error, randstr, when

from caskline import Warehouse
from caskline.schema import DATE, KEY, LONG, TEXT, columns
from caskline.session import materialize, overridden, new_scratch_path
from caskline.sources.bookmark import Bookmark
from caskline.sources.table import Table
from tests.awkward import write_snapshot
from tests.support import make_df, get_physical_plan, sale, make_target_df, values

SCHEMA = columns(name=TEXT, date=DATE, bottles=LONG)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "odd [place] {1}"), SCHEMA)


def rows(spark, **years: int | None):
    return make_df(
        spark,
        SCHEMA,
        (
            {"name": name, "date": year and date(year, 6, 1)}
            for name, year in years.items()
        ),
    )


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


def test_create_replaces_existing_rows_with_empty_parquet_table(spark, table):
    table.append(rows(spark, a=2020))
    created = table.create()
    assert table.read().isEmpty()
    assert list(Path(created.path.removeprefix("file:")).glob("*.parquet"))


def test_append_resolves_columns_by_name_or_position(spark, table):
    table.append(spark.sql("SELECT 1 AS bottles, 'ignored' AS other, 'a' AS name"))
    table.append_by_position(
        spark.sql("SELECT 65 AS x, DATE '2021-01-01' AS y, 2 AS z")
    )
    assert values(table.read()) == [("65", date(2021, 1, 1), 2), ("a", None, 1)]


def test_labelled_write_is_idempotent(spark, table):
    first_write = table.append(rows(spark, a=2020), "batch-1")
    assert table.append(rows(spark, b=2020), "batch-1") == first_write
    table.append(rows(spark, c=2020), "batch-11")
    assert values(table.read(), "name") == ["a", "c"]


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(spark, a=2020), "../elsewhere")


def test_replace_from_same_table_preserves_reader_snapshots(spark, table):
    table.append(rows(spark, a=2020, b=2021))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("name = 'a'"))
    assert values(table.read(), "name") == ["a"]
    assert (
        values(snapshot_df, "name")
        == values(table.read(through=1), "name")
        == ["a", "b"]
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(rows(spark, a=2020))
    failing_df = spark.range(0, 4, 1, 4).select(
        when(col("id") < 3, "x").otherwise(raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        write(table, failing_df.toDF("name"), "again")
    assert values(table.read(), "name") == ["a"]
    write(table, rows(spark, b=2020), "again")
    assert "b" in values(table.read(), "name")


def test_write_without_success_marker_is_ignored(spark, table):
    written = table.append(rows(spark, a=2020), "load")
    Path(written.path.removeprefix("file:"), "_SUCCESS").unlink()
    table.append(rows(spark, b=2020), "load")
    assert values(table.read(), "name") == ["b"]
    assert table.superseded() == [written.path]


def test_replace_year_overwrites_only_target_year(spark, table):
    table.append(rows(spark, a=2020, b=2021, c=2022, undated=None))
    written = table.replace_year(2021, rows(spark, d=2021, stray=2020))
    table.append(rows(spark, e=2021, f=2022))
    table.replace_year(2022, rows(spark))
    assert values(table.scan(written), "name") == ["d"]
    assert values(table.read(), "name") == ["a", "d", "e", "undated"]
    table.replace_year(2021, rows(spark, g=2021))
    assert values(table.read(), "name") == ["a", "g", "undated"]


def test_compaction_preserves_rows_and_partitions_by_year(spark, table):
    for _ in range(3):
        table.append(rows(spark, a=2020, b=2021, c=2021, undated=None))
    original_rows = values(table.read())
    compacted_dir = Path(
        table.compact(by_year=True, rows_per_file=4).path.removeprefix("file:")
    )
    for path in table.superseded():
        shutil.rmtree(path.removeprefix("file:"))
    assert values(table.read()) == original_rows
    assert [
        len(list(compacted_dir.glob(f"sale_year={year}/*.parquet")))
        for year in (2020, 2021)
    ] == [1, 2]


def test_compaction_splits_large_year_partition_into_sorted_files(spark, table):
    date_col = expr("date_add(DATE '2021-01-01', int(id % 365)) AS date")
    table.append(
        spark.range(0, 50_000, 1, 8).select(randstr(4_000, 1).alias("name"), date_col)
    )
    files = list(
        Path(table.compact(by_year=True).path.removeprefix("file:")).glob(
            "sale_year=2021/*.parquet"
        )
    )
    dates_per_file = [
        pq.read_table(file, columns=["date"])["date"].to_pylist() for file in files
    ]
    assert len(files) > 1 and sum(map(len, dates_per_file)) == 50_000
    assert all(dates == sorted(dates) for dates in dates_per_file)


def test_read_years_filters_rows_and_prunes_partitions(spark, table):
    table.append(rows(spark, a=2020, b=2021, undated=None))
    assert values(table.read_years(2021, 2021), "name") == ["b"]
    table.compact(by_year=True)
    assert all(
        "sale_year=2021" in path for path in table.read_years(2021, 2021).inputFiles()
    )
    table.append(rows(spark, c=2020, d=2021))
    assert values(table.read_years(2021, 2022), "name") == ["b", "d"]
    assert table.read_years(1999, 1999).isEmpty()


def test_adopted_tables_are_read_in_place_without_modifying_source(
    spark, tmp_path, tmp_path_factory
):
    source = Path(
        write_snapshot(
            tmp_path_factory.mktemp("source"), {"liquor_target": [sale("A")]}
        )
    )
    original_contents = {path: path.read_bytes() for path in source.iterdir()}
    Warehouse.adopt(spark, str(tmp_path), str(source))
    target = Warehouse(spark, str(tmp_path)).target
    target.append(make_target_df(spark, sale("B")))
    assert values(target.read(), KEY) == ["A", "B"]
    target.create()
    assert target.read().isEmpty()
    assert {path: path.read_bytes() for path in source.iterdir()} == original_contents
    assert not any(
        str(source) in path for path in Warehouse(spark, str(tmp_path)).superseded()
    )
    with pytest.raises(FileExistsError):
        Warehouse.adopt(spark, str(tmp_path), str(source))


def test_bookmark_loads_latest_saved_values(spark, tmp_path):
    bookmark = Bookmark(spark, str(tmp_path / "place"))
    assert bookmark.load() == {}
    bookmark.save(files=["é.csv"])
    bookmark.save(position=2)
    assert Bookmark(spark, str(tmp_path / "place")).load() == {"position": 2}
    assert len(bookmark.superseded()) == 1


def test_materialize_supports_glob_characters_in_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, settings), overridden(
        spark, {"spark.checkpoint.dir": str(tmp_path / "shared[1]")}
    ):
        assert values(materialize(spark.range(3), "numbers"), "id") == [0, 1, 2]
    assert list((tmp_path / "shared[1]").glob("numbers-*/_SUCCESS"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, settings), overridden(
        spark, {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    ):
        first_path = new_scratch_path(spark, "work")
        second_path = new_scratch_path(spark, "work")
    assert first_path.startswith("hdfs://cluster/shared/work-")
    assert first_path != second_path


def test_labels_are_extracted_from_directory_names_without_regex(spark, warehouse):
    table = warehouse.target
    table.replace(make_target_df(spark, sale("A"), sale(None)), "graph-20240130T2354")
    table.append(make_target_df(spark, sale("A")), "run_2")
    table.append(make_target_df(spark), "empty")
    labelled_df = table.labelled(*table.writes())
    assert values(labelled_df, KEY, "label") == [
        (None, "graph-20240130T2354"),
        ("A", "graph-20240130T2354"),
        ("A", "run_2"),
    ]
    assert "regexp" not in get_physical_plan(labelled_df.select("label"))
