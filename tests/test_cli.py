import pytest

from caskline.cli import main
from caskline.schema import KEY, MANUAL_ENTRIES_SCHEMA
from tests.support import make_csv_line, get_data_dir, make_df, upload_to_stage, values


def test_cli_end_to_end(spark, warehouse, stage, tmp_path, capsys):
    def run(command, *arguments):
        main([command, warehouse.root, *arguments])
        return capsys.readouterr().out

    entries_path = str(tmp_path / "entries")
    make_df(
        spark, MANUAL_ENTRIES_SCHEMA, [{"entry_id": 7, "literals": ["too short"]}]
    ).write.parquet(entries_path)
    line = make_csv_line("A", store_name='"SMITH, SON"', sale_dollars="2.5")
    upload_to_stage(stage, "a.csv", line, line, make_csv_line("B"))

    run("init")
    assert "files_pending  | 1" in run("status", stage.path)
    assert "1 files read" in run(
        "load", stage.path, "--quote", '"', "--as-of", "2024-01-31"
    )
    assert "2024-02-01 00:00:00" in run("cycle", "--as-of", "2024-02-01")
    assert "no changes" in run("cycle", "--if-changed")
    assert "1 values for 24 columns" in run("insert", entries_path, "monday")
    run("delete", "--key", "B")
    for maintenance_args in (
        ["sync"],
        ["upsert"],
        ["dedup"],
        ["reload-year", "2021"],
        ["compact"],
        ["publish"],
    ):
        run(*maintenance_args)

    assert values(warehouse.revenue.read()) == [("SMITH, SON", None, 2.5, 2021)]
    assert "SMITH, SON|5.0" in run("sql", "SELECT * FROM year_results(2021)")
    assert "liquor_target/0000000001" in run("superseded")
    assert values(spark.read.parquet(run("rollback", "2024-02-01").strip()), KEY) == [
        "A",
        "A",
        "B",
    ]
    run("undo", "2024-02-01", "bring-back")
    assert values(warehouse.landing.read(), KEY) == ["A", "A", "B"]


def test_individual_tasks_and_published_tables(
    spark, warehouse, stage, capsys, monkeypatch
):
    def run(command, *arguments):
        main([command, warehouse.root, *arguments])
        return capsys.readouterr().out

    upload_to_stage(
        stage,
        "a.csv",
        make_csv_line("A", store_number="1", store_name="smith", sale_dollars="2.5"),
    )
    run("load", stage.path)
    assert "1 changes archived" in run("consume")
    assert "merge" in run("merge", "--as-of", "2024-02-01") and "graph" in run(
        "fan-out"
    )
    # Use an availableNow trigger so that recurring commands run once and terminate.
    monkeypatch.setattr(
        "caskline.streaming.runner._trigger", lambda interval: {"availableNow": True}
    )
    for job in (["merge", "--every"], ["fan-out", "--every", "2 minutes"], ["tasks"]):
        run(*job)
    assert values(warehouse.run_log.read(), "task") == ["graph"] * 3 + ["merge"] * 2

    for job in ("year-tables", "clean", "star"):
        run(job)
    assert "smith     |2.5" in run("sql", "SELECT * FROM sales_2021")
    assert "smith" not in run("year-tables", "--check")
    assert values(spark.table("liquor_clean"), "store_name") == ["SMITH"]
    assert values(
        spark.sql("SELECT * FROM fact_sales JOIN dim_store USING (store_key)"),
        "store_name",
    ) == ["smith"]


def test_builtin_query_writes_parquet_output(spark, tmp_path):
    main(
        [
            "query",
            "vendor_margin",
            get_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "margins"),
        ]
    )
    assert "margin_rate" in spark.read.parquet(str(tmp_path / "margins")).columns


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "nowhere"])
    assert "annual_revenue" in capsys.readouterr().err
