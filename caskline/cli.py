"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from caskline import schema
from caskline.analytics.revenue import register_year_results
from caskline.audit.loads import summarize_backlog
from caskline.operators.parsing import CsvFormat
from caskline.plans import cycle, edits, merging, pipeline, publish, star
from caskline.plans.ingest import Loader, recover_quarantined_rows
from caskline.queries.catalog import get_query_description, discover_queries
from caskline.session import build_session
from caskline.sources.stage import Stage
from caskline.sources.warehouse import Warehouse
from caskline.streaming.cycles import start_cycles, start_merges, start_tasks
from caskline.streaming.ingest import start_ingest

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("caskline").setLevel(logging.INFO)
    spark = build_session()
    if options.command == "query":
        _write_or_show(
            discover_queries()[options.name](spark, options.snapshot), options
        )
    else:
        options.job(Warehouse(spark, options.warehouse), options)


def _init(warehouse: Warehouse, options: Options) -> None:
    """Create empty tables, replacing existing ones, or register existing Parquet tables in place."""
    if options.adopt:
        Warehouse.adopt(warehouse.spark, warehouse.root, options.adopt)
    else:
        pipeline.create_tables(warehouse)


def _load(warehouse: Warehouse, options: Options) -> None:
    """Load staged files that have not been processed yet."""
    destination = warehouse.target if options.into == "target" else warehouse.landing
    file_count = Loader(warehouse, destination).load(
        _build_stage(warehouse, options), as_of=options.as_of
    )
    print(f"{file_count} files read")


def _cycle(warehouse: Warehouse, options: Options) -> None:
    """Merge, replace annual revenue, archive the changes, report and log the run."""
    run_job = cycle.run_if_changed if options.if_changed else cycle.run_cycle
    _print_run(warehouse, run_job(warehouse, options.as_of, options.dashboard_url))


def _run(warehouse: Warehouse, options: Options) -> None:
    """Load the new files and run one cycle."""
    run_job = (
        pipeline.initial_load if options.from_scratch else pipeline.incremental_run
    )
    _print_run(
        warehouse,
        run_job(
            _build_stage(warehouse, options),
            warehouse,
            options.as_of,
            options.dashboard_url,
        ),
    )


def _watch(warehouse: Warehouse, options: Options) -> None:
    """Load files as they arrive and run a cycle whenever changes are pending, until stopped."""
    start_ingest(_build_stage(warehouse, options), warehouse, interval=options.poll)
    start_cycles(warehouse, options.every, options.dashboard_url)
    warehouse.spark.streams.awaitAnyTermination()


def _merge(warehouse: Warehouse, options: Options) -> None:
    """Merge whether or not anything changed, and log the number of rows inserted."""
    _run_or_schedule_task(
        warehouse,
        cycle.MERGE_AND_NOTIFY_TASK if options.notify else cycle.MERGE_TASK,
        options,
    )


def _fan_out(warehouse: Warehouse, options: Options) -> None:
    """Merge, then replace annual revenue and archive the changes in parallel."""
    _run_or_schedule_task(warehouse, cycle.GRAPH_TASK, options)


def _consume(warehouse: Warehouse, options: Options) -> None:
    """Archive the pending changes without merging."""
    print(f"{cycle.consume_changes(warehouse).count()} changes archived")


def _tasks(warehouse: Warehouse, options: Options) -> None:
    """Run the fan-out every minute and, if changes are pending, a cycle every three minutes, until stopped."""
    start_tasks(warehouse, options.dashboard_url).awaitTermination()


def _year_tables(warehouse: Warehouse, options: Options) -> None:
    """Write each year's totals per store name to a new sales_<year> table, or show which are stale."""
    if options.check:
        _write_or_show(
            publish.check_year_tables(warehouse, options.years).filter(
                "state <> 'same'"
            ),
            options,
        )
    else:
        publish.write_year_tables(warehouse, options.years)


def _clean(warehouse: Warehouse, options: Options) -> None:
    """Rebuild liquor_clean, a copy of the target with standardized spelling and corrected codes."""
    publish.publish_clean_sales(warehouse)


def _star(warehouse: Warehouse, options: Options) -> None:
    """Build or refresh fact_sales, dim_store and dim_item from the target."""
    star.refresh_star_schema(warehouse, options.as_of)


def _recover(warehouse: Warehouse, options: Options) -> None:
    """Load quarantined lines that can be parsed with different format options."""
    print(
        f"{recover_quarantined_rows(warehouse, _build_csv_format(options), options.as_of).count()} lines recovered"
    )


def _status(warehouse: Warehouse, options: Options) -> None:
    """Show the ingest backlog and whether changes are pending."""
    summarize_backlog(
        _build_stage(warehouse, options).listing(), warehouse.history.read()
    ).show(vertical=True, truncate=False)
    print(f"changes pending: {warehouse.feed.has_changes()}")


def _insert(warehouse: Warehouse, options: Options) -> None:
    """Insert manual entries into landing and show any that were rejected."""
    entries = warehouse.spark.read.schema(schema.MANUAL_ENTRIES_SCHEMA).parquet(
        options.entries
    )
    result = edits.insert_entries(warehouse, entries, options.as_of, options.label)
    result.refused.select("entry_id", "reason").show(truncate=False)


def _delete(warehouse: Warehouse, options: Options) -> None:
    """Delete invoice lines from landing and the target."""
    keys = (
        warehouse.spark.read.parquet(options.requests)
        if options.requests
        else options.key
    )
    edits.delete_lines(warehouse, keys, options.as_of)


def _upsert(warehouse: Warehouse, options: Options) -> None:
    """Update the store name of existing invoice lines and insert new ones."""
    merging.upsert(
        warehouse.landing.read(), warehouse.target, options.as_of, options.strict
    )


def _sync(warehouse: Warehouse, options: Options) -> None:
    """Apply corrections and deletes since the last sync to the target."""
    merging.sync_target(warehouse, options.as_of)


def _dedup(warehouse: Warehouse, options: Options) -> None:
    """Deduplicate the target, keeping one row per invoice line."""
    merging.remove_repeats(warehouse.target)


def _reload_year(warehouse: Warehouse, options: Options) -> None:
    """Replace one year of the target from landing."""
    landing = warehouse.landing.read_years(options.year, options.year)
    merging.backfill_year(landing, warehouse.target, options.year, options.as_of)


def _rollback(warehouse: Warehouse, options: Options) -> None:
    """Write a point-in-time snapshot of landing and print its path."""
    print(publish.restore_landing(warehouse, options.moment).current()[0].path)


def _undo(warehouse: Warehouse, options: Options) -> None:
    """Roll back landing in place to an earlier timestamp. Run sync to propagate this to the target."""
    edits.roll_back_landing(warehouse, options.moment, options.label, options.as_of)


def _publish(warehouse: Warehouse, options: Options) -> None:
    """Rebuild annual revenue and the dashboard tiles, for example after a repair."""
    publish.rebuild_revenue(warehouse)
    publish.refresh_dashboard(warehouse)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact the tables into appropriately sized files."""
    pipeline.compact_tables(warehouse)


def _superseded(warehouse: Warehouse, options: Options) -> None:
    """List paths that are no longer referenced, without deleting them."""
    for path in warehouse.superseded():
        print(path)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run Spark SQL over the tables, sales_<year>, pending_changes and year_results(year)."""
    warehouse.create_views()
    register_year_results(warehouse.landing.read())
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _run_or_schedule_task(warehouse: Warehouse, task: str, options: Options) -> None:
    if options.every:
        start_merges(warehouse, options.every, task).awaitTermination()
    else:
        _print_run(warehouse, cycle.run_task(warehouse, task, options.as_of))


def _build_stage(warehouse: Warehouse, options: Options) -> Stage:
    return Stage(warehouse.spark, options.stage, _build_csv_format(options))


def _build_csv_format(options: Options) -> CsvFormat:
    allow_ragged_rows = not options.exact_width
    return CsvFormat(
        options.delimiter,
        options.header_lines,
        options.quote,
        allow_ragged_rows,
        options.month_first,
    )


def _print_run(warehouse: Warehouse, run: cycle.Run | None) -> None:
    if run is None:
        print("no changes are pending")
    else:
        warehouse.run_log.scan(warehouse.run_log.find(run.label)).show(truncate=False)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, format_args, as_of_args, report_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument("warehouse", help="the folder that holds the tables")
    format_args.add_argument("--delimiter", default=",", help="the sign between fields")
    format_args.add_argument(
        "--quote", help="the sign that may enclose a field (default: none)"
    )
    format_args.add_argument(
        "--header-lines", type=int, default=1, help="lines to skip in each file"
    )
    format_args.add_argument(
        "--exact-width",
        action="store_true",
        help="reject rows without exactly 24 fields",
    )
    format_args.add_argument(
        "--month-first", action="store_true", help="accept dates as MM/dd/yyyy too"
    )
    stage_args = argparse.ArgumentParser(add_help=False, parents=[format_args])
    stage_args.add_argument("stage", help="the folder of CSV files")
    as_of_args.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the clock, in UTC (default: now)"
    )
    report_args.add_argument(
        "--dashboard-url", help="the link at the end of the status message"
    )
    output_args.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="caskline", description="Incremental ELT and sales analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[warehouse_args, *parents],
            help=job.__doc__,
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("init", _init).add_argument(
        "--adopt", metavar="FOLDER", help="a folder of <table>.parquet"
    )
    add_command("load", _load, stage_args, as_of_args).add_argument(
        "--into", choices=["landing", "target"]
    )
    add_command("cycle", _cycle, as_of_args, report_args).add_argument(
        "--if-changed", action="store_true"
    )
    run_parser = add_command("run", _run, stage_args, as_of_args, report_args)
    run_parser.add_argument(
        "--from-scratch",
        action="store_true",
        help="start from empty tables, replacing old ones",
    )
    watch_parser = add_command("watch", _watch, stage_args, report_args)
    watch_parser.add_argument(
        "--poll", default="1 minute", help="how often to look for files"
    )
    watch_parser.add_argument(
        "--every", default="3 minutes", help="how often to look for changes"
    )
    schedule_args = argparse.ArgumentParser(add_help=False, parents=[as_of_args])
    schedule_args.add_argument(
        "--every",
        nargs="?",
        const="1 minute",
        help="repeat until stopped (default: every minute)",
    )
    add_command("merge", _merge, schedule_args).add_argument(
        "--notify", action="store_true", help="post the count too"
    )
    add_command("fan-out", _fan_out, schedule_args)
    add_command("consume", _consume)
    add_command("tasks", _tasks, report_args)
    year_tables_parser = add_command("year-tables", _year_tables, output_args)
    year_tables_parser.add_argument(
        "--years", type=int, nargs="+", default=publish.REPORTED_YEARS
    )
    year_tables_parser.add_argument(
        "--check", action="store_true", help="compare the stored tables with landing"
    )
    add_command("clean", _clean)
    add_command("star", _star, as_of_args)
    add_command("recover", _recover, format_args, as_of_args)
    add_command("status", _status, stage_args)
    insert_parser = add_command("insert", _insert, as_of_args)
    insert_parser.add_argument(
        "entries", help="Parquet with entry_id, entered_at and literals"
    )
    insert_parser.add_argument(
        "label",
        help="a new name for this batch; a retry under it inserts nothing twice",
    )
    key_group = add_command("delete", _delete, as_of_args).add_mutually_exclusive_group(
        required=True
    )
    key_group.add_argument("--key", help="one invoice line")
    key_group.add_argument("--requests", help=f"Parquet with a column {schema.KEY}")
    add_command("upsert", _upsert, as_of_args).add_argument(
        "--strict", action="store_true", help="refuse if ambiguous"
    )
    add_command("sync", _sync, as_of_args)
    add_command("dedup", _dedup)
    add_command("reload-year", _reload_year, as_of_args).add_argument("year", type=int)
    add_command("rollback", _rollback).add_argument(
        "moment", type=datetime.fromisoformat
    )
    undo_parser = add_command("undo", _undo, as_of_args)
    undo_parser.add_argument("moment", type=datetime.fromisoformat)
    undo_parser.add_argument(
        "label", help="a new name for this undo; a retry under it undoes nothing twice"
    )
    add_command("publish", _publish)
    add_command("compact", _compact)
    add_command("superseded", _superseded)
    add_command("sql", _sql, output_args).add_argument("statement")
    query_parser = subparsers.add_parser(
        "query",
        parents=[output_args],
        help="Run a ready-made job or report on a snapshot.",
        epilog="\n".join(
            f"{name:28}{get_query_description(query_fn)}"
            for name, query_fn in discover_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those listed below",
    )
    query_parser.add_argument("snapshot", help="a folder of <table>.parquet")
    return parser
