"""Build a run's status report (merge count and the last day's loads) as rows and as notification messages."""

import html
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    create_map,
    explode,
    expr,
    format_string,
    lit,
    transform,
    when,
)

from caskline.functions import clock
from caskline.functions.text import escape_html
from caskline.schema import LOAD_STATUSES, LOADED

# Message subjects and labels.
STATUS_SUBJECT = "Email Alert:Status of Pipelines and transformations"
COUNT_LABEL = "no. of rows inserted are"
DASHBOARD_LABEL = "Analytics Dashboard"
MERGE_COUNT_SUBJECT = "Rows merged into the target"

_FILE_COLUMNS = ("file_name", "last_load_time", "status")
_SECTIONS = {
    1: ("Rows merged into the target", ("rows_inserted",)),
    2: ("Files loaded in the last day", _FILE_COLUMNS),
    3: (
        "Files partially loaded in the last day",
        (*_FILE_COLUMNS, "first_error_message"),
    ),
    4: ("Files that failed in the last day", (*_FILE_COLUMNS, "first_error_message")),
}


def last_day(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the loads that finished later than one day before ``as_of``, with no upper bound."""
    return history.filter(col("last_load_time") > clock.add_days(clock.at(as_of), -1))


def get_recent_loads(
    history: DataFrame, status: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last day's loads with ``status``: file name, formatted time and, unless successful, first error."""
    if status not in LOAD_STATUSES:
        raise ValueError(f"the status must be one of {LOAD_STATUSES}")
    _, columns = _SECTIONS[LOAD_STATUSES.index(status) + 2]
    return (
        _build_file_sections(history, as_of)
        .filter(col("status") == status)
        .select(*columns)
    )


def _build_file_sections(history: DataFrame, as_of: datetime | None) -> DataFrame:
    loads = last_day(history, as_of).filter(col("status").isin(*LOAD_STATUSES))
    return loads.select(
        (array_position(lit(list(LOAD_STATUSES)), col("status")) + 1)
        .cast("int")
        .alias("section"),
        "file_name",
        clock.format_time(col("last_load_time")).alias("last_load_time"),
        "status",
        when(col("status") != LOADED, col("first_error_message")).alias(
            "first_error_message"
        ),
    )


def build_status_digest(
    merge_metrics: DataFrame, history: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the report rows from the load history and ``rows_inserted`` in the single-row ``merge_metrics``.

    Section 1 is the merge count; 2, 3 and 4 are the loaded, partially loaded and failed files.
    """
    count_section = merge_metrics.select(lit(1).alias("section"), "rows_inserted")
    return count_section.unionByName(
        _build_file_sections(history, as_of), allowMissingColumns=True
    )


def render_status_message(
    digest: DataFrame, dashboard_url: str | None = None
) -> DataFrame:
    """Render the digest as one HTML message, ending with a dashboard link if a URL is given.

    Rows are rendered on the executors. The body is a single value whose size grows with the daily file count.
    """
    link = (
        f'<p><a href="{html.escape(dashboard_url)}">{DASHBOARD_LABEL}</a></p>'
        if dashboard_url
        else ""
    )
    when_clauses = " ".join(
        f"WHEN {section} THEN array({', '.join(f'string({name})' for name in columns)})"
        for section, (_, columns) in _SECTIONS.items()
    )
    escaped_cells = array_join(
        transform(expr(f"CASE section {when_clauses} END"), escape_html),
        "</td><td>",
        "",
    )
    tables = [
        _render_html_table(section, heading, columns)
        for section, (heading, columns) in _SECTIONS.items()
    ]
    return digest.withColumn(
        "html_row", format_string("<tr><td>%s</td></tr>\n", escaped_cells)
    ).agg(
        lit(STATUS_SUBJECT).alias("subject"),
        lit("text/html").alias("mime_type"),
        concat(lit("<html><body>"), *tables, lit(f"{link}</body></html>")).alias(
            "body"
        ),
    )


def _render_html_table(section: int, heading: str, columns: tuple[str, ...]) -> Column:
    rows = expr(
        f"array_join(sort_array(collect_list(html_row) FILTER (WHERE section = {section})), '')"
    )
    header_cells = "".join(
        f"<th>{name.replace('_', ' ').capitalize()}</th>" for name in columns
    )
    opening_html = (
        f'<h3>{heading}</h3>\n<table border="1" cellpadding="4" style="border-collapse: collapse">\n'
        f'<thead><tr style="background-color: #e8eef4">{header_cells}</tr></thead>\n<tbody>\n'
    )
    return concat(lit(opening_html), rows, lit("</tbody>\n</table>\n"))


def format_count_message(count: Column) -> Column:
    """Format the count as a plain-text message, or null if the count is null."""
    return concat(lit(f"{COUNT_LABEL} "), count.cast("string"))


def build_count_messages(merge_metrics: DataFrame) -> DataFrame:
    """Build a plain-text and a Markdown message reporting ``rows_inserted`` from ``merge_metrics``."""
    count = col("rows_inserted")
    bodies = create_map(
        lit("text/plain"),
        format_count_message(count),
        lit("text/markdown"),
        format_string("| rows_inserted |\n| ---: |\n| %d |", count),
    )
    return merge_metrics.select(
        lit(MERGE_COUNT_SUBJECT).alias("subject"),
        explode(bodies).alias("mime_type", "body"),
    )
