"""Landing inserts and deletes. All such changes go through this module so that the change log stays complete."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from caskline.functions import clock
from caskline.operators.changes import get_ids_inserted_after, get_landing_as_of
from caskline.operators.joins import KeySet, get_distinct_keys
from caskline.operators.parsing import filter_valid_rows, parse_entries
from caskline.schema import DELETE, INSERT, KEY, SALE_COLUMNS
from caskline.session import cached
from caskline.sources.table import Table, new_label
from caskline.sources.warehouse import Warehouse

DELETE_LABEL = "delete-lines"
_MAX_YEARS_FOR_PARTIAL_REWRITE = 5


@dataclass(frozen=True)
class InsertEntriesResult:
    """Result of inserting manual entries: accepted rows as stored, and rejected rows with the reason."""

    accepted: DataFrame
    refused: DataFrame


def insert_rows(
    warehouse: Warehouse,
    sales_df: DataFrame,
    as_of: datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Append ``sales_df`` to landing with new row ids, log the inserts and return the stored rows.

    Idempotent for a given ``label``. The change log is written second, from the stored rows, so both tables
    have the same ids and a cycle never archives a row that it could not have merged.
    """
    label = label or new_label("insert")
    new_rows_df = sales_df.withColumns(
        {"row_id": _generate_unique_ids(warehouse), "loaded_at": clock.at(as_of)}
    )
    inserted_df = warehouse.landing.scan(warehouse.landing.append(new_rows_df, label))
    change_columns = {
        "change_id": col("row_id"),
        "change_action": lit(INSERT),
        "changed_at": col("loaded_at"),
    }
    warehouse.changes.append(inserted_df.withColumns(change_columns), label)
    return inserted_df


def insert_entries(
    warehouse: Warehouse,
    entries_df: DataFrame,
    as_of: datetime | None = None,
    label: str | None = None,
) -> InsertEntriesResult:
    """Insert manual entries into landing. An entry that fails to parse is rejected in full and stored separately."""
    parsed_df = parse_entries(entries_df)
    accepted_df = insert_rows(
        warehouse, filter_valid_rows(parsed_df), as_of, label
    ).select("entry_id", *SALE_COLUMNS)
    rejected_df = parsed_df.filter("error IS NOT NULL").withColumnRenamed(
        "error", "reason"
    )
    return InsertEntriesResult(
        accepted_df,
        warehouse.refused_entries.scan(
            warehouse.refused_entries.append(rejected_df, label)
        ),
    )


def delete_lines(
    warehouse: Warehouse, keys: DataFrame | str, as_of: datetime | None = None
) -> None:
    """Delete all rows matching a key, or a DataFrame of keys, from landing and the target.

    Deletes are logged first, while the rows are still readable; if this call is interrupted, the next one
    applies them to landing. The target is updated last, because the next merge would reinsert any line
    that remained in landing. Small deletes rewrite only the affected sale years.
    """
    if not isinstance(keys, DataFrame):
        keys = warehouse.spark.range(1).select(lit(keys).cast("string").alias(KEY))
    landing = warehouse.landing
    target = warehouse.target
    bookmark = warehouse.bookmark("delete")
    if (label := bookmark.load().get("label")) and (
        write := warehouse.changes.find(label)
    ):
        pending_deletes_df = warehouse.changes.scan(write)
        _rewrite_excluding_keys(
            landing,
            KeySet(pending_deletes_df.select("row_id")),
            _collect_sale_years(pending_deletes_df),
            label,
        )
    label = new_label(DELETE_LABEL)
    with cached(get_distinct_keys(keys, KEY)) as distinct_keys_df:
        keys_to_delete = KeySet(distinct_keys_df)
        with cached(keys_to_delete.matching(landing.read())) as matched_df:
            if years := _collect_sale_years(matched_df):
                bookmark.save(label=label)
                matched_df = matched_df.withColumns(
                    {"change_action": lit(DELETE), "changed_at": clock.at(as_of)}
                )
                warehouse.changes.append(
                    matched_df.withColumn(
                        "change_id", _generate_unique_ids(warehouse, for_rows=False)
                    ),
                    label,
                )
        _rewrite_excluding_keys(landing, keys_to_delete, years, label)
        bookmark.clear()
        _rewrite_excluding_keys(
            target,
            keys_to_delete,
            _collect_sale_years(keys_to_delete.matching(target.read())),
            label,
        )


def roll_back_landing(
    warehouse: Warehouse, timestamp: datetime, label: str, as_of: datetime | None = None
) -> None:
    """Roll landing back to the sales it contained at ``timestamp``. Idempotent for a given ``label``.

    The rollback is logged as compensating deletes and inserts, so the archive and target sync pick it up.
    Restored rows get new row ids.
    """
    landing_df = warehouse.landing.read()
    changes_df = warehouse.changes.read()
    removed_df = landing_df.join(
        get_ids_inserted_after(changes_df, timestamp), "row_id", "left_semi"
    )
    restored_df = get_landing_as_of(landing_df.limit(0), changes_df, timestamp)
    is_insert = col("change_action") == INSERT
    rollback_changes_df = (
        removed_df.withColumn("change_action", lit(DELETE))
        .unionByName(restored_df.withColumn("change_action", lit(INSERT)))
        .withColumns(
            {
                "change_id": _generate_unique_ids(warehouse),
                "changed_at": clock.at(as_of),
            }
        )
        .withColumn(
            "row_id", when(is_insert, col("change_id")).otherwise(col("row_id"))
        )
    )
    logged_changes_df = warehouse.changes.scan(
        warehouse.changes.append(rollback_changes_df, label)
    )
    unchanged_df = landing_df.join(logged_changes_df, "row_id", "left_anti")
    reinserted_df = logged_changes_df.filter(is_insert).withColumnRenamed(
        "changed_at", "loaded_at"
    )
    warehouse.landing.replace(
        unchanged_df.unionByName(reinserted_df, allowMissingColumns=True), label
    )


def _collect_sale_years(sales_df: DataFrame) -> set[int | None]:
    return {
        row.yearly for row in sales_df.select(clock.sale_year()).distinct().collect()
    }


def _rewrite_excluding_keys(
    table: Table, keys: KeySet, years: set[int | None], label: str
) -> None:
    """Rewrite ``years`` without the rows matching ``keys``. A year of None represents rows with a null date.

    Readers must filter out the superseded rows of those years, so past a few years a full rewrite is cheaper.
    """
    if len(years) > _MAX_YEARS_FOR_PARTIAL_REWRITE:
        table.replace(keys.others(table.read()), label)
    elif years:
        df = table.read() if None in years else table.read_years(min(years), max(years))
        table.replace_years(years, keys.others(df), label)


def _generate_unique_ids(warehouse: Warehouse, for_rows: bool = True) -> Column:
    """Generate unique ids for one write, above all existing change ids and, if ``for_rows``, all row ids.

    The maximum id is saved as a high-water mark, so only writes since the last call are scanned.
    """
    bookmark = warehouse.bookmark("ids")
    state = {"greatest": 0, **bookmark.load()}
    new_id_dfs = []
    id_expr_by_table = {warehouse.changes: "greatest(row_id, change_id)"} | (
        {warehouse.landing: "row_id"} if for_rows else {}
    )
    for table, id_expr in id_expr_by_table.items():
        if writes := [
            write
            for write in table.current()
            if write.number > state.get(table.name, -1)
        ]:
            new_id_dfs.append(table.scan(*writes).selectExpr(f"{id_expr} AS id"))
            state[table.name] = writes[-1].number
    if new_id_dfs:
        ids_df = reduce(DataFrame.union, new_id_dfs)
        state["greatest"] = max(
            state["greatest"], ids_df.agg(F.max("id")).first()[0] or 0
        )
        bookmark.save(**state)
    return monotonically_increasing_id() + (state["greatest"] + 1)
