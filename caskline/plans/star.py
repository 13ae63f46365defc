"""Star schema over the target for dashboards: a narrow fact table and dimensions with stable surrogate keys."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, when, zeroifnull

from caskline.functions import clock
from caskline.operators.joins import join_adaptive
from caskline.operators.numbering import with_hash_rank
from caskline.operators.picking import value_at_max_weight
from caskline.schema import PUBLISHED_SCHEMAS
from caskline.session import cached
from caskline.sources.table import Table
from caskline.sources.warehouse import Warehouse

_TARGET_POSITION_PREFIX = "target-through-"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension with a surrogate ``key`` and one member per natural key ``number``, including null."""

    name: str
    key: str
    number: str
    attributes: tuple[str, ...]

    def table(self, warehouse: Warehouse) -> Table:
        """Return the dimension table."""
        return warehouse.table(self.name, PUBLISHED_SCHEMAS[self.name])

    def updated(
        self, members_df: DataFrame, sales_df: DataFrame, today: date
    ) -> DataFrame:
        """Return ``members_df`` upserted from ``sales_df``. New members have no surrogate key yet.

        Each attribute takes its latest value. Sales with a null date or a date after ``today`` rank as oldest,
        and ties resolve to the smallest value, so the result does not depend on load order.
        """
        valid_date = when(col("date") <= today, col("date"))
        attribute_columns = {
            name: when(col(self.number).isNotNull(), col(name))
            for name in self.attributes
        }
        seen_date_columns = {
            f"{name}_seen": when(value.isNotNull(), valid_date)
            for name, value in attribute_columns.items()
        }
        updates_df = sales_df.withColumns(attribute_columns | seen_date_columns).select(
            self.number, *attribute_columns, *seen_date_columns
        )
        latest_value_aggs = (
            value_at_max_weight(name, expr(f"nvl(unix_date({name}_seen), -2e9)")).alias(
                name
            )
            for name in attribute_columns
        )
        max_aggs = (F.max(name).alias(name) for name in (self.key, *seen_date_columns))
        return (
            members_df.unionByName(updates_df, allowMissingColumns=True)
            .groupBy(self.number)
            .agg(*latest_value_aggs, *max_aggs)
        )

    def keyed(self, members_df: DataFrame) -> DataFrame:
        """Assign surrogate keys to members that lack one, starting above the current maximum."""
        max_key = members_df.agg(zeroifnull(F.max(self.key))).first()[0]
        new_members_df = with_hash_rank(
            members_df.filter(isnull(self.key)), self.key, self.number
        )
        new_members_df = new_members_df.withColumn(
            self.key, col(self.key) + max_key + 1
        )
        return members_df.filter(isnotnull(self.key)).unionByName(new_members_df)


STORE_DIMENSION = Dimension(
    "dim_store", "store_key", "store_number", ("store_name", "city", "county")
)
ITEM_DIMENSION = Dimension(
    "dim_item",
    "item_key",
    "item_number",
    ("item_description", "category_name", "vendor_name"),
)


def get_fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table, which has one row per target row and references stores and items by surrogate key."""
    return warehouse.table("fact_sales", PUBLISHED_SCHEMAS["fact_sales"])


def refresh_star_schema(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Refresh the dimension and fact tables from the target.

    If the target has only had appends, just the new rows are read and appended. Any other change rebuilds the facts
    and attributes while preserving surrogate keys. Facts are written last, with a label recording the processed
    target position, so an interrupted refresh is safe to rerun.
    """
    warehouse = warehouse.pinned()
    target = warehouse.target
    fact_table = get_fact_table(warehouse)
    last_position = next(
        (
            int(write.label.removeprefix(_TARGET_POSITION_PREFIX))
            for write in reversed(fact_table.writes())
        ),
        None,
    )
    appends = target.appends_since(last_position)
    if appends == []:
        return
    sales_df = facts_df = target.scan(*appends) if appends else target.read()
    for dimension in (STORE_DIMENSION, ITEM_DIMENSION):
        table = dimension.table(warehouse)
        existing_df = (
            table.read()
            if appends
            else table.read().select(dimension.key, dimension.number)
        )
        with cached(
            dimension.updated(existing_df, sales_df, clock.resolve_as_of(as_of).date())
        ) as members_df:
            table.replace(dimension.keyed(members_df))
        facts_df = join_adaptive(
            facts_df,
            table.read().select(dimension.number, dimension.key),
            dimension.number,
        )
    (fact_table.append if appends else fact_table.replace)(
        facts_df, f"{_TARGET_POSITION_PREFIX}{target.position()}"
    )


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Return the facts joined with the surrogate key, natural key and attributes of their store and item."""
    facts_df = get_fact_table(warehouse).read()
    for dimension in (STORE_DIMENSION, ITEM_DIMENSION):
        dimension_columns = [dimension.key, dimension.number, *dimension.attributes]
        other_columns = [name for name in facts_df.columns if name != dimension.key]
        facts_df = join_adaptive(
            facts_df,
            dimension.table(warehouse).read().select(*dimension_columns),
            dimension.key,
        )
        facts_df = facts_df.select(*other_columns, *dimension_columns)
    return facts_df
