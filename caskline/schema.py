"""Schema definitions for all tables. Column order matters: file loads and inserts map columns by position."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Business key of an invoice line. Not enforced: it may be null or duplicated in any table.
KEY = "invoice_and_item_number"

# Final load statuses, ordered from best to worst.
LOADED = "Loaded"
PARTIALLY_LOADED = "Partially loaded"
LOAD_FAILED = "Load failed"
LOAD_STATUSES = (LOADED, PARTIALLY_LOADED, LOAD_FAILED)

# Change log actions.
INSERT = "INSERT"
DELETE = "DELETE"

# The 24 columns of an invoice line, in source file order.
_SALE_TYPES = {
    KEY: TEXT,
    "date": DATE,
    "store_number": TEXT,
    "store_name": TEXT,
    "address": TEXT,
    "city": TEXT,
    "zip_code": TEXT,
    "store_location": TEXT,
    "county_number": TEXT,
    "county": TEXT,
    "category": TEXT,
    "category_name": TEXT,
    "vendor_number": TEXT,
    "vendor_name": TEXT,
    "item_number": TEXT,
    "item_description": TEXT,
    "pack": LONG,
    "bottle_volume_ml": LONG,
    "state_bottle_cost": DOUBLE,
    "state_bottle_retail": DOUBLE,
    "bottles_sold": LONG,
    "sale_dollars": DOUBLE,
    "volume_sold_liters": DOUBLE,
    "volume_sold_gallons": DOUBLE,
}

SALE_SCHEMA = columns(**_SALE_TYPES)
SALE_COLUMNS = tuple(_SALE_TYPES)
VALUE_COLUMNS = tuple(name for name in SALE_COLUMNS if name != KEY)

# Each landing row originates from either a file line or a manual entry.
LANDING_SCHEMA = columns(
    row_id=LONG,
    **_SALE_TYPES,
    file_name=TEXT,
    loaded_at=TIMESTAMP,
    line_no=LONG,
    entry_id=LONG
)
CHANGES_SCHEMA = columns(
    change_id=LONG, row_id=LONG, change_action=TEXT, changed_at=TIMESTAMP, **_SALE_TYPES
)
TARGET_SCHEMA = columns(**_SALE_TYPES, created_time=TIMESTAMP, updated_time=TIMESTAMP)
REVENUE_SCHEMA = columns(store_name=TEXT, city=TEXT, sales=DOUBLE, yearly=INT)
STORE_TOTALS_SCHEMA = columns(
    store_name=TEXT, total_sales=DOUBLE, total_bottles_sold=DecimalType(38, 0)
)
LOAD_HISTORY_SCHEMA = columns(
    file_name=TEXT,
    last_load_time=TIMESTAMP,
    status=TEXT,
    rows_parsed=LONG,
    rows_loaded=LONG,
    first_error_column=TEXT,
    first_error_value=TEXT,
    first_error_message=TEXT,
)
QUARANTINE_SCHEMA = columns(
    file_name=TEXT,
    line_no=LONG,
    line_text=TEXT,
    error_column=TEXT,
    error_value=TEXT,
    bad_fields=INT,
)
REJECTED_ENTRIES_SCHEMA = columns(
    entry_id=LONG, entered_at=TIMESTAMP, literals=ArrayType(TEXT), reason=TEXT
)
RUN_LOG_SCHEMA = columns(
    run_id=LONG,
    run_time=TIMESTAMP,
    rows_inserted=LONG,
    changes_archived=LONG,
    target_rows=LONG,
    task=TEXT,
)
OUTBOX_SCHEMA = columns(run_id=LONG, subject=TEXT, mime_type=TEXT, body=TEXT)

# Tables that exist only after their job has published them. Each dimension attribute has a *_seen column
# holding the date of the sale it was taken from.
PUBLISHED_SCHEMAS = {
    "liquor_clean": SALE_SCHEMA,
    "dim_store": columns(
        store_key=LONG,
        store_number=TEXT,
        store_name=TEXT,
        city=TEXT,
        county=TEXT,
        store_name_seen=DATE,
        city_seen=DATE,
        county_seen=DATE,
    ),
    "dim_item": columns(
        item_key=LONG,
        item_number=TEXT,
        item_description=TEXT,
        category_name=TEXT,
        vendor_name=TEXT,
        item_description_seen=DATE,
        category_name_seen=DATE,
        vendor_name_seen=DATE,
    ),
    "fact_sales": columns(
        **{KEY: TEXT},
        date=DATE,
        bottles_sold=LONG,
        sale_dollars=DOUBLE,
        store_key=LONG,
        item_key=LONG
    ),
}

STAGED_FILES_SCHEMA = columns(file_name=TEXT, modified_at=TIMESTAMP)
STAGED_LINES_SCHEMA = columns(file_name=TEXT, line_no=LONG, line_text=TEXT)
MANUAL_ENTRIES_SCHEMA = columns(
    entry_id=LONG, entered_at=TIMESTAMP, literals=ArrayType(TEXT)
)
DELETE_REQUESTS_SCHEMA = columns(
    request_id=LONG, invoice_and_item_number=TEXT, requested_at=TIMESTAMP
)
