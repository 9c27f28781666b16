"""Schemas for each stage of the payment ledger.

* **raw**: one row per published payment line, all values as strings, tagged with its source file.
* **standardized**: the parseable raw lines as ten typed, normalized columns; duplicates are kept.
* **clean**: the deduplicated standardized lines.

No stage has a primary key: one transaction number may cover several legitimate payment lines.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Amounts are exact decimals, so a sum never depends on the order in which tasks finish.
MONEY = DecimalType(18, 2)

# Source columns retained during cleaning.
USED_COLUMNS = (
    "date_of_payment",
    "expense_type",
    "expense_area",
    "supplier",
    "transaction_number",
    "amount",
    "description",
    "supplier_post_code",
    "supplier_type",
)

# Source columns dropped during cleaning because they are empty in most rows.
CODING_COLUMNS = (
    "invoice_number",
    "purchase_order_number",
    "cost_centre_name",
    "cost_centre_code",
    "nac_code",
    "nac_name",
    "programme_code",
    "programme_name",
    "directorate",
)

SOURCE_COLUMNS = USED_COLUMNS + CODING_COLUMNS
RAW_COLUMNS = ("filename", *SOURCE_COLUMNS)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

# Loaded rows also keep their file's unmapped columns in ``other_columns``; null if there are none.
_NAMED_VALUE = StructType().add("name", "string").add("value", "string")
LOADED_SCHEMA = StructType(
    [*RAW_SCHEMA, StructField("other_columns", ArrayType(_NAMED_VALUE))]
)

CLEAN_SCHEMA = StructType(
    [
        StructField("payment_date", DateType()),
        StructField("payment_month", DateType()),
        StructField("supplier", StringType()),
        StructField("expense_type", StringType()),
        StructField("expense_area", StringType()),
        StructField("supplier_type", StringType()),
        StructField("supplier_post_code", StringType()),
        StructField("amount", MONEY),
        StructField("transaction_number", StringType()),
        StructField("description", StringType()),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)

# A delivery notification signals a complete new version of one source file.
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("filename", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Default for rows with no supplier type.
UNKNOWN_SUPPLIER_TYPE = "Unknown"
