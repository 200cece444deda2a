"""Schemas for the tables that the library reads and writes.

Internal column names are lowercase. Files and messages use different names, which the mappings here translate
at the I/O boundary. Monetary values are decimals, so totals do not depend on summation order. Timestamps are
the shop's local wall-clock time, without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
REVENUE = DecimalType(28, 2)

# Width of the product column in the serving tables, in code points.
MAX_PRODUCT_LENGTH = 40

# Header names in the branches' order extracts.
EXTRACT_HEADERS = {
    "order_id": "Order ID",
    "product": "Product",
    "quantity_ordered": "Quantity Ordered",
    "price_each": "Price Each",
    "order_date": "Order Date",
    "purchase_address": "Purchase Address",
}
OPTIONAL_EXTRACT_HEADERS = {"till": "Till"}
ORDER_COLUMNS = tuple(EXTRACT_HEADERS)

# Header names in the prepared sales file, also used as field names in checkout messages.
SALE_HEADERS = {
    "sale_id": "Sale_ID",
    "product": "Product",
    "quantity_sold": "Quantity_Sold",
    "each_price": "Each_Price",
    "sale_date": "Sale_Date",
    "sales": "Sales",
}
SALE_COLUMNS = tuple(SALE_HEADERS)

# Header names in the stock file.
STOCK_HEADERS = {"product": "Product", "stock_quantity": "Stock_Quantity"}

# Sort keys that order messages by arrival at the broker.
ARRIVAL_ORDER = ("broker_time", "topic_partition", "topic_offset")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ORDERS = _build_schema(
    **dict.fromkeys(ORDER_COLUMNS, StringType()), source_file=StringType()
)

REJECTED_LINES = StructType([*RAW_ORDERS, StructField("reason", StringType())])

EXTRACT_FILES = _build_schema(file_name=StringType(), csv_text=StringType())

SALES = _build_schema(
    sale_id=LongType(),
    product=StringType(),
    quantity_sold=LongType(),
    each_price=PRICE,
    sale_date=TimestampNTZType(),
    sales=AMOUNT,
)

MESSAGES = _build_schema(
    topic_partition=LongType(),
    topic_offset=LongType(),
    broker_time=TimestampNTZType(),
    payload=BinaryType(),
)

STOCK_LIST = _build_schema(product=StringType(), stock_quantity=LongType())

STOCK_REVISIONS = _build_schema(
    product=StringType(),
    stock_quantity=LongType(),
    revision_id=LongType(),
    revised_at=TimestampNTZType(),
)

SALES_TABLE = _build_schema(
    sale_id=LongType(),
    product=StringType(),
    quantity_sold=LongType(),
    each_price=PRICE,
    sales=AMOUNT,
    date=DateType(),
    day=IntegerType(),
    month=IntegerType(),
    year=IntegerType(),
)

STOCKS_TABLE = _build_schema(
    product=StringType(), stock_quantity=LongType(), total_quantity_sold=LongType()
)
