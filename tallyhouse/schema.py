"""Column names and schemas for the sales export and its downstream layers."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "reference_id"
AGENT = "sales_agent_name"

LOCAL_TIME_ZONE = "Europe/Kyiv"
REPORTING_TIME_ZONES = {"utc": "UTC", "ny": "America/New_York"}

# Maps export file headers, in their standard order, to raw column names.
CSV_HEADERS = {
    "Reference ID": "reference_id",
    "Country": "country",
    "Product Code": "product_code",
    "Product Name": "product_name",
    "Subscription Start Date": "subscription_start_date",
    "Subscription Deactivation Date": "subscription_deactivation_date",
    "Subscription Duration Months": "subscription_duration_months",
    "Order Date Kyiv": "order_date_kyiv",
    "Return Date Kyiv": "return_date_kyiv",
    "Last Rebill Date Kyiv": "last_rebill_date_kyiv",
    "Has Chargeback": "has_chargeback",
    "Has Refund": "has_refund",
    "Sales Agent Name": "sales_agent_name",
    "Source": "source",
    "Campaign Name": "campaign_name",
    "Total Amount ($)": "total_amount",
    "Discount Amount ($)": "discount_amount",
    "Number Of Rebills": "number_of_rebills",
    "Original Amount ($)": "original_amount",
    "Returned Amount ($)": "returned_amount",
    "Total Rebill Amount": "total_rebill_amount",
}
RAW_COLUMNS = tuple(CSV_HEADERS.values())

SALE_LABELS = ("product_name", "product_code", "country", "campaign_name", "source")
LABEL_COLUMNS = (*SALE_LABELS, AGENT)
COUNT_COLUMNS = ("subscription_duration_months", "number_of_rebills")
FLAG_COLUMNS = ("has_chargeback", "has_refund")
MONEY_COLUMNS = tuple(name for name in RAW_COLUMNS if name.endswith("_amount"))

START_DATE = "subscription_start_date"
ORDER_DATE = "order_date_kyiv"
RETURN_DATE = "return_date_kyiv"
# Maps each raw date column to its name after parsing.
DATE_COLUMNS = {
    START_DATE: "subscription_start_ts_kyiv",
    "subscription_deactivation_date": "subscription_end_ts_kyiv",
    ORDER_DATE: "order_ts_kyiv",
    RETURN_DATE: "return_ts_kyiv",
    "last_rebill_date_kyiv": "last_rebill_ts_kyiv",
}
STAGED_COLUMNS = tuple(DATE_COLUMNS.get(name, name) for name in RAW_COLUMNS)

LINE_KEY = ("delivery_id", "line_no")
DELIVERY_COLUMNS = (*LINE_KEY, "sent_at")

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])
UPDATES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("line_no", LongType()),
        StructField("sent_at", TimestampType()),
        *RAW_SCHEMA,
    ]
)
FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)
ACCEPTED_LABELS_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("accepted_label", StringType()),
    ]
)
