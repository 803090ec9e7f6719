"""Fixed schemas of the bronze, silver and gold tables and their change feeds."""

from pyspark.sql import types as T

BRONZE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

BRONZE = T.StructType([T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS])

SILVER = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

SILVER_COLUMNS = [f.name for f in SILVER.fields]

CHANGE_META = T.StructType([
    T.StructField("_change_type", T.StringType()),
    T.StructField("_commit_version", T.LongType()),
    T.StructField("_commit_timestamp", T.TimestampNTZType()),
])

CHANGE_COLUMNS = [f.name for f in CHANGE_META.fields]


def with_change_meta(schema: T.StructType) -> T.StructType:
    """The schema of a table's change feed: its columns plus the three feed columns."""
    return T.StructType(list(schema.fields) + list(CHANGE_META.fields))


BRONZE_FEED = with_change_meta(BRONZE)
SILVER_FEED = with_change_meta(SILVER)

CURRENT = T.StructType([
    T.StructField("LeadID", T.StringType()),
    T.StructField("CurrentStatus", T.StringType()),
    T.StructField("CurrentAgent", T.StringType()),
    T.StructField("TotalCalls", T.LongType()),
    T.StructField("TotalChats", T.LongType()),
    T.StructField("LastUpdatedAt", T.TimestampNTZType()),
])

CURRENT_COLUMNS = [f.name for f in CURRENT.fields]

STATUS_HISTORY = T.StructType([
    T.StructField("LeadID", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("StatusStartDate", T.TimestampNTZType()),
    T.StructField("StatusEndDate", T.TimestampNTZType()),
    T.StructField("IsActive", T.BooleanType()),
    T.StructField("IsLastStatus", T.BooleanType()),
])

AGENT_HISTORY = T.StructType([
    T.StructField("LeadID", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("AssignedAgent", T.StringType()),
    T.StructField("AssignmentStartDate", T.TimestampNTZType()),
    T.StructField("AssignmentEndDate", T.TimestampNTZType()),
    T.StructField("IsLastAssignedAgent", T.BooleanType()),
])

STATUS_HISTORY_COLUMNS = [f.name for f in STATUS_HISTORY.fields]
AGENT_HISTORY_COLUMNS = [f.name for f in AGENT_HISTORY.fields]
