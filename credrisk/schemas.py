"""Declared schemas of the input tables and the fixed feature names."""

from pyspark.sql import types as T

# Raw transaction feed, one row per delivered record.
TRANSACTIONS = T.StructType([
    T.StructField("TransactionId", T.LongType()),
    T.StructField("BatchId", T.LongType()),
    T.StructField("AccountId", T.LongType()),
    T.StructField("SubscriptionId", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The fifteen columns of an exported CSV file, in file order.
EXPORT_COLUMNS = [f for f in TRANSACTIONS.fields if f.name != "ingested_at"]

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The eight per-customer features, in the order the models consume them.
FEATURES = [
    "total_amount", "avg_amount", "transaction_count", "std_amount",
    "hour_median", "day_median", "month_median", "year_median",
]

LABELLED_CUSTOMERS = T.StructType(
    [T.StructField("CustomerId", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("is_high_risk_x", T.IntegerType()),
       T.StructField("is_high_risk_y", T.IntegerType())]
)

LABEL_RUNS = T.StructType([
    T.StructField("CustomerId", T.LongType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
    T.StructField("is_high_risk", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "upload_lines": UPLOAD_LINES,
    "score_requests": SCORE_REQUESTS,
    "labelled_customers": LABELLED_CUSTOMERS,
    "label_runs": LABEL_RUNS,
}

KEY = "CustomerId"
LABEL = "is_high_risk"
