"""Record schemas shared by the jobs.

All schemas are explicit, so no job pays for an inference pass and every
reader agrees on types.  Times are UTC ``TimestampType`` values.
"""

from pyspark.sql import types as T

# A record as Spark's Kafka source returns it; file-backed topics use it too.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A tick message as the trade producer publishes it (trade time in epoch ms).
TICK_MESSAGE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_px", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("condition", T.StringType()),
    T.StructField("message_type", T.StringType()),
])

# One element of a trade frame's ``data`` list, with the feed's short names.
FRAME_TRADE = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("t", T.LongType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("c", T.StringType()),
])

# A tick as stored in the lake; the last two columns are its folder keys.
STORED_TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_px", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("condition", T.StringType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("sys_timestamp", T.TimestampType()),
    T.StructField("offset", T.LongType()),
    T.StructField("symbol_key", T.StringType()),
    T.StructField("trade_date", T.StringType()),
])
STORED_TICK_COLUMNS = [f.name for f in STORED_TICK.fields]
LAKE_PARTITIONS = ["symbol_key", "trade_date"]

# A one-minute (or wider) bar, in serving-table column order.
BAR = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("open_px", T.DoubleType()),
    T.StructField("high_px", T.DoubleType()),
    T.StructField("low_px", T.DoubleType()),
    T.StructField("close_px", T.DoubleType()),
])
BAR_COLUMNS = [f.name for f in BAR.fields]
# The serving table's declared schema: every column NOT NULL.
BAR_NOT_NULL = T.StructType([T.StructField(f.name, f.dataType, False) for f in BAR.fields])

# The 23 fields of a visa application record, in the API's order.
VISA_RECORD_FIELDS = [
    ("year", T.StringType()), ("quarter", T.StringType()), ("symbol", T.StringType()),
    ("caseNumber", T.StringType()), ("caseStatus", T.StringType()), ("receivedDate", T.DateType()),
    ("visaClass", T.StringType()), ("jobTitle", T.StringType()), ("socCode", T.StringType()),
    ("fullTimePosition", T.StringType()), ("beginDate", T.DateType()), ("endDate", T.DateType()),
    ("employerName", T.StringType()), ("worksiteAddress", T.StringType()),
    ("worksiteCity", T.StringType()), ("worksiteCounty", T.StringType()),
    ("worksiteState", T.StringType()), ("worksitePostalCode", T.StringType()),
    ("wageRangeFrom", T.DoubleType()), ("wageRangeTo", T.DoubleType()),
    ("wageUnitOfPay", T.StringType()), ("wageLevel", T.StringType()), ("h1bDependent", T.StringType()),
]
VISA_RECORD_NAMES = [n for n, _ in VISA_RECORD_FIELDS]
# A flat visa application: the company it was filed under, then the record.
VISA_APPLICATION = T.StructType(
    [T.StructField("company", T.StringType())]
    + [T.StructField(n, t) for n, t in VISA_RECORD_FIELDS]
)
VISA_APPLICATION_COLUMNS = [f.name for f in VISA_APPLICATION.fields]

WAGE_WINDOW = T.StructType([
    T.StructField("job_title", T.StringType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("average_lower_bound", T.DoubleType()),
])

CORRUPT = "_corrupt"


def with_corrupt(schema: T.StructType) -> T.StructType:
    """The schema plus a string column that receives unparseable input."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
