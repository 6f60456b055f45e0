"""Fixed schemas of the raw inputs and of the decoded records."""

from pyspark.sql import types as T

TOPIC_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AREA_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("date_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

HISTORY_DOCS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LEDGER_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("offset", T.LongType()),
])

# Wire names of the six case counts and the columns they decode into, in the
# order the result tables use.
COUNT_FIELDS = [
    ("currentConfirmedCount", "current_confirmed"),
    ("confirmedCount", "confirmed"),
    ("confirmedIncr", "confirmed_incr"),
    ("suspectedCount", "suspected"),
    ("curedCount", "cured"),
    ("deadCount", "dead"),
]

# Wire names of the text fields of a case record and their columns.
TEXT_FIELDS = [
    ("dateId", "date_id"),
    ("provinceShortName", "province"),
    ("cityName", "city"),
    ("locationId", "location_id"),
    ("pid", "parent_id"),
    ("statisticsData", "history_url"),
]

# The five measures every case table carries, in display order.
MEASURES = ["current_confirmed", "confirmed", "suspected", "cured", "dead"]



def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


# Every field is read as text: a JSON number arrives as its digits, so quoted
# and bare integers can be told apart from junk by one pattern.
CASE_WIRE = T.StructType(
    _strings([w for w, _ in TEXT_FIELDS] + [w for w, _ in COUNT_FIELDS]))

SUPPLY_WIRE = T.StructType(_strings(["name", "from", "count"]))

# A snapshot province as it appears inside the page payload; cities stay raw
# text so that their shape can be checked before they are expanded.
SNAPSHOT_PROVINCE_WIRE = T.StructType(
    _strings(["provinceShortName", "locationId", "statisticsData", "cities"]
             + [w for w, _ in COUNT_FIELDS]))

SNAPSHOT_CITY_WIRE = T.StructType(
    _strings(["cityName", "locationId"] + [w for w, _ in COUNT_FIELDS]))

HISTORY_ELEMENT_WIRE = T.StructType(
    _strings(["dateId"] + [w for w, _ in COUNT_FIELDS]))
