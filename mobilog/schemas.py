"""Explicit schemas of the warehouse's inputs and tables."""

from pyspark.sql import types as T

OPEN_END = "9999-12-31"  # end_dt of a run of active days that is still going on
UNKNOWN_PLACE = "未知"  # "unknown": the name given to points no source could place

RAW_EVENT = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("appid", T.StringType()),
        T.StructField("appversion", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("deviceid", T.StringType()),
        T.StructField("devicetype", T.StringType()),
        T.StructField("eventid", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("nettype", T.StringType()),
        T.StructField("osname", T.StringType()),
        T.StructField("osversion", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType(), True)),
        T.StructField("releasechannel", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("sessionid", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("dt", T.DateType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_EVENT.fields]

SPLIT_EVENT = T.StructType(RAW_EVENT.fields + [T.StructField("newsessionid", T.StringType())])
SPLIT_COLUMNS = [f.name for f in SPLIT_EVENT.fields]

PLACE_FIELDS = [
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()),
]
DETAIL_EVENT = T.StructType(SPLIT_EVENT.fields + PLACE_FIELDS)
DETAIL_COLUMNS = [f.name for f in DETAIL_EVENT.fields]

AREA_NODE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("areaname", T.StringType()),
        T.StructField("bd09_lng", T.DoubleType()),
        T.StructField("bd09_lat", T.DoubleType()),
    ]
)

GEO_DIMENSION = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("geohash5", T.StringType()),
    ]
)
GEO_DIMENSION_COLUMNS = [f.name for f in GEO_DIMENSION.fields]

GEO_REPLY = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    + PLACE_FIELDS
)

FUNNEL_STEP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("funnel_name", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("eventid", T.StringType()),
        T.StructField("eventname", T.StringType()),
    ]
)

DEVICE_REGISTRY = T.StructType(
    [
        T.StructField("deviceid", T.StringType()),
        T.StructField("create_date", T.DateType()),
    ]
)

ACTIVE_RANGE = T.StructType(
    [
        T.StructField("deviceid", T.StringType()),
        T.StructField("first_login", T.DateType()),
        T.StructField("start_dt", T.DateType()),
        T.StructField("end_dt", T.DateType()),
        T.StructField("dt", T.DateType()),
    ]
)
ACTIVE_RANGE_COLUMNS = [f.name for f in ACTIVE_RANGE.fields]

EVENT_TRAIL = T.StructType(
    [
        T.StructField("deviceid", T.StringType()),
        T.StructField("eventid", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("dt", T.DateType()),
    ]
)

# Input tables by name, as the warehouse stores them.
TABLES = {
    "app_event_log": RAW_EVENT,
    "area_nodes": AREA_NODE,
    "funnel_steps": FUNNEL_STEP,
    "device_registry": DEVICE_REGISTRY,
    "active_range_snapshot": ACTIVE_RANGE,
    "geo_replies": GEO_REPLY,
    "event_trail": EVENT_TRAIL,
}
