"""The ad log data model: the fixed 85-column layout of one ad event and the
device-identifier priority used to pick a user.

The raw log is positional, so the column order here is the field order of a
raw comma-separated line.  Every later job reads columns by name.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The 85 log columns in raw-line field order, with their stored types.
LOG_COLUMNS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"), ("isbid", "int"),
    ("bidprice", "double"), ("winprice", "double"), ("iswin", "int"), ("cur", "string"),
    ("rate", "double"), ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"), ("ah", "int"),
    ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

LOG_FIELD_COUNT = len(LOG_COLUMNS)

_SPARK_TYPES = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}

LOG_SCHEMA = StructType(
    [StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_COLUMNS]
)

LOG_COLUMN_NAMES = [name for name, _ in LOG_COLUMNS]

# Device-identifier columns in user-id priority order, each with the prefix
# written before its value ("IM: 861234").  Raw IDs come first, then their
# MD5 digests, then their SHA-1 digests.
USER_ID_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]

USER_ID_COLUMNS = [name for name, _ in USER_ID_PRIORITY]

# The nine report measures, in report order.
COUNT_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins",
]
AMOUNT_MEASURES = ["ad_spend", "ad_cost"]
MEASURES = COUNT_MEASURES + AMOUNT_MEASURES

# Columns each report reads, so scans stay pruned even when callers pass a wide log.
MEASURE_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]
LOCATION_KEYS = ["provincename", "cityname"]
