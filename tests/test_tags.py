"""Tag generators and the combined event tags."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators import tags
from test_measures_and_reports import log_rows


def _tags(df):
    return Counter(r.tag for r in df.collect())


def test_slot_type_codes(spark):
    log = log_rows(spark, [{"adspacetype": v} for v in (-1, 0, 9, 10, 123)])
    assert _tags(tags.single_generator_tags(log, ["sessionid"], tags.AD_SLOT_TYPE)) == Counter(
        ["LC09", "LC10", "LC123"])


def test_device_codes_and_channel(spark):
    log = log_rows(spark, [{"client": 0, "networkmannername": "WIFI", "ispname": "",
                            "adplatformproviderid": 0}])
    got = _tags(tags.event_tags(log, ["sessionid"], None,
                                generators=(tags.DEVICE_OS, tags.NETWORK, tags.CARRIER, tags.CHANNEL),
                                keywords=False))
    assert got == Counter(["D00010004", "D00020005", "D00030004", "CN0"])


def test_location_tags_skip_blank_names(spark):
    log = log_rows(spark, [{"provincename": "\t", "cityname": "　"},
                           {"provincename": " ", "cityname": " a"}])
    got = _tags(tags.event_tags(log, ["sessionid"], None, generators=tags.LOCATION_GENERATORS,
                                keywords=False))
    assert got == Counter(["ZP ", "ZC a"])


def test_keywords_length_and_stop_words(spark):
    log = log_rows(spark, [{"keywords": "ab|abc|abc|abcdefgh|abcdefghi|old|Old|\U0001F600\U0001F600|"}])
    stop = spark.createDataFrame([("old",)], "word string")
    got = _tags(tags.keyword_tags(log, ["sessionid"], stop))
    assert got == Counter({"Kabc": 2, "Kabcdefgh": 1, "KOld": 1, "K\U0001F600\U0001F600": 1})


def test_null_keywords_give_nothing(spark):
    log = log_rows(spark, [{"keywords": None}])
    stop = spark.createDataFrame([("old",)], "word string")
    assert tags.keyword_tags(log, ["sessionid"], stop).count() == 0


def test_app_tag_fallbacks(spark):
    log = log_rows(spark, [{"sessionid": "own", "appname": "Chess", "appid": "a1"},
                           {"sessionid": "dict", "appname": "", "appid": "a1"},
                           {"sessionid": "id", "appname": " ", "appid": "a9"},
                           {"sessionid": "none", "appname": "", "appid": ""}])
    dictionary = spark.createDataFrame([("a1", "Dict")], "appid string, appname string")
    named = tags.with_dictionary_names(log, dictionary)
    got = {r.sessionid: r.tag for r in tags.single_generator_tags(named, ["sessionid"], tags.APP).collect()}
    assert got == {"own": "APPChess", "dict": "APPDict", "id": "APPa9"}


def test_user_generator_extends_event_tags(spark):
    log = log_rows(spark, [{"sessionid": "s", "devicetype": 2, "adspacetype": 3}])
    device_type = tags.TagGenerator("device_type", ("devicetype",),
                                    lambda: F.concat(F.lit("DT"), F.col("devicetype").cast("string")))
    got = _tags(tags.event_tags(log, ["sessionid"], None, generators=(tags.AD_SLOT_TYPE, device_type),
                                keywords=False))
    assert got == Counter(["LC03", "DT2"])


def test_shuffled_stop_word_removal_matches_broadcast(spark):
    log = log_rows(spark, [{"sessionid": str(i), "keywords": "old|abc|Old|" + "w{}x".format(i % 3),
                            "provincename": "P"} for i in range(40)])
    stop = spark.createDataFrame([("old",), ("w1x",)], "word string")
    items = tags.event_items(log, ["sessionid"], None, generators=(tags.PROVINCE,))
    items = items.withColumn("_w", F.when(F.col("tag").startswith("K"), F.expr("substring(tag, 2)")))
    a = Counter(tuple(r) for r in tags.drop_stop_words(items, stop, "_w", small=True).collect())
    b = Counter(tuple(r) for r in tags.drop_stop_words(items, stop, "_w", small=False).collect())
    assert a == b and sum(a.values()) == 40 * 5 - 40 - 13
