"""JSON, database and text sinks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql.types import LongType, StructField, StructType

from adpulse.operators import reports
from adpulse.sinks import files
from test_measures_and_reports import log_rows


def test_json_partitions_round_trip(spark, scratch_dir):
    counts = spark.createDataFrame([("", "C", 2), (None, "C", 1), ("P 1", "007", 3), ("省", "a/b", 4)],
                                   "provincename string, cityname string, ct long")
    path = os.path.join(scratch_dir, "json")
    files.write_json_partitioned(counts, path, ["provincename", "cityname"])
    back = files.read_json_partitioned(spark, path, StructType([StructField("ct", LongType())]),
                                       ["provincename", "cityname"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        [("", "C", 2), ("", "C", 1), ("P 1", "007", 3), ("省", "a/b", 4)])


def test_report_lines(spark):
    log = log_rows(spark, [{"provincename": "P", "cityname": None, "requestmode": 1, "processnode": 3,
                            "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7,
                            "winprice": 2500.0, "adpayment": 1500.0, "appname": "Chess"}])
    loc = files.location_report_lines(reports.location_report(log)).collect()[0].line
    assert loc == "(P,null),1.0,1.0,1.0,0.0,0.0,1.0,1.0,2.5,1.5"
    dictionary = spark.createDataFrame([], "appid string, appname string")
    app = files.app_report_lines(reports.app_report(log, dictionary)).collect()[0].line
    assert app == "Chess,1.0,1.0,1.0,0.0,0.0,1.0,1.0,2.5,1.5"
