"""The command line runner."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from adpulse.__main__ import find_job, job_names, main
from adpulse.schema import LOG_COLUMNS
from conftest import tables


def test_lists_jobs_returning_tables():
    names = job_names()
    assert {"location_report", "user_profiles", "unified_profile_job", "upsert_app_dict"} <= set(names)
    assert "profile_inputs" not in names and find_job("no_such_job") is None


def test_runs_a_job_into_a_new_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    assert main(["count_by_location", tables("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["provincename", "cityname", "ct"]
    assert written.groupBy().sum("ct").collect()[0][0] == spark.read.parquet(
        tables("sf0.001") + "/ad_log.parquet").count()


def test_profiles_from_text_files(spark, tmp_path):
    """A made-up log of three lines, an app catalog and stop words, all plain text."""
    def line(**given):
        return ",".join(str(given.get(name, "")) for name, _ in LOG_COLUMNS)

    (tmp_path / "a.log").write_text(
        line(imei="1", appid="app.one", keywords="tea|the|coffee", client=1) + "\r\n"
        + line(imei="1", appid="app.two", keywords="coffee", client=1) + "\n" + "1,2,3\n", encoding="utf-8")
    (tmp_path / "b.log").write_text(line(idfa="2", appname="Own", client=2) + "\n", encoding="utf-8")
    (tmp_path / "apps").write_text("0\tOld\t\t\tapp.one\n1\tNew\t\t\tapp.one\nshort\tline\n", encoding="utf-8")
    (tmp_path / "stop").write_text("the\ncoffee\n", encoding="utf-8")
    out, typed = str(tmp_path / "out"), str(tmp_path / "typed")
    run = ["text_file_profile_job", str(tmp_path / "*.log"), out, "--set", "store=" + typed,
           "--set", "catalog={}/apps".format(tmp_path)]
    with pytest.raises(SystemExit):
        main(run)
    run += ["--set", "stopwords={}/stop".format(tmp_path)]
    assert main(run) == 0
    rows = {(r.user_id, r.tag): r.weight for r in spark.read.parquet(out).collect()}
    assert rows["IM: 1", "APPNew"] == rows["IM: 1", "APPapp.two"] == rows["ID: 2", "APPOwn"] == 1
    assert {t for _, t in rows if t.startswith("K")} == {"Ktea"}
    assert spark.read.parquet(typed + "/ad_log").count() == 3
    assert spark.read.parquet(typed + "/rejected_lines").count() == 1
    with pytest.raises(AnalysisException):
        main(run)


def test_ingests_text_files(spark, tmp_path):
    (tmp_path / "a.log").write_text(",".join(["1"] * len(LOG_COLUMNS)) + "\n1,2\n", encoding="utf-8")
    assert main(["ingest_log_files", str(tmp_path / "a.log"), "--set", "store={}/typed".format(tmp_path)]) == 0
    assert spark.read.parquet("{}/typed/ad_log".format(tmp_path)).count() == 1
