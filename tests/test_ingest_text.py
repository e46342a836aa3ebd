"""Ingest of raw log files into a chosen folder."""

from __future__ import annotations

from adpulse.plans import ingest
from adpulse.schema import LOG_FIELD_COUNT


def test_ingest_text_files(spark, tmp_path):
    # Made-up lines: two with enough fields, one cut short and one empty.
    good = ",".join("f{}".format(i) for i in range(LOG_FIELD_COUNT))
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "a.log").write_text(good + "\n" + "1,2,3\n", encoding="utf-8")
    (logs / "b.log").write_text(good + ",more\n\n", encoding="utf-8")
    log, rejected = ingest.ingest_text(spark, str(logs), str(tmp_path / "out"))
    typed = spark.read.parquet(log)
    assert typed.count() == 2 and len(typed.columns) == LOG_FIELD_COUNT
    assert {r.sessionid for r in typed.collect()} == {"f0"}
    found = {(r.file_name.rsplit("/", 1)[1], r.line, r.n_fields) for r in spark.read.parquet(rejected).collect()}
    assert found == {("a.log", "1,2,3", 3), ("b.log", "", 1)}
