"""The ingest gate, field splitting and typing of raw lines."""

from __future__ import annotations

from adpulse.sources import raw_log


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)],
                                 "line_id long, file_name string, line string")


def test_field_count_gate(spark):
    body = ["x"] * 85
    lines = [",".join(body[:84]), ",".join(body), ",".join(body + ["y", "z"]), "," * 84, "," * 85, ""]
    df = _lines(spark, lines)
    kept = sorted(r.line_id for r in raw_log.filter_min_fields(df).collect())
    assert kept == [1, 2, 4]
    rejected = {r.line_id: r.n_fields for r in raw_log.rejected_log_lines(df).collect()}
    assert rejected == {0: 84, 3: 85, 5: 1}


def test_split_keeps_every_field(spark):
    df = _lines(spark, [",a,,b,", "", '"q,x"'])
    got = {r.line_id: r.fields for r in raw_log.scan_log_text(df).collect()}
    assert got == {0: ["", "a", "", "b", ""], 1: [""], 2: ['"q', 'x"']}


def test_cast_types_and_defaults(spark):
    fields = [""] * 85
    fields[0] = "﻿sess"   # a byte-order mark stays in the first field
    fields[2] = "x"            # adorderid: not a number
    fields[8] = " 1"           # requestmode: padded integers fail
    fields[35] = "+3"          # processnode
    fields[41] = "1d"          # winprice: a double with a type suffix
    fields[75] = " 2.5 "       # adpayment: padded doubles are fine
    fields[84] = "1\r"         # mediatype with a trailing carriage return
    typed = raw_log.cast_log_columns(_lines(spark, [",".join(fields + ["extra"])])).collect()[0]
    assert typed.sessionid == "﻿sess"
    assert (typed.adorderid, typed.requestmode, typed.processnode, typed.mediatype) == (0, 0, 3, 0)
    assert (typed.winprice, typed.adpayment, typed.adprice) == (1.0, 2.5, 0.0)
    assert typed.title == "" and len(typed) == 85
