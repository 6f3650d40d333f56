"""One table from uploaded files, against Python's csv module and on a made-up upload."""

import csv
import io
from datetime import datetime

import duckdb
import pytest

from tablekit.plans.upload_load import load_uploads
from tablekit.workspace import output_path

PARSE = {
    "timestamp_ntz": lambda t: datetime.strptime(t, "%Y-%m-%d %H:%M:%S"),
    "double": float,
    "bigint": int,
    "boolean": lambda t: {"true": True, "false": False}[t.lower()],
    "string": str,
}


def test_misfits_and_unknown_headers_are_listed(spark, tmp_path):
    bodies = ["score,code,extra,score\n1,007,x,9\n1.5,a,b,c\n2,\" b \",,,5\n99999999999999999999,,,\n", "is_flagged,date\nTRUE,2024-02-30 00:00:00\nfalse,\n"]
    rows = [(5, bodies[0]), (3, bodies[1]), (4, bodies[1])]
    spark.createDataFrame(rows, "upload_id long, body string").write.parquet(f"{tmp_path}/uploads.parquet")
    found = load_uploads(spark, str(tmp_path)).orderBy("upload_id").collect()
    assert [(r.upload_id, r.record_no, r.score, r.code, r.is_flagged) for r in found] == [(3, 1, None, None, False), (5, 0, 1, "007", None)]
    part = lambda name: sorted(map(tuple, spark.read.parquet(output_path(spark, str(tmp_path), "load_uploads", name)).collect()))
    assert part("unknown_headers") == [(5, 2, "extra")]
    assert part("quarantine") == [
        (3, 0, "date is no timestamp_ntz: 2024-02-30 00:00:00"),
        (5, 1, "score is no bigint: 1.5"),
        (5, 2, "5 fields under 4 headers"),
        (5, 3, "score is no bigint: 99999999999999999999"),
    ]
