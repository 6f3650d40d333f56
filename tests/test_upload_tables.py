"""Uploaded CSV text with unusual fields, and the tables written for each upload."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablekit.plans import ordered

# Made-up upload bodies, one for each case.
LONG = "x, \"\" \n" * 200_000
BODIES = {
    1: f'name,note\na,"{LONG}"\nb,short\n',
    2: "only\n1\n\n3\n",
    3: "code,hex\n1d,0x1p3\n7F,1.5\n",
    4: "Name,name,name\nA,1,300\nB,2,\n",
    5: "a,b\n",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads"))
    spark.createDataFrame(list(BODIES.items()), "upload_id long, body string").write.parquet(f"{path}/uploads.parquet")
    return path


def test_running_again_keeps_earlier_results(spark, small_dir):
    first = ordered.feed_positions(spark, small_dir)
    again = ordered.feed_positions(spark, small_dir)
    assert first.count() == again.count() > 0
