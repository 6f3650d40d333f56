"""CSV files on storage: inferred and declared types, markers, quoting, narrowing."""

import csv
import random

import pytest

from tablekit.plans.csv_files import csv_trailing_features, default_output_path, optimize_csv_file, read_csv_file
from tablekit.sources.csv_records import read_csv_records
from tablekit.sources.synthetic import synthetic_typed_readings

# Made-up file for the test: quoted fields with commas, quotes and a line break,
# padded text, missing markers and zero-padded codes.
SAMPLE = (
    "id,code,flag,ratio,label,note,empty\n"
    '1,007,True,0.5,a,"x, ""y""",\n'
    "2,010,false,NA,b,  padded  ,NA\n"
    '3,200,TRUE,1e3,a,"two\nlines",None\n'
    "4,N/A,False,2,c,null,\n"
)


def _write(tmp_path):
    path = tmp_path / "sample.csv"
    path.write_text(SAMPLE, encoding="utf-8")
    return str(path)


def test_inferred_types_and_values(spark, tmp_path):
    df = read_csv_file(spark, _write(tmp_path))
    types = dict(df.dtypes)
    assert types == {
        "id": "bigint", "code": "bigint", "flag": "boolean", "ratio": "double",
        "label": "string", "note": "string", "empty": "double",
    }
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.code for r in rows] == [7, 10, 200, None]
    assert [r.flag for r in rows] == [True, False, True, False]
    assert [r.ratio for r in rows] == [0.5, None, 1000.0, 2.0]
    assert [r.note for r in rows] == ['x, "y"', "  padded  ", "two\nlines", None]
    assert all(r.empty is None for r in rows)


def test_declared_text_keeps_leading_zeros(spark, tmp_path):
    df = read_csv_file(spark, _write(tmp_path), declared={"code": "string", "id": "int8"})
    assert dict(df.dtypes)["code"] == "string" and dict(df.dtypes)["id"] == "tinyint"
    assert sorted(r.code for r in df.collect() if r.code) == ["007", "010", "200"]


def test_optimize_file_narrows_and_writes(spark, tmp_path):
    src = _write(tmp_path)
    found = optimize_csv_file(spark, src)
    assert [c.position for c in found] == list(range(7)) and {c.n_records for c in found} == {4}
    assert [c.n_missing for c in found] == [0, 1, 0, 1, 0, 1, 4]
    plan = {c.column_name: (c.read_type, c.narrowed_type) for c in found}
    assert plan["id"] == ("bigint", "tinyint") and plan["code"] == ("bigint", "smallint")
    assert plan["ratio"] == ("double", "float") and plan["label"] == ("string", "category")
    out = spark.read.parquet(default_output_path(src))
    assert dict(out.dtypes)["id"] == "tinyint" and out.count() == 4


def test_csv_output_keeps_text(spark, tmp_path):
    out = str(tmp_path / "narrow")
    optimize_csv_file(spark, _write(tmp_path), out, output_format="csv")
    notes = [r.note for r in read_csv_file(spark, out).orderBy("id").collect()]
    assert notes == ['x, "y"', "  padded  ", "two\nlines", None]


def test_value_outside_its_declared_type_fails(spark, tmp_path):
    with pytest.raises(Exception, match="column code is read as tinyint, which does not hold: 200"):
        read_csv_file(spark, _write(tmp_path), declared={"code": "int8"}).collect()


# Made-up fields with everything that quotes can hold.
FIELDS = ["a", 'b "x" y', " pad ", "two\nlines", 'three\n\n"q"\n,lines', "", "é,ü", 'in"ner', '"', "\n", '",\n"', "x" * 99]


@pytest.mark.parametrize("split", [997, 20_000, 128_000_000])
def test_records_keep_their_order_for_any_split_size(spark, tmp_path, split):
    pick, want = random.Random(5), []
    for name, end in (("b.csv", "\r\n"), ("a 1.csv", "\n"), ("c.csv", "\n")):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(["x", "y", "n"])
            writer.writerows([pick.choice(FIELDS), pick.choice(FIELDS), n] for n in range(0 if name == "c.csv" else 900))
    for name in ("a 1.csv", "b.csv"):
        with open(tmp_path / name, newline="", encoding="utf-8") as file:
            want += [(name, n, len(want) + n, row) for n, row in enumerate(list(csv.reader(file))[1:])]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        names, records = read_csv_records(spark, str(tmp_path))
        assert names == ["x", "y", "n"]
        assert sorted((tuple(r) for r in records.collect()), key=lambda r: r[2]) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_blank_lines_count_only_in_a_single_column(spark, tmp_path):
    (tmp_path / "one.csv").write_text("x\n1\n\n3\n")
    (tmp_path / "two.csv").write_text("x,y\n\n1,2\n\n3\n")
    assert [r.x for r in read_csv_file(spark, str(tmp_path / "one.csv")).collect()] == [1, None, 3]
    assert [tuple(r) for r in read_csv_file(spark, str(tmp_path / "two.csv")).collect()] == [(1, 2), (3, None)]


def test_headers_keep_their_names(spark, tmp_path):
    (tmp_path / "names.csv").write_text("A,a,b,b,x.y\n1,2,3, 4 ,inf\n")
    found = optimize_csv_file(spark, str(tmp_path / "names.csv"))
    assert [(c.column_name, c.narrowed_type) for c in found] == [
        ("A", "tinyint"), ("a", "tinyint"), ("b", "tinyint"), ("b", "category"), ("x.y", "float")
    ]
    written = spark.read.parquet(str(tmp_path / "names_optimized"))
    assert written.columns == ["A", "a.1", "b", "b.1", "x.y"] and tuple(written.first()) == (1, 2, 3, " 4 ", float("inf"))


def test_files_that_cannot_be_read(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        optimize_csv_file(spark, str(tmp_path / "missing.csv"))
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        read_csv_file(spark, str(tmp_path / "empty.csv"))
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.csv").write_text("x\n1\n")
    (tmp_path / "a" / "2.csv").write_text("y\n1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv_file(spark, str(tmp_path / "a"))


def test_features_follow_the_order_of_files(spark, tmp_path):
    (tmp_path / "2.csv").write_text("v,id\n5,3\n,4\n")
    (tmp_path / "1.csv").write_text("v,id\n1,9\n1,8\n")
    found = csv_trailing_features(spark, str(tmp_path), "v", {"id": "int"}, window=3).orderBy("row_id").collect()
    assert [(r.file_name, r.record_no, r.id, r.rolling_mean, r.lag_1, r.diff_1) for r in found] == [
        ("1.csv", 0, 9, 1, None, None), ("1.csv", 1, 8, 1, 1, 0), ("2.csv", 0, 3, pytest.approx(7 / 3), 1, 4), ("2.csv", 1, 4, 3, 5, None)
    ]
    assert [r.rolling_std for r in found][:2] == [None, 1] and found[1].z_score == 0


def test_typed_generator(spark):
    df = synthetic_typed_readings(spark, 1000, seed=3)
    types = dict(df.dtypes)
    assert types["value_a"] == "float" and types["quantity"] == "tinyint"
    assert types["score"] == "smallint" and types["is_flagged"] == "boolean"
    assert types["event_time"] == "timestamp_ntz" and df.count() == 1000


def test_whole_records_are_cut_into_fields_once(spark, tmp_path):
    (tmp_path / "few.csv").write_text("a,b\n1,x\n2,y\n")
    _, records = read_csv_records(spark, str(tmp_path / "few.csv"))
    assert [r.fields for r in records.orderBy("row_id").collect()] == [["1", "x"], ["2", "y"]]
    # Only records that reach over a split are still text.
    assert records._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
