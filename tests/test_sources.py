import os
import tempfile
from time import perf_counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from runcast.plans.sensors import sensor_panel
from runcast.sources import runfiles
from runcast.sources.runfiles import read_run_files

SCHEMA = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.StringType()),
])


def _write(folder: str, rel: str, rows: int) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("time,a,b\n")
        for i in range(rows):
            # The value of column a encodes the 1-based line number.
            f.write(f"{i},{i + 1}.0,{'Bad' if i == 3 else i}\n")


def test_line_numbers_and_cap_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="runs-")
    _write(folder, "train/30.csv", 70)
    _write(folder, "test/1154.csv", 40)
    _write(folder, "train/99.csv", 5)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128")
    try:
        lines = read_run_files(spark, folder, SCHEMA, exclude=["99.csv"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert all(r.line_no == int(r.a) for r in lines)
    assert len(lines) == 110
    df = spark.createDataFrame(lines)
    pan = {(r.type, r.unit): r["count"] for r in sensor_panel(df).groupBy("type", "unit").count().collect()}
    assert pan == {("train", 30): 60, ("test", 1154): 40}


def test_values_follow_each_files_own_header(spark, tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train/1.csv").write_text('time,a,b\n0,1.5,"x, ""y"""\n')
    (tmp_path / "train/2.csv").write_text("b,a,time\n z ,2.5,7\n")
    (tmp_path / "train/3.csv").write_text("b,time\nNA,9\n")
    rows = read_run_files(spark, str(tmp_path), SCHEMA).orderBy("time").select("time", "a", "b").collect()
    assert [tuple(r) for r in rows] == [(0, 1.5, 'x, "y"'), (7, 2.5, " z "), (9, None, None)]


def test_csv_lines_are_split_outside_quotes(spark):
    lines = {
        "a,b": ["a", "b"], "": [""], ",": ["", ""], ",a,": ["", "a", ""], '"a,b",c': ["a,b", "c"], '"a ""b"", c",': ['a "b", c', ""],
        '"",x': ["", "x"], 'a"b,c': ['a"b', "c"], '"' + "x," * 20_000 + '",y': ["x," * 20_000, "y"],
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", runfiles._values(F.col("line")).alias("values")).collect()
    assert {r.line: r["values"] for r in rows} == lines


def test_wide_lines_take_time_in_proportion(spark):
    def seconds(columns):
        lines = spark.range(200).select(F.concat(F.lit('"t",'), F.repeat(F.lit("1.5,"), F.lit(columns))).alias("line"))
        start = perf_counter()
        assert lines.agg(F.sum(F.size(runfiles._values(F.col("line"))))).first()[0] == 200 * (columns + 2)
        return perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 12 * seconds(5_000) + 1  # four times the columns; the square would be 16 times
