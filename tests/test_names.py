"""Name parsing, corrections, permissions and local-time guesses on hand-made names."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from filefeed.functions import names as N
from filefeed.functions.messages import local_time_text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "filename string")
    return [r[0] for r in df.select(expr).collect()]


def test_name_time_by_stamp_length(spark):
    names = ["a_2021071422.bin", "a_202107142246.bin", "a_20210714224659.bin", "a_20210714224659123.bin",
             "a_2021071422_20220101000000.bin", "a_20210714.bin", "a_20210714224.bin", "readme",
             "a_20211314224659.bin", "a_20210230120000.bin", "a_2021071424.bin", "a_20210714225960.bin"]
    got = one_col(spark, names, N.name_time_text("filename"))
    assert got == ["2021-07-14 22", "2021-07-14 22:46", "2021-07-14 22:46:59", "2021-07-14 22:46:59:123",
                   "2021-07-14 22", None, None, None, None, None, None, None]
    ts = one_col(spark, ["a_20210714224659123.bin"], N.name_ts("filename"))[0]
    assert ts == datetime(2021, 7, 14, 22, 46, 59, 123000)


def test_lenient_rolls_over(spark):
    got = one_col(spark, ["a_20211314224659.bin"], N.name_ts("filename", lenient=True))
    assert got == [datetime(2022, 1, 14, 22, 46, 59)]


def test_fields_and_corrections(spark):
    names = ["Z_SURF_I_A1135-REG_20210709061700_O_AWS-MM_FTM_PQC.BIN",
             "Z_SURF_I_54304_20210714220000_O-CCB.txt", "Z_SURF_I_54304_20210714220000_O-cca.txt",
             "a_b_c_d", "a_b_c", "plain.txt", "x-CC", "a_b_c_d_"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    rows = df.select(N.station("filename"), N.obs_time_text("filename"), N.correction_code("filename"),
                     N.type_tag("filename")).collect()
    assert [tuple(r) for r in rows] == [
        ("A1135-REG", "2021-07-09 06:17:00", "", "1"),
        ("54304", "2021-07-14 22:00:00", "CCB", "0"),
        ("54304", "2021-07-14 22:00:00", "CCA", "0"),
        ("d", "", "", "1"), ("", "", "", "1"), ("", "", "", "1"),
        ("", "", "CC", "0"), ("d", "", "", "1"),
    ]


def test_local_time_guess_threshold(spark):
    as_of = datetime(2026, 3, 10, 9, 30, tzinfo=timezone.utc)
    # 6:59:59 behind stays, 7:00:00 behind shifts by 8 hours, a future time stays.
    names = ["a_20260310023001.bin", "a_20260310023000.bin", "a_20260311000000.bin", "none"]
    got = one_col(spark, names, local_time_text("filename", as_of))
    assert got == ["2026-03-10 02:30:01.000", "2026-03-10 10:30:00.000", "2026-03-11 00:00:00.000", ""]


def test_full_match_filters(spark):
    from filefeed.operators.listing import full_match
    df = spark.createDataFrame([("a",), ("ab",), ("a\nb",)], "n string")
    assert [r[0] for r in df.select(full_match("n", "a")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(full_match(F.col("n"), "a.*")).collect()] == [True, True, False]
