import datetime as dt


from shopreel.functions.money import cents, percent
from shopreel.functions.text import squeeze_spaces, strip, words
from shopreel.functions.times import date_key, event_time


def test_event_time_accepts_only_full_iso_shapes(spark):
    cases = [
        ("2025-01-01T18:29:24.350608", dt.datetime(2025, 1, 1, 18, 29, 24, 350608)),
        ("2025-05-26 11:54:10", dt.datetime(2025, 5, 26, 11, 54, 10)),
        ("2025-01-01T08:16:47Z", dt.datetime(2025, 1, 1, 8, 16, 47)),
        ("2025-01-01T21:21:32+09:00", dt.datetime(2025, 1, 1, 12, 21, 32)),
        ("2025-01-01T01:00:00-02:30", dt.datetime(2025, 1, 1, 3, 30)),
        ("19:30", None), ("", None), (None, None), ("yesterday", None), ("N/A", None),
        ("2025-13-45T99:00:00", None), ("0000-00-00 00:00:00", None), ("2025-02-30T10:00:00", None),
        ("2025-01-01", None), (" 2025-01-01T10:00:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert got == [e for _, e in cases]


def test_date_key_is_utc_day(spark):
    df = spark.createDataFrame([("2025-01-01T23:30:00-02:00",)], "t string")
    assert df.select(date_key(event_time("t"))).first()[0] == 20250102


def test_cents_round_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (12.344,), (-0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(cents("x")).collect()] == [2.68, 1.01, 12.34, -0.13, None]


def test_percent_is_zero_on_empty_total(spark):
    df = spark.createDataFrame([(1, 3), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [33.33, 0.0]


def test_words_are_unicode_letter_runs(spark):
    df = spark.createDataFrame([("Très BON, vraiment-bien! 42x",), (None,)], "t string")
    assert [r[0] for r in df.select(words("t")).collect()] == [["très", "bon", "vraiment", "bien", "x"], []]


def test_strip_and_squeeze_handle_tabs(spark):
    df = spark.createDataFrame([("\tApproved \n",), ("  a   b\t c ",), (None,)], "t string")
    rows = df.select(strip("t"), squeeze_spaces("t")).collect()
    assert [tuple(r) for r in rows] == [("Approved", "Approved"), ("a   b\t c", "a b c"), (None, None)]
