import datetime as dt

from pantry.functions.time import epoch_second, second_boundaries_between


def test_second_boundaries_ignore_session_time_zone(spark):
    # Times made up for the test: a span across the 2026-03-08 US daylight-saving change.
    rows = [(dt.datetime(2026, 3, 8, 1, 59, 59, 900000), dt.datetime(2026, 3, 8, 3, 0, 0, 100000)),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Chicago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(second_boundaries_between("a", "b")).collect()]
            assert got == [3601, 1], zone
            epoch = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 1),)], "t timestamp_ntz")
            assert epoch.select(epoch_second("t")).first()[0] == 1, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
