"""Parsing landed CSV lines: quoting, skipping, ids and timestamps.

The lines below are made up for the test.
"""

import datetime as dt

from silverline.schemas import LANDING_LINES_SCHEMA
from silverline.sources import landing

HEADER = "customer_id,first_name,last_name,email,phone,address,city,country,created_at"
T = dt.datetime(2025, 1, 1)


def parse(spark, lines):
    rows = [("f.csv", i + 1, line, T) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, LANDING_LINES_SCHEMA)
    return {r["line_no"]: r for r in landing.parse_lines(df).collect()}


def test_fields_quotes_and_nulls(spark):
    out = parse(spark, [
        "\ufeff" + HEADER + "\r",
        '1,"A ""B""",  Last ,,"",x,"y, z",k,2024-01-02 03:04:05.5\r',
        '  ',
        '',
        ',A,B,e,p,a,c,k,',
    ])
    assert set(out) == {2, 5}
    r = out[2]
    assert r["reason"] is None
    assert (r["customer_id"], r["first_name"], r["last_name"], r["email"], r["phone"], r["city"]) == (1, 'A "B"', "  Last ", None, "", "y, z")
    assert r["created_at"] == dt.datetime(2024, 1, 2, 3, 4, 5, 500000)
    assert out[5]["reason"] is None and out[5]["customer_id"] is None and out[5]["created_at"] is None


def test_reasons_in_order(spark):
    out = parse(spark, [
        HEADER,
        "1,a,b,c,d,e,f,g",                      # eight fields
        '1,a,b,c,d,e,f,g,"2024-01-01',          # unclosed quote
        '1,a"b,c,d,e,f,g,h,2024-01-01',         # quote inside an unquoted field
        "x1,a,b,c,d,e,f,g,2024-01-01",          # letters in the id
        "\uff11\uff12,a,b,c,d,e,f,g,2024-01-01",          # full-width digits
        "-5,a,b,c,d,e,f,g,2024-01-01",          # sign
        "99999999999999999999,a,b,c,d,e,f,g,",  # beyond 64 bits
        "9223372036854775808,a,b,c,d,e,f,g,",   # 2^63
        " 0042 ,a,b,c,d,e,f,g,2024-02-29",      # spaces and leading zeros are fine
        "7,a,b,c,d,e,f,g,2023-02-29",           # not a calendar day
        "7,a,b,c,d,e,f,g,2024-13-01",
        "7,a,b,c,d,e,f,g,01/02/2024",
        "7,a,b,c,d,e,f,g,1717171717",
        "7,a,b,c,d,e,f,g,2024-01-01T24:00:00",
        "7,a,b,c,d,e,f,g,2024-01-01 10:00:00.1234567",
        "3000000000,a,b,c,d,e,f,g,2024-01-01T10:00:00",
    ])
    reasons = {k: v["reason"] for k, v in out.items()}
    assert reasons == {
        2: "malformed", 3: "malformed", 4: "malformed",
        5: "bad_customer_id", 6: "bad_customer_id", 7: "bad_customer_id", 8: "bad_customer_id", 9: "bad_customer_id",
        10: None,
        11: "bad_created_at", 12: "bad_created_at", 13: "bad_created_at", 14: "bad_created_at", 15: "bad_created_at", 16: "bad_created_at",
        17: None,
    }
    assert out[10]["customer_id"] == 42
    assert out[17]["customer_id"] == 3_000_000_000


def test_relanded_lines_count_once(spark):
    rows = [("f.csv", 2, "1,a,b,c,d,e,f,g,", T), ("f.csv", 2, "1,a,b,c,d,e,f,g,", T + dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, LANDING_LINES_SCHEMA)
    assert landing.ingest_lines(df).count() == 1
