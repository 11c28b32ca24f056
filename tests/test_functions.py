"""Column functions on hand-picked values (made up for the test)."""

from pyspark.sql import functions as F

from silverline.functions import cleaning as fc


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_email_shape(spark):
    values = ["Unknown", "a@b.c", "a@b.c.", "a@.bc", "a@b..c", "@b.c", "a@@b.c", "a b@c.d", "a@bc", "", "a@b."]
    assert evaluate(spark, values, fc.email_shape_ok) == [True, True, True, False, True, False, False, False, False, False, False]


def test_phone_shape(spark):
    values = ["+15550001", "5550001", "555000", "1234567890123456", "1+5550001", "++5550001", "", "+1555000x1"]
    assert evaluate(spark, values, fc.phone_shape_ok) == [True, True, False, False, False, False, False, True]


def test_cleaning_expressions(spark):
    assert evaluate(spark, ["  A b \t", None], fc.trim_text) == ["A b \t", None]
    assert evaluate(spark, [" \u00c9VE@X.COM "], fc.normalize_email) == ["\u00e9ve@x.com"]
    assert evaluate(spark, ["(555) 01.2 ext +9", "n/a", "\uff11\uff12"], fc.normalize_phone) == ["555012+9", "", ""]
    assert evaluate(spark, ["555-12ab", "\u0661\u0662 3"], fc.phone_shape) == ["999-99aa", "\u0661\u0662 9"]
