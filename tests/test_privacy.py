"""Pseudonyms and erasure on rows made up for the test."""

import datetime as dt
import hashlib
import hmac

import pytest

from silverline.plans import privacy
from silverline.schemas import  SILVER_SCHEMA

T = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(days=1)


def test_tokens_are_keyed_hashes(spark):
    rows = [(1, "a@x.io", "555", "street", "c", "k", T, "A B"), (2, "Unknown", "", "street", "c", "k", T, "A B"), (3, "", "555", "s", "c", "k", T, "C")]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)

    def wanted(secret, purpose, value):
        return hmac.new(secret, f"{purpose}\0{value}".encode(), hashlib.sha256).hexdigest()

    for secret in (b"made-up secret", b"long made-up secret " * 9):
        copy = privacy.pseudonymize(silver, secret)
        found = {r["customer_token"]: r for r in copy.collect()}
        assert set(found) == {wanted(secret, "customer", k) for k in (1, 2, 3)}
        one, two, three = (found[wanted(secret, "customer", k)] for k in (1, 2, 3))
        assert one["email_token"] == wanted(secret, "email", "a@x.io") and two["email_token"] is three["email_token"] is None
        assert one["phone_token"] == three["phone_token"] == wanted(secret, "phone", "555") and two["phone_token"] is None
    plan = copy._jdf.queryExecution().toString().lower()
    assert all(bytes(pad).hex() not in plan and str(pad) not in plan for pad in privacy.hmac_pads(spark, secret).first())
    assert copy.columns == ["customer_token", "email_token", "phone_token", "city", "country", "created_at"]
    with pytest.raises(ValueError):
        privacy.pseudonymize(silver, b"")
