"""The fraud rules against a plain three-valued-logic model, on generated rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.operators.conform import conform_transactions
from strongroom.schemas import TRANSACTIONS_RAW

COUNTRIES = st.sampled_from(["USA", "usa", " USA", "GBR", "RUS", "", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=Decimal("-5000"), max_value=Decimal("99999"),
                                           places=3, allow_nan=False, allow_infinity=False),
                    st.sampled_from([Decimal(x) for x in ["1000.000", "1000.001", "3000.000",
                                                          "3000.004", "3000.005", "3000.010"]]))


def _and(a, b):
    if a is False or b is False:
        return False
    if a is None or b is None:
        return None
    return True


def _or(a, b):
    if a is True or b is True:
        return True
    if a is None or b is None:
        return None
    return False


def model(amount, country):
    foreign = None if country is None else country != "USA"
    high = None if amount is None else amount > 3000
    elevated = None if amount is None else amount > 1000
    flagged = _or(high, _and(foreign, elevated))
    if _and(high, foreign) is True:
        reason = "High value + foreign country"
    elif high is True:
        reason = "High value transaction"
    elif _and(foreign, elevated) is True:
        reason = "Elevated foreign transaction"
    else:
        reason = None
    return foreign, high, flagged, reason


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(AMOUNTS, COUNTRIES), min_size=1, max_size=60))
def test_flags_follow_the_model(spark, rows):
    raw = spark.createDataFrame([(i, 1, None, a, "USD", "m", "t", "c", c, None)
                                 for i, (a, c) in enumerate(rows)], TRANSACTIONS_RAW)
    got = {r.transaction_id: r for r in conform_transactions(raw).collect()}
    for i, (a, c) in enumerate(rows):
        r = got[i]
        assert (r.is_foreign, r.is_high_value, r.is_flagged, r.flagged_reason) == model(a, c)
        if a is not None:
            assert r.amount == a.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
