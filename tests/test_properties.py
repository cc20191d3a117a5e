"""Properties of the rules and codecs over generated transactions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerwatch.operators import ingest, rules
from ledgerwatch.sources import topic

from .helpers import topic_rows, txn

# Made-up transactions: a few accounts, cities in differing case, failed or successful PINs.
ROW = st.tuples(
    st.sampled_from(["A1", "A2", "A3"]),
    st.integers(min_value=0, max_value=14),
    st.sampled_from(["Pune", "pune", "Agra", "Bhuj", "Delhi", "Nellūru"]),
    st.sampled_from(["SUCCESS", "FAILED", "failed"]),
    st.sampled_from(["WITHDRAWAL", "withdrawal", "DEPOSIT"]),
    st.integers(min_value=0, max_value=90000),
)


def _payloads(rows):
    return [
        txn(f"T{i}", acc, amt, f"2026-03-02T10:{minute:02d}:{i % 60:02d}", location=loc, pin=pin, ttype=tt)
        for i, (acc, minute, loc, pin, tt, amt) in enumerate(rows)
    ]


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_city_and_pin_groups_are_withdrawal_groups(spark, rows):
    valid = ingest.valid_transactions(topic_rows(spark, _payloads(rows)))
    mw = {(r["accountId"], r["windowStart"]) for r in rules.multiple_withdrawals(valid).collect()}
    mc = {(r["accountId"], r["windowStart"]) for r in rules.multiple_cities(valid).collect()}
    rf = {(r["accountId"], r["windowStart"]) for r in rules.repeated_failed_pin(valid).collect()}
    assert mc <= mw and rf <= mw


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=30))
def test_encoding_then_parsing_gives_the_same_fields(spark, rows):
    valid = ingest.valid_transactions(topic_rows(spark, _payloads(rows)))
    encoded = topic.encode_messages(valid)
    back = ingest.parse_transactions(encoded.withColumnRenamed("value", "payload"))
    assert valid.drop("eventTime").exceptAll(back).count() == 0
    assert back.exceptAll(valid.drop("eventTime")).count() == 0
