"""Records matched to customers; all people are made up for the tests."""

from __future__ import annotations

from datetime import date

from strongroom.operators.matching import match_records

PEOPLE = "first_name string, last_name string, email string, phone string, ssn string, dob date, address string, zip string"


def test_only_convincing_matches(spark):
    born = date(1980, 3, 4)
    customers = spark.createDataFrame([
        (1, "Anna", "Smith", "anna@x.org", "(555) 010-0001", "111-22-3333", born, "1 Road", "00001"),
        (2, "Anna", "Smith", None, "555-010-0002", None, date(1991, 7, 8), "2 Road", "00002"),
        (3, "Ben", "Twin", None, "555-010-0003", None, born, None, None),
        (4, "Ben", "Twin", None, "555-010-0003", None, born, None, None),
        (5, None, None, None, None, None, None, None, None)], f"customer_id long, {PEOPLE}")
    records = spark.createDataFrame([
        (10, "ANNA ", "Smth", None, "5550100001", None, None, None, None),         # a letter and most fields missing
        (11, "anna", "smith", None, None, None, date(1991, 8, 7), "2 road", None),  # day and month swapped
        (12, "Ben", "Twin", None, "555-010-0003", None, born, None, None),          # two equally good customers
        (13, "Anna", "Smith", None, None, None, None, None, None),                  # a common name alone
        (14, "Carl", "Smith", None, "555-010-0001", None, born, None, None),
        (15, None, None, None, None, None, None, None, None)], f"record_id long, {PEOPLE}")
    assert {r.record_id: r.customer_id for r in match_records(records, customers).collect()} == {10: 1, 11: 2}
    assert match_records(records.limit(0), customers).count() == match_records(records, customers.limit(0)).count() == 0
