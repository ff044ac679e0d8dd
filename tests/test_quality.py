"""Quality rules on rows built here; some values are deliberately malformed."""

from __future__ import annotations

from tillroll.operators import quality as q
from tillroll.plans.gates import EMAIL_PATTERN


def test_value_rules_skip_nulls_and_count_every_duplicate(spark):
    # made-up users for the test, with malformed values on purpose
    rows = [(1, "a@example.com", "F", 90.0), (2, "not-an-email", "X", 91.0),
            (3, None, None, None), (3, "b@example.com\n", "m", -90.0)]
    df = spark.createDataFrame(rows, "id long, email string, gender string, latitude double")
    rules = [q.not_null("email"), q.unique("id"), q.regex("email", EMAIL_PATTERN),
             q.in_set("gender", ["M", "F"]), q.between("latitude", -90, 90),
             q.of_type("id", "bigint"), q.of_type("latitude", "float")]
    got = {(r.rule, r.column_name): (r.element_count, r.unexpected_count, r.success)
           for r in q.validate(df, "users", rules).collect()}
    assert got == {
        ("not_null", "email"): (4, 1, False),
        ("unique", "id"): (4, 2, False),
        ("regex", "email"): (4, 2, False),
        ("in_set", "gender"): (4, 2, False),
        ("between", "latitude"): (4, 1, False),
        ("of_type", "id"): (4, 0, True),
        ("of_type", "latitude"): (4, 4, False),
    }


def test_column_set_check_reports_missing_and_extra(spark):
    df = spark.createDataFrame([(1, 2)], "a long, c long")
    row = q.column_set_check(df, "t", ["a", "b"])
    assert (row["missing"], row["extra"], row["success"]) == ("b", "c", False)
