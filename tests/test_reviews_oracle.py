"""Review and account jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import reviews

NAMES = ["review_summary", "refresh_product_ratings", "reviews_page", "moderation_queue", "verified_purchases",
         "user_profiles"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, duck_of, name):
    df = getattr(reviews, name)(spark, data_root)
    got = spark_rows(df)
    assert got, "expected rows"
    want = duck_rows(duck_of(data_root), sql.text(name), df.columns)
    assert_same(got, want)
