"""Catalog jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import catalog

NAMES = ["products_with_main_image", "product_detail", "product_gallery", "category_counts", "tag_products",
         "catalog_listing", "stock_band_summary", "search_suggestions"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, duck_of, name):
    df = getattr(catalog, name)(spark, data_root)
    got = spark_rows(df)
    assert got, "expected rows"
    want = duck_rows(duck_of(data_root), sql.text(name), df.columns)
    assert_same(got, want)


def test_many_searches_equal_one_search_each(spark, sf01):
    """Made-up terms with wildcards, a backslash, accents, few letters and none."""
    from vitrina.operators.catalog import search_products
    from vitrina.operators.search import search_many
    from vitrina.plans.common import shop

    t = shop(spark, sf01)
    odd = spark.createDataFrame([(1, "50% Plata\\oro 😀x", True), (2, None, True), (3, "ab", True)], "id long, name string, is_active boolean")
    products = t.products.where("id % 3 = 0 and is_active").unionByName(odd, allowMissingColumns=True)
    terms = ["LUNA", "anillo", "pl_ta", "a%z", "é", "de", "", "%", "_b", "a\\o", "😀x", "no such thing", "x" * 500, "ley 925", None, "LUNA"]
    found = search_many(products, spark.createDataFrame([(x,) for x in terms], "term string")).collect()
    got = sorted((r.term, r.product_id) for r in found if r.term)
    want = [(x, r.id) for x in set(terms) if x for r in search_products(products, t.categories, None, x).collect()]
    assert got == sorted(want)


def test_trigrams_of_products_are_never_broadcast(spark, sf01):
    plan = catalog.search_suggestions(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 3
