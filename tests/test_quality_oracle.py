"""Quality and loading jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest

from tests.oracle import assert_same, data_dir, duck, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import quality


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["constraint_violations", "shop_snapshot_load"])
def test_matches_reference_sql(spark, name, sf):
    root = data_dir(sf) if sf != "odd" else __import__("os").path.join(__import__("os").environ["TEST_DATA_DIR"], "odd")
    df = getattr(quality, name)(spark, root)
    got = spark_rows(df)
    assert got
    assert_same(got, duck_rows(duck(root), sql.text(name), df.columns))


def test_snapshot_conforms_images_and_reload_is_complete(spark, sf01, tmp_path):
    out = str(tmp_path / "snap")
    first = {r["table_name"]: r["row_count"] for r in quality.shop_snapshot_load(spark, sf01, out).collect()}
    again = {r["table_name"]: r["row_count"] for r in quality.shop_snapshot_load(spark, sf01, out).collect()}
    assert first == again
    imgs = spark.read.parquet(f"{out}/product_images")
    assert imgs.where("position IS NULL AND sort_order IS NOT NULL").count() == 0
    assert imgs.where("alt_text IS NULL AND alt IS NOT NULL").count() == 0
    assert imgs.where("is_primary IS NULL AND position IS NOT NULL").count() == 0
