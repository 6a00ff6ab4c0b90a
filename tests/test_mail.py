"""The mail list against its reference SQL, restocks at one instant, and runs that are repeated."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import mail as mails
from vitrina.operators import sql
from vitrina.plans import mail


def test_matches_reference_sql(spark, data_root, duck_of):
    df = mail.customer_mail_run(spark, data_root)
    got = spark_rows(df)
    assert {r["kind"] for r in got} == {"order_confirmation", "checkout_reminder", "restock_notice"}
    assert_same(got, duck_rows(duck_of(data_root), sql.text("customer_mail_run"), df.columns))


def test_every_mail_is_sent_once(spark, sf01, tmp_path):
    folder = str(tmp_path / "mail")
    first = mail.customer_mail_run(spark, sf01, folder=folder)
    notices = {r.entity_id for r in first.where("kind = 'restock_notice'").collect()}
    assert notices and mail.customer_mail_run(spark, sf01, folder=folder).count() == 0
    told = spark.read.parquet(f"{folder}/stock_subscriptions.parquet").where("notified_at = timestamp'2026-07-01'")
    assert {r.id for r in told.collect()} == notices
    assert {r.subscription_id for r in mail.restock_alert_run(spark, sf01).collect()} == notices


@pytest.mark.parametrize("created, restocked", [(1, 3), (3, 3), (4, 30), (31, None)])
def test_the_first_restock_at_or_after_a_subscription(spark, created, restocked):
    """Made-up stock log: back from 0 within one instant on day 3, from below 0 on day 9, from NULL on day 30."""
    def day(n: int) -> dt.datetime:
        return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)

    log = [(1, 0, 5), (2, 2, 1), (4, 3, 2), (3, 3, 0), (4, 3, 2), (5, 8, -1), (6, 9, 4), (7, 29, None), (8, 30, 7)]
    changes = spark.createDataFrame([(i, 5, day(d), s) for i, d, s in log], "id long, product_id long, changed_at timestamp, stock int")
    open_one = [(1, 5, "a@example.com", day(created), None), (2, 5, "b@example.com", day(0), day(1)), (3, 6, "c@example.com", day(0), None)]
    subscriptions = spark.createDataFrame(open_one, "id long, product_id long, email string, created_at timestamp, notified_at timestamp")
    found = [(r.id, r.restocked_at) for r in mails.restock_notices(changes, subscriptions).collect()]
    assert found == ([(1, day(restocked))] if restocked else [])
