"""Order documents: histories, receipts, admin pages, address checks and mail lists.

Lines are gathered per order before any join, so an order with many lines
adds one array, never extra rows, and orders without lines get ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.arrays import desc_ts_key, ordered_list
from vitrina.functions.joins import left_join_keyed
from vitrina.functions.text import EMAIL_SHAPE, trim_ws
from vitrina.functions.time import SHOP_ZONE, instant, local_date
from vitrina.operators.outbox import notification_outbox

# Status labels on the customer's account page; other values show as stored.
STATUS_LABELS = (
    ("paid", "Pagado"),
    ("processing", "En proceso"),
    ("shipped", "Enviado"),
    ("delivered", "Entregado"),
    ("pending", "Pendiente"),
    ("cancelled", "Cancelado"),
    ("refunded", "Reembolsado"),
)
# Spanish month names, January to December, for long dates.
SPANISH_MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)
# Separator between the parts of a one-line address.
ADDRESS_SEPARATOR = " · "
# Admin order list page size: default and upper bound.
ORDERS_PAGE_DEFAULT = 20
ORDERS_PAGE_MAX = 500
# Name used in reminders when neither the account nor the shipping form has one.
DEFAULT_CUSTOMER_NAME = "cliente"


def line_arrays(lines: DataFrame, fields: list[str | Column], name: str = "lines", where: Column | None = None) -> DataFrame:
    """Per order, the chosen line fields ordered by line id."""
    src = lines if where is None else lines.where(where)
    return src.groupBy("order_id").agg(ordered_list([F.col("id")], F.struct(*fields)).alias(name))


def with_lines(orders: DataFrame, per_order: DataFrame, name: str = "lines") -> DataFrame:
    """Left-joins per-order line arrays, giving ``[]`` to orders without lines."""
    j = orders.join(per_order, "order_id", "left")
    elem = per_order.schema[name].dataType
    return j.withColumn(name, F.coalesce(F.col(name), F.array().cast(elem)))


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))


def order_history(orders: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's orders, once per payment (or once with NULL payment fields), with line counts."""
    o = orders.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("id").alias("order_id"), "status", "total_eur", "currency", "total_customer_currency",
        "created_at", "tracking_number",
    )
    p = payments.select("order_id", F.col("id").alias("payment_id"), F.col("status").alias("payment_status"))
    return (
        o.join(p, "order_id", "left")
        .join(line_counts(lines), "order_id", "left")
        .select(
            "user_id", "order_id", "payment_id", "status", "total_eur", "currency", "total_customer_currency",
            "created_at", "tracking_number", "payment_status",
            F.coalesce("item_count", F.lit(0).cast("long")).alias("item_count"),
        )
    )


def _labelled(status: Column) -> Column:
    out = None
    for code, label in STATUS_LABELS:
        out = F.when(status == code, label) if out is None else out.when(status == code, label)
    return out.otherwise(status)


def spanish_long_date(ts: Column, zone: str = SHOP_ZONE) -> Column:
    """'DD de <month> de YYYY' for the shop-zone date of an instant."""
    d = local_date(ts, zone)
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.lit(" de "), F.element_at(months, F.month(d)),
        F.lit(" de "), F.year(d).cast("string"),
    )


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def one_line_address(first: Column, last: Column, address1: Column, postal: Column, city: Column, country: Column) -> Column:
    """Name, street, postal code and city, country; empty parts left out; NULL when nothing remains."""
    name = F.when(_non_empty(first) & _non_empty(last), F.concat(first, F.lit(" "), last))
    town = F.when(_non_empty(postal) & _non_empty(city), F.concat(postal, F.lit(" "), city)).otherwise(city)
    parts = F.filter(F.array(name, address1, town, country), lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(parts) > 0, F.array_join(parts, ADDRESS_SEPARATOR))


def order_receipts(orders: DataFrame, lines: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Receipt fields of every order as the account page shows them."""
    per_order = line_arrays(
        lines,
        [
            "product_name", "variant_name", "quantity",
            (F.col("unit_price_eur") * F.col("quantity")).cast("decimal(12,2)").alias("amount"),
        ],
        where=_non_empty(F.col("product_name")),
    )
    o = orders.select(
        F.col("id").alias("order_id"),
        F.upper(F.substring(F.col("id").cast("string"), -8, 8)).alias("order_ref"),
        spanish_long_date(F.col("created_at"), zone).alias("date_long"),
        _labelled(F.col("status")).alias("status_label"),
        one_line_address(
            F.col("ship_first_name"), F.col("ship_last_name"), F.col("ship_address1"), F.col("ship_postal_code"),
            F.col("ship_city"), F.col("ship_country"),
        ).alias("address"),
        (F.col("shipping_eur").isNull() | (F.col("shipping_eur") == 0)).alias("free_shipping"),
        "total_eur",
    )
    return with_lines(o, per_order).select(
        "order_id", "order_ref", "date_long", "status_label", "lines", "address", "free_shipping", "total_eur"
    )


def page_limit(limit) -> int:
    """Admin page size: 0 or non-numeric becomes the default, then clamped to 1..max."""
    try:
        n = int(limit)
    except (TypeError, ValueError):
        n = 0
    if n == 0:
        n = ORDERS_PAGE_DEFAULT
    return max(1, min(ORDERS_PAGE_MAX, n))


def orders_page(
    orders: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    status: str | None = None,
    page: int = 1,
    limit=ORDERS_PAGE_DEFAULT,
) -> DataFrame:
    """One page of the admin order list, newest first, one row per (order, payment).

    Only the first ``page × limit`` orders can reach the page (each order gives
    at least one row), so they are cut with a top-k before payments and buyers
    are joined.  ``total`` counts matching orders before the payment join.
    """
    limit = page_limit(limit)
    page = max(int(page), 1)
    offset = (page - 1) * limit
    o = orders if status is None else orders.where(F.col("status") == status)
    o = o.select(
        F.col("id").alias("order_id"), "user_id", "status", "total_eur", "currency", "created_at", "ship_first_name",
        "ship_last_name", "ship_country", "tracking_number", "guest_email",
    )
    head = o.orderBy(F.col("created_at").desc_nulls_last(), F.col("order_id").desc()).limit(offset + limit)
    p = payments.select("order_id", F.col("id").alias("payment_id"), F.col("status").alias("payment_status"))
    rows = (
        head.join(p.join(head.select("order_id"), "order_id", "left_semi"), "order_id", "left")
        .transform(lambda o: left_join_keyed(o, accounts.select(F.col("id").alias("user_id"), "email"), "user_id"))
    )
    keys = desc_ts_key(F.col("created_at")) + [-F.col("order_id"), F.col("payment_id").isNotNull(), F.col("payment_id")]
    fields = [
        "order_id", "payment_id", "status", "total_eur", "currency", "created_at", "ship_first_name", "ship_last_name",
        "ship_country", "tracking_number", "email", "guest_email", "payment_status",
    ]
    listed = rows.agg(ordered_list(keys, F.struct(*fields)).alias("rows"))
    total = o.agg(F.count(F.lit(1)).alias("total"))
    both = listed.unionByName(total, allowMissingColumns=True).agg(
        F.first("rows", ignorenulls=True).alias("rows"), F.first("total", ignorenulls=True).alias("total")
    )
    return (
        both.select(F.posexplode("rows").alias("pos", "r"), "total")
        .where((F.col("pos") >= offset) & (F.col("pos") < offset + limit))
        .select((F.col("pos") + 1).cast("int").alias("rank"), "r.*", "total")
    )


# Shipping form fields checked in order, with the name used in the reason.
ADDRESS_FIELDS = (
    ("ship_first_name", "first_name"),
    ("ship_last_name", "last_name"),
    ("email", "email"),
    ("ship_address1", "address1"),
    ("ship_city", "city"),
    ("ship_postal_code", "postal_code"),
    ("ship_country", "country"),
)


def validate_shipping_addresses(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order's shipping record checked by the checkout form rules.

    Fields are trimmed (the country is taken as stored); the first missing one
    gives ``missing_<field>``; otherwise the e-mail must have the shape
    ``x@y.z`` with no spaces or extra '@'.
    """
    j = orders.select(
        F.col("id").alias("order_id"), "user_id", "guest_email", *[c for c, _ in ADDRESS_FIELDS if c != "email"]
    ).transform(lambda o: left_join_keyed(
        o, accounts.select(F.col("id").alias("user_id"), F.col("email").alias("account_email")), "user_id"))
    vals = {}
    for col, _ in ADDRESS_FIELDS:
        raw = F.coalesce("account_email", "guest_email") if col == "email" else F.col(col)
        vals[col] = raw if col == "ship_country" else trim_ws(raw)
    reason = None
    for col, label in ADDRESS_FIELDS:
        cond = vals[col].isNull() | (vals[col] == "")
        reason = F.when(cond, f"missing_{label}") if reason is None else reason.when(cond, f"missing_{label}")
    reason = reason.when(~vals["email"].rlike(EMAIL_SHAPE), "invalid_email")
    return j.select("order_id", reason.isNull().alias("valid"), reason.alias("reason"))


def abandoned_checkouts(
    orders: DataFrame, accounts: DataFrame, sent_log: DataFrame | None, as_of: str, delay_hours: int = 2
) -> DataFrame:
    """Pending orders whose checkout started more than ``delay_hours`` before ``as_of`` and not yet reminded.

    The recipient is the account's e-mail, else the guest e-mail as stored;
    orders with neither are skipped.  ``sent_log`` holds (order_id, sent_at).
    """
    deadline = instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(delay_hours))
    cand = orders.where(
        (F.col("status") == "pending") & F.col("checkout_started_at").isNotNull()
        & (F.col("checkout_started_at") < deadline)
    ).select(
        F.col("id").alias("order_id"), "user_id", "guest_email", "ship_first_name", "total_eur", "subtotal_eur",
        "shipping_eur", "checkout_started_at",
    )
    cand = notification_outbox(cand, sent_log, ["order_id"])
    return cand.join(
        accounts.select(F.col("id").alias("user_id"), "email", "first_name"), "user_id", "left"
    ).select(
        "order_id", F.coalesce("email", "guest_email").alias("email"),
        F.coalesce("first_name", "ship_first_name", F.lit(DEFAULT_CUSTOMER_NAME)).alias("name"),
        "total_eur", "subtotal_eur", "shipping_eur", "checkout_started_at",
    ).where(F.col("email").isNotNull())


def abandoned_orders(
    orders: DataFrame,
    accounts: DataFrame,
    lines: DataFrame,
    sent_log: DataFrame | None,
    as_of: str,
    delay_hours: int = 2,
) -> DataFrame:
    """The :func:`abandoned_checkouts` with their lines, as the reminder shows them."""
    cand = abandoned_checkouts(orders, accounts, sent_log, as_of, delay_hours)
    per_order = line_arrays(
        lines.join(cand.select("order_id"), "order_id", "left_semi"),
        ["product_name", "variant_name", "quantity", "unit_price_eur", "subtotal_eur"],
    )
    return with_lines(cand, per_order)


def succeeded_intent_events(events: DataFrame) -> DataFrame:
    """Succeeded payment-intent events with a valid JSON payload, each event id once (first delivery)."""
    parsed = events.where(F.col("event_type") == "payment_intent.succeeded").select(
        "event_id", "created_at", "received_at", F.try_parse_json("payload").alias("v")
    ).where(F.col("v").isNotNull())
    first = parsed.groupBy("event_id").agg(
        F.min_by(F.struct("created_at", "v"), F.struct("received_at", "created_at")).alias("e")
    )
    return first.select(
        "event_id", F.col("e.created_at").alias("created_at"),
        F.try_variant_get("e.v", "$.object.id", "string").alias("intent_id"), F.col("e.v").alias("v"),
    )


def confirming_events(events: DataFrame, payments: DataFrame) -> DataFrame:
    """(order_id, event_id, event_at): the earliest succeeded intent event of each paid order, ties by event id.

    Each event id counts with its first valid delivery.  Only ids and times
    are shuffled, never payloads.
    """
    intent = F.try_variant_get(F.try_parse_json("payload"), "$.object.id", "string")
    first = events.where((F.col("event_type") == "payment_intent.succeeded") & F.try_parse_json("payload").isNotNull()).groupBy(
        "event_id").agg(F.min(F.struct("received_at", "created_at", intent.alias("intent_id"))).alias("e"))
    pay = payments.where(F.col("payment_intent_id").isNotNull()).select(F.col("payment_intent_id").alias("intent_id"), "order_id")
    found = first.select("event_id", "e.created_at", "e.intent_id").join(pay, "intent_id")
    return found.groupBy("order_id").agg(F.min(F.struct("created_at", "event_id")).alias("e")).select(
        "order_id", "e.event_id", F.col("e.created_at").alias("event_at"))


def order_confirmations(
    events: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    lines: DataFrame,
    sent_log: DataFrame | None = None,
) -> DataFrame:
    """The order-confirmation mail list: one row per order reached by a succeeded intent event.

    The event listed is the earliest by event time, ties by event id.  Orders
    already in ``sent_log`` (order_id) are not listed again.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "user_id", "guest_email", "total_eur", "shipping_eur", "discount_eur",
        "created_at",
    ).join(confirming_events(events, payments), "order_id")
    o = notification_outbox(o, sent_log, ["order_id"])
    o = left_join_keyed(o, accounts.select(F.col("id").alias("user_id"), "email"), "user_id").select(
        "order_id", "event_id", F.coalesce("email", "guest_email").alias("email"), "total_eur", "shipping_eur",
        "discount_eur", "created_at",
    ).where(F.col("email").isNotNull())
    arr = line_arrays(
        lines.join(o.select("order_id"), "order_id", "left_semi"),
        ["product_name", "variant_name", "quantity", "subtotal_eur"],
    )
    return with_lines(o, arr)


def visible_orders(
    requests: DataFrame, orders: DataFrame, payments: DataFrame, lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Answers order-detail requests: the order, its card summary and lines when the requester may see it.

    ``requests`` has request_id, requester_id, order_id and allow_admin.  A
    request is answered when the requester owns the order, or is an admin and
    the route allows admins; otherwise it gets ``reason = 'not_found'`` and no
    order fields.  An order with several payments is answered once per payment.
    """
    roles = accounts.select(F.col("id").alias("requester_id"), F.col("role").alias("requester_role"))
    o = orders.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("owner_id"), "status", "total_eur", "currency",
        "created_at", "tracking_number", F.lit(True).alias("_found"),
    )
    r = requests.join(roles, "requester_id", "left").join(o, "order_id", "left")
    owner = F.coalesce(F.col("owner_id") == F.col("requester_id"), F.lit(False))
    admin = F.coalesce(F.col("allow_admin"), F.lit(False)) & F.coalesce(F.col("requester_role") == "admin", F.lit(False))
    allowed = F.col("_found").isNotNull() & (owner | admin)
    r = r.withColumn("allowed", allowed)
    ok = r.where("allowed")
    card = payments.select(
        "order_id", F.col("status").alias("payment_status"), "card_brand", "card_last4", "payment_method"
    ).join(ok.select("order_id").distinct(), "order_id", "left_semi")
    arr = line_arrays(
        lines.join(ok.select("order_id").distinct(), "order_id", "left_semi"),
        ["product_name", "variant_name", "quantity", "unit_price_eur", "subtotal_eur"],
    )
    answered = with_lines(ok.join(card, "order_id", "left"), arr).select(
        "request_id", "requester_id", "order_id", F.lit(None).cast("string").alias("reason"), "status", "total_eur",
        "currency", "created_at", "tracking_number", "payment_status", "card_brand", "card_last4", "payment_method",
        "lines",
    )
    refused = r.where(~F.col("allowed")).select("request_id", "requester_id", "order_id", F.lit("not_found").alias("reason"))
    return answered.unionByName(refused, allowMissingColumns=True)


# Contact-form topics and the labels shown for them; an unknown topic is shown as sent.
CONTACT_TOPICS = (
    ("pedido", "Consulta sobre mi pedido"),
    ("devolucion", "Devolución o cambio"),
    ("talla", "Consulta de talla / medida"),
    ("producto", "Información sobre un producto"),
    ("personalizado", "Pieza personalizada"),
    ("mayorista", "Venta al por mayor"),
    ("otro", "Otro"),
)


def validate_contact_messages(messages: DataFrame) -> DataFrame:
    """Contact-form records (message_id, nombre, email, asunto, mensaje) split into valid and rejected.

    Every field is required (empty counts as missing), then the e-mail must
    have the shape ``x@y.z``; the topic code is mapped to its label.
    """
    fields = ("nombre", "email", "asunto", "mensaje")
    missing = None
    for f in fields:
        c = F.col(f).isNull() | (F.col(f) == "")
        missing = c if missing is None else missing | c
    reason = F.when(missing, "missing_field").when(~F.col("email").rlike(EMAIL_SHAPE), "invalid_email")
    labels = F.create_map(*[x for code, label in CONTACT_TOPICS for x in (F.lit(code), F.lit(label))])
    return messages.select(
        "message_id", reason.isNull().alias("valid"), reason.alias("reason"),
        F.coalesce(F.try_element_at(labels, F.col("asunto")), F.col("asunto")).alias("topic_label"),
    )


def order_documents(
    orders: DataFrame, accounts: DataFrame, payments: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """The admin order detail of every order: buyer, payment fields and lines in creation order.

    Each line carries the product's current name, slug and active flag next to
    the name copied at purchase.  An order with several payments appears once
    per payment, as the admin page lists it.
    """
    cur = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("current_name"), F.col("slug").alias("product_slug"),
        F.col("is_active").alias("product_active"),
    )
    per_order = (
        lines.join(cur, "product_id", "left")
        .groupBy("order_id")
        .agg(
            ordered_list(
                [F.col("created_at").isNull(), F.col("created_at"), F.col("id")],
                F.struct(
                    F.col("id").alias("line_id"), "product_id", "product_variant_id", "product_name", "variant_name",
                    "unit_price_eur", "quantity", "subtotal_eur", "current_name", "product_slug", "product_active",
                ),
            ).alias("lines")
        )
    )
    o = orders.select(
        F.col("id").alias("order_id"), "user_id", "status", "subtotal_eur", "shipping_eur", "discount_eur", "total_eur",
        "currency", "created_at", "tracking_number", "guest_email",
    )
    buyers = accounts.select(F.col("id").alias("user_id"), "email", "first_name", "last_name")
    pays = payments.select(
        "order_id", F.col("id").alias("payment_id"), F.col("status").alias("payment_status"), "payment_method",
        "card_brand", "card_last4",
    )
    return with_lines(left_join_keyed(o, buyers, "user_id").join(pays, "order_id", "left"), per_order)
