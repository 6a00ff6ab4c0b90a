"""Deleting rows of the shop's tables together with what refers to them.

A foreign key says what happens to a row whose parent goes: it goes as well
(cascade), it loses the reference (set null), or it keeps the parent from
going (refuse).  Deletes are followed from table to table along these keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.joins import left_join_keyed

CASCADE, SET_NULL, REFUSE = "cascade", "set null", "refuse"


@dataclass(frozen=True)
class Reference:
    """A column of ``table`` that holds ids of ``parent``."""

    table: str
    column: str
    parent: str
    action: str


#: The shop's foreign keys and their actions.
SHOP_REFERENCES = [
    Reference("products", "category_id", "categories", REFUSE),
    Reference("product_variants", "product_id", "products", CASCADE),
    Reference("product_images", "product_id", "products", CASCADE),
    Reference("shop_orders", "user_id", "accounts", REFUSE),
    Reference("shop_orders", "coupon_id", "coupons", REFUSE),
    Reference("order_lines", "order_id", "shop_orders", CASCADE),
    Reference("order_lines", "product_id", "products", REFUSE),
    Reference("order_lines", "product_variant_id", "product_variants", REFUSE),
    Reference("payments", "order_id", "shop_orders", REFUSE),
    Reference("product_reviews", "product_id", "products", CASCADE),
    Reference("product_reviews", "user_id", "accounts", SET_NULL),
    Reference("product_reviews", "order_id", "shop_orders", SET_NULL),
    Reference("favorites", "user_id", "accounts", CASCADE),
    Reference("favorites", "product_id", "products", CASCADE),
    Reference("stock_subscriptions", "product_id", "products", CASCADE),
    Reference("stock_subscriptions", "user_id", "accounts", CASCADE),
    Reference("request_log", "user_id", "accounts", SET_NULL),
]


@dataclass
class Deletion:
    """What deleting some rows does; ``root`` is the id of the requested row behind each change.

    ``refused`` (root) holds the requests that change nothing, ``deleted`` the
    rows (id, root) that go by table, ``detached`` those that lose a reference
    by table and column.
    """

    refused: DataFrame
    deleted: dict[str, DataFrame]
    detached: dict[tuple[str, str], DataFrame]

    def applied(self, name: str, table: DataFrame) -> DataFrame:
        """``table`` without the deleted rows and references."""
        columns = table.columns
        if name in self.deleted:
            table = table.join(self.deleted[name].select("id"), "id", "left_anti")
        for (of, column), rows in self.detached.items():
            if of == name:
                lost = rows.select("id").distinct().withColumn("_lost", F.lit(True))
                kept = F.when(F.col("_lost").isNull(), F.col(column)).alias(column)
                table = left_join_keyed(table, lost, "id").select(*[kept if c == column else c for c in columns])
        return table.select(columns)


def deletion(tables: dict[str, DataFrame], parent: str, ids: DataFrame, references: list[Reference] | None = None) -> Deletion:
    """What deleting the rows ``ids`` (id) of ``parent`` does to ``tables``, through all levels of references.

    Each requested row stands or falls by itself: if anything refuses to let it
    or a row that would go with it go, nothing changes for it.  A row that goes
    along doesn't refuse.  Tables that aren't given are taken as empty; each
    has a column ``id``.  A reference that is needed only through other tables
    is joined once, and only ids are shuffled.
    """
    references = [r for r in (SHOP_REFERENCES if references is None else references) if r.table in tables]
    above: dict[str, set[str]] = {parent: set()}
    for r in references:
        above.setdefault(r.table, set()).add(r.parent)
    going = {parent: tables[parent].select("id").join(ids.select("id").distinct(), "id").select("id", F.col("id").alias("root"))}
    refusing, losing = [], {}
    for name in TopologicalSorter(above).static_order():
        hits = {}
        for r in references:
            if r.table == name and r.parent in going:
                parents = going[r.parent].select(F.col("id").alias("_parent"), "root")
                rows = tables[name].select("id", F.col(r.column).alias("_parent")).where("_parent is not null")
                hits[r] = rows.join(parents, "_parent").select("id", "root")
        for r, rows in hits.items():
            if r.action == CASCADE:
                going[name] = going[name].union(rows).distinct() if name in going else rows.distinct()
        refusing += [(name, rows) for r, rows in hits.items() if r.action == REFUSE]
        losing |= {(name, r.column): rows for r, rows in hits.items() if r.action == SET_NULL}
    refused = ids.select(F.col("id").alias("root")).limit(0)
    for name, rows in refusing:
        staying = rows.join(going[name], ["id", "root"], "left_anti") if name in going else rows
        refused = refused.union(staying.select("root"))
    refused = refused.distinct()

    def allowed(rows: DataFrame) -> DataFrame:
        return rows.join(refused, "root", "left_anti").select("id", "root")

    return Deletion(refused, {n: allowed(rows) for n, rows in going.items()}, {k: allowed(rows) for k, rows in losing.items()})
