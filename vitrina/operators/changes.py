"""Applying change batches to table snapshots.

Each operator takes a snapshot and a batch of changes carrying ``seq`` (the
order they happened in) and ``ts``, and returns the next snapshot, equal to
applying the changes one at a time in ``seq`` order.  Per-key folds are
expressed as aggregates (the latest or earliest change of each kind), so a
batch is reduced to one row per key before it meets the snapshot, and a key
with a third of all changes costs one aggregated row, not a long group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields an admin product edit writes, all at once (an omitted one becomes NULL).
PRODUCT_EDIT_FIELDS = ("name", "description", "material", "price_eur", "stock", "badge", "is_active", "is_featured")
# Fields a customer profile edit writes.
PROFILE_EDIT_FIELDS = ("first_name", "last_name", "phone")
# Fields an image edit writes.
IMAGE_EDIT_FIELDS = ("alt_text",)


def latest(value: Column, order: Column, where: Column | None = None) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` (optionally among rows where ``where`` holds)."""
    s = F.struct(order.alias("o"), value.alias("v"))
    return F.max(s if where is None else F.when(where, s))["v"]


def earliest(value: Column, order: Column, where: Column | None = None) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` (optionally among rows where ``where`` holds)."""
    s = F.struct(order.alias("o"), value.alias("v"))
    return F.min(s if where is None else F.when(where, s))["v"]


def exists(where: Column) -> Column:
    """Aggregate: whether any row satisfies ``where``."""
    return F.max(F.when(where, F.lit(True))).isNotNull()


def overwrite_columns(table: DataFrame, changes: DataFrame, key: str, columns: list[str], ts_column: str | None = None) -> DataFrame:
    """Last write wins per key: the latest change (by ``seq``) replaces all ``columns``; an omitted value is NULL.

    ``changes`` has ``key``, ``seq``, ``ts`` and the ``columns``.  Keys with no
    change keep their row; changes for unknown keys are ignored.  When
    ``ts_column`` is given it is stamped with the change's ``ts``.
    """
    last = changes.groupBy(key).agg(
        latest(F.struct(*[F.col(c) for c in columns], F.col("ts")), F.col("seq")).alias("_new")
    )
    j = table.join(last, key, "left")
    changed = F.col("_new").isNotNull()
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(changed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        elif ts_column and c == ts_column:
            out.append(F.when(changed, F.col("_new.ts")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def membership(
    current: DataFrame,
    changes: DataFrame,
    keys: list[str],
    add_allowed: Column,
    created_column: str = "created_at",
) -> DataFrame:
    """Add/remove changes applied to a set of key pairs (favourites, subscriptions).

    ``changes`` has the ``keys``, ``seq``, ``ts`` and ``op`` ('add' or
    'remove').  An add needs ``add_allowed`` (evaluated on the change row) and is
    a no-op when the pair is present; a remove deletes it.  The pair's final
    state follows the last effective change: present after an allowed add,
    absent after a remove; it keeps the creation time of the add that made it
    present.
    """
    effective = changes.where((F.col("op") == "remove") | ((F.col("op") == "add") & add_allowed))
    order = F.col("seq")
    per_key = effective.groupBy(*keys).agg(
        latest(F.col("op"), order).alias("last_op"),
        latest(order, order, F.col("op") == "remove").alias("last_remove_seq"),
    )
    first_add_after = (
        effective.where(F.col("op") == "add")
        .join(per_key.select(*keys, "last_remove_seq"), keys)
        .where(F.col("last_remove_seq").isNull() | (F.col("seq") > F.col("last_remove_seq")))
        .groupBy(*keys)
        .agg(earliest(F.col("ts"), order).alias("added_at"))
    )
    other = [c for c in current.columns if c not in keys and c != created_column]
    cur = current.select(
        *keys, F.col(created_column).alias("_created"), F.lit(True).alias("_present"),
        *[F.col(c).alias(f"_old_{c}") for c in other],
    )
    j = cur.join(per_key, keys, "full_outer").join(first_add_after, keys, "left")
    keep_old = F.coalesce(F.col("_present"), F.lit(False)) & F.col("last_remove_seq").isNull()
    present = (
        F.when(F.col("last_op").isNull(), F.col("_present"))
        .when(F.col("last_op") == "remove", F.lit(False))
        .otherwise(F.lit(True))
    )
    values = {created_column: F.when(keep_old, F.col("_created")).otherwise(F.col("added_at"))}
    for c in other:
        values[c] = F.when(keep_old, F.col(f"_old_{c}"))
    return j.where(F.coalesce(present, F.lit(False))).select(
        *[F.col(c) if c in keys else values[c].cast(current.schema[c].dataType).alias(c) for c in current.columns]
    )
