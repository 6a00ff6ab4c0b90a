"""The accounts after a journal of sign-ups, federated sign-ins and profile edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.ids import derived_id
from vitrina.operators.account_changes import first_links
from vitrina.sources.snapshots import write_and_read

_NAMES = ["first_name", "last_name", "phone"]


def updated_accounts(accounts: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """``accounts`` as the requests leave them, with ``created_by`` (the request, for new accounts) and ``changed``.

    The result is that of handling the requests one after the other by
    ``requested_at``, then ``id``:

    * ``register`` creates an account unless one has exactly that lower-cased address;
    * ``google_sign_in`` finds the account with its provider id, else the one
      with its address, which gets the provider id if it has none, else it
      creates a verified account;
    * ``edit_profile`` overwrites names and phone of a stored account, also with NULL.

    An address is created by its first sign-up or by the sign-in that ties a
    provider id to it, whichever came first, so only those ties need settling in
    order; the rest are minima per address and maxima per account.  Intermediate
    tables are written under ``folder``.
    """
    at = F.struct("requested_at", "id").alias("seq")
    address = F.lower("email").alias("email")
    stored = accounts.groupBy("email").agg(F.min(F.struct("id", "google_id")).alias("known"))
    has_id = F.coalesce(F.col("known.google_id"), F.lit("")) != ""

    sign_ins = requests.where("action = 'google_sign_in' and google_id <> '' and email <> ''")
    sign_ins = sign_ins.groupBy(F.col("google_id").alias("sub"), address).agg(F.min(at).alias("seq"))
    open_ones = (
        sign_ins.join(accounts.select(F.col("google_id").alias("sub")), "sub", "left_anti")
        .join(stored, "email", "left").where(F.col("known").isNull() | ~has_id).select("seq", "sub", "email")
    )
    ties = first_links(open_ones, f"{folder}/ties")

    sign_ups = requests.where("action = 'register' and email <> ''").groupBy(address).agg(F.min(at).alias("signed_up"))
    touched = sign_ups.join(ties.select("email", "sub", F.col("seq").alias("tied")), "email", "full").join(stored, "email", "left")
    touched = write_and_read(touched, f"{folder}/touched")

    # Stored accounts: the provider id they got and their last edit.
    attached = touched.where("known is not null and sub is not null").select("known.id", "sub", F.col("tied.requested_at").alias("_tied_at"))
    edits = requests.where("action = 'edit_profile' and user_id is not null").groupBy(F.col("user_id").alias("id")).agg(
        F.max(F.struct("requested_at", "id", *_NAMES)).alias("edit"))
    kept = accounts.join(attached, "id", "left").join(edits, "id", "left")
    differs = F.col("edit").isNotNull() & ~F.struct(*_NAMES).eqNullSafe(F.struct(*(f"edit.{c}" for c in _NAMES)))
    new = {c: F.when(F.col("edit").isNotNull(), F.col(f"edit.{c}")).otherwise(F.col(c)) for c in _NAMES}
    new["google_id"] = F.coalesce("sub", "google_id")
    changed_at = F.greatest("_tied_at", F.when(differs, F.col("edit.requested_at")))
    new["updated_at"] = F.coalesce(changed_at, "updated_at")
    kept = kept.select(
        *(new.get(c, F.col(c)).alias(c) for c in accounts.columns), F.lit(None).cast("long").alias("created_by"),
        changed_at.isNotNull().alias("changed"),
    )

    # New ones: made by the sign-up or the sign-in, whichever came first, and written with an id that a rerun keeps.
    made = touched.where("known is null").select("email", "sub", "tied", F.least("signed_up", "tied").alias("seq"))
    made = made.join(requests.select(F.col("id").alias("created_by"), "action", *_NAMES), F.col("seq.id") == F.col("created_by"))
    by_provider = F.col("action") == "google_sign_in"
    values = {
        "id": derived_id("account", F.col("created_by")), "email": F.col("email"), "google_id": F.col("sub"), "role": F.lit("customer"),
        "email_verified": by_provider, "created_at": F.col("seq.requested_at"), "phone": F.col("phone"),
        "updated_at": F.greatest("seq.requested_at", "tied.requested_at"),
        **{c: F.when(by_provider, F.coalesce(c, F.lit(""))).otherwise(F.col(c)) for c in _NAMES[:2]},
    }
    made = made.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in accounts.schema), "created_by", F.lit(True).alias("changed"))
    return kept.unionByName(made)
