"""Account exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display name shown when an account has neither first nor last name.
NO_NAME = "-"


def user_profiles(accounts: DataFrame) -> DataFrame:
    """Credential-free export of every account with a display name and an initial."""
    first, last = F.col("first_name"), F.col("last_name")
    names = F.filter(F.array(first, last), lambda x: x.isNotNull() & (x != ""))
    display = F.when(F.size(names) > 0, F.array_join(names, " ")).otherwise(F.lit(NO_NAME))
    initial = F.upper(F.substring(F.when(first.isNotNull() & (first != ""), first).otherwise(F.col("email")), 1, 1))
    return accounts.select(
        F.col("id").alias("user_id"), "email", "first_name", "last_name", "phone", "role", "created_at",
        display.alias("display_name"), initial.alias("initial"),
    )
