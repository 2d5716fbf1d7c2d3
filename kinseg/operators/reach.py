"""Distinct customer counts (reach) per group, from activity that is recorded only per login.

Joining a login's items to all its customers would cause a row explosion for widely shared logins, such as a
classroom tablet linked to a whole school. Instead, customers are pre-aggregated by their most widely shared
(main) login, and counted individually only for the additional items from their secondary logins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from kinseg.operators.relational import skew_join


def compute_customer_reach(
    usage: DataFrame, owners: DataFrame, group_col: str, item_cols: Sequence[str]
) -> DataFrame:
    """Count the distinct ``customers`` per group and item.

    ``usage`` has one row per ``login`` and item, and ``owners`` one per ``login`` and ``customer``, with the
    customer's group. Both are read several times and must not contain nulls.
    """
    customers_per_login = owners.groupBy("login").agg(count("*").alias("sharers"))
    main_logins = (
        skew_join(owners, customers_per_login, ["login"])
        .groupBy("customer", group_col)
        .agg(F.max(struct("sharers", "login")).login.alias("main_login"))
    )
    main_counts = main_logins.groupBy(group_col, col("main_login").alias("login")).agg(
        count("*").alias("customers")
    )
    main_reach = skew_join(usage, main_counts, ["login"])

    secondary_logins = skew_join(owners, main_logins, ["customer", group_col]).filter(
        col("login") != col("main_login")
    )
    main_usage = usage.withColumnRenamed("login", "main_login")
    secondary_reach = (
        skew_join(
            skew_join(usage, secondary_logins, ["login"]),
            main_usage,
            ["main_login", *item_cols],
            "left_anti",
        )
        .select(group_col, *item_cols, "customer")
        .distinct()
        .withColumn("customers", lit(1))
    )
    combined_reach = main_reach.select(group_col, *item_cols, "customers").unionByName(
        secondary_reach.drop("customer")
    )
    return combined_reach.groupBy(group_col, *item_cols).agg(
        F.sum("customers").alias("customers")
    )
