"""Login-to-customer mapping.

The logs identify users only by login. Jobs aggregate a log to one row per login before looking up the customer,
so both sides of the join scale with the number of customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from kinseg.operators.local import create_local_df
from kinseg.operators.relational import skew_join


def count_login_links(links: DataFrame, login_col: str, customer_col: str) -> DataFrame:
    """Count rows per login-customer pair as ``links``, aliasing the keys to the given column names."""
    group_keys = (
        col("member_code").alias(login_col),
        col("customer_number").alias(customer_col),
    )
    return links.groupBy(*group_keys).agg(count("*").alias("links"))


def get_login_customer_pairs(
    links: DataFrame, login_col: str, customer_col: str
) -> DataFrame:
    """Return distinct login-customer pairs with a non-null customer, aliased to the given column names."""
    return count_login_links(
        links.filter(col("customer_number").isNotNull()), login_col, customer_col
    ).drop("links")


def join_customer_links(
    login_totals: DataFrame, links: DataFrame, customer_col: str
) -> DataFrame:
    """Join each ``member_code`` row to every linked customer, adding the pair's ``links`` count.

    Unmatched logins are kept with a single link to a null customer. Spark cannot split skewed partitions on the
    right side of a left join, so that placeholder link is added first and the fan-out uses an inner join.
    """
    linked_logins = (
        links.select("member_code").distinct().withColumn("listed", col("member_code"))
    )
    link_counts = count_login_links(links, "listed", customer_col).unionByName(
        create_local_df(
            links.sparkSession,
            [(None, None, 1)],
            f"listed string, {customer_col} string, links long",
        )
    )
    logins = login_totals.join(linked_logins, "member_code", "left")
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct("listed")
    return skew_join(
        logins.withColumn("listed", join_key),
        link_counts.withColumn("listed", join_key),
        ["listed"],
    ).drop("listed")
