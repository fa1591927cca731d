"""Group customers who share a tax number or device and therefore represent a single credit risk."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from loanlake.operators.components import connected_components
from loanlake.operators.joins import salted_join
from loanlake.sources.storage import checkpoint

# Only identifiers that match these patterns link customers, which excludes placeholders such as "unknown".
IDENTIFIER_PATTERNS = {"tax_ref": r"TX-\d+", "device_ref": r"DV-\d+"}


def group_linked_customers(
    attributes: DataFrame, patterns: Mapping[str, str] = IDENTIFIER_PATTERNS
) -> DataFrame:
    """Group directly or transitively linked customers, using the smallest customer ID as the group ID.

    Customers who share an identifier are linked only to the one with the smallest ID, so the number of
    edges grows linearly with the number of customers rather than quadratically.
    """
    customer_id = col("customer_id")
    identifiers = [
        when(col(name).rlike(rf"^{pattern}\z"), col(name))
        for name, pattern in patterns.items()
    ]
    customer_identifiers = checkpoint(
        attributes.filter(customer_id.isNotNull())
        .select(customer_id, explode(array(*identifiers)).alias("identifier"))
        .distinct()
    )
    valid = customer_identifiers.filter(col("identifier").isNotNull())
    shared = (
        valid.groupBy("identifier")
        .agg(F.min(customer_id).alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = (
        salted_join(valid, shared, ["identifier"], customer_id)
        .select(customer_id, "first_holder")
        .toDF("a", "b")
    )

    members = checkpoint(connected_components(edges).toDF("customer_id", "component"))
    groups = members.groupBy("component").agg(
        F.min(customer_id).alias("group_id"), count("*").alias("group_size")
    )
    linked_customers = salted_join(members, groups, ["component"], customer_id)
    return (
        customer_identifiers.select(customer_id)
        .distinct()
        .join(linked_customers, "customer_id", "left")
        .select(
            customer_id,
            coalesce("group_id", customer_id).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
