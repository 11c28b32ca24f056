"""Linking customers that are probably one person.

Two customers are linked when they share an e-mail (other than 'Unknown'
and '') or a phone with at least 7 ASCII digits; clusters are the connected
groups. The graph is kept as an incidence list (customer, contact value), so
a contact shared by n customers costs n rows, never n^2 pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.operators.components import aggregate_per_key, component_labels, smallest_per_key
from silverline.operators.dedup import keep_latest

KEY = "customer_id"


def contact_incidence(silver: DataFrame) -> DataFrame:
    """(customer_id, contact) rows for the contacts that link customers."""
    email = F.col("email")
    phone = F.col("phone")
    by_email = silver.where(email.isNotNull() & (email != F.lit(fc.UNKNOWN)) & (email != F.lit(""))).select(
        KEY, F.concat(F.lit("e:"), email).alias("contact")
    )
    by_phone = silver.where(fc.ascii_digit_count(phone) >= 7).select(KEY, F.concat(F.lit("p:"), phone).alias("contact"))
    return by_email.unionByName(by_phone)


def connected_labels(incidence: DataFrame) -> DataFrame:
    """(customer_id, label) with label = smallest customer id of the component.

    Each contact links its customers to its smallest one: a star per contact,
    so a contact held by n customers gives n - 1 edges.
    """
    stars = incidence.join(smallest_per_key(incidence, "contact", KEY, "_hub"), "contact").where(F.col(KEY) != F.col("_hub"))
    return component_labels(stars.select(F.col(KEY).alias("src"), F.col("_hub").alias("dst")), KEY)


def link_by_contact(silver: DataFrame) -> DataFrame:
    """One row per customer in a cluster of two or more. A very large cluster is joined with its size by many tasks."""
    labels = connected_labels(contact_incidence(silver))
    return with_cluster_sizes(labels)


def with_cluster_sizes(labels: DataFrame) -> DataFrame:
    """``labels`` (customer_id, label) as rows of customer, cluster and its number of customers."""
    sizes = aggregate_per_key(labels, "label", F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        KEY, F.col("label").cast("int").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


def golden_records(silver: DataFrame, links: DataFrame) -> DataFrame:
    """One record per cluster (singletons included) from the member with the
    newest created_at, ties to the smallest customer_id."""
    members = silver.join(links, KEY, "left").select(
        "*",
        F.coalesce(F.col("cluster_id"), F.col(KEY)).alias("_cluster"),
        F.coalesce(F.col("cluster_size"), F.lit(1).cast("long")).alias("members"),
    )
    survivors = keep_latest(members, keys=("_cluster",), tie_breakers=[KEY])
    return survivors.select(
        F.col("_cluster").cast("int").alias("cluster_id"),
        "members",
        F.col(KEY).alias("survivor_id"),
        "email",
        "phone",
        "address",
        "city",
        "country",
        "created_at",
        "full_name",
    )
