"""Customers linked by shared identifiers: pairs and clusters.

An SSN takes part by its digits when exactly nine remain; a phone as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.text import ssn_digits
from strongroom.plans.graph import bipartite_components
from strongroom.plans.skew import hot_key_join


def identifier_links(customers: DataFrame) -> DataFrame:
    """``(customer_id, kind, value)`` for each usable SSN and phone of each customer."""
    ssn = customers.select("customer_id", F.lit("ssn").alias("kind"),
                           ssn_digits(F.col("ssn")).alias("value"))
    phone = customers.select("customer_id", F.lit("phone").alias("kind"), F.col("phone").alias("value"))
    return ssn.unionByName(phone).where(F.col("value").isNotNull())


def shared_identifier_pairs(customers: DataFrame) -> DataFrame:
    """Unordered pairs of different customers sharing an SSN or a phone, one row per kind.

    Only identifiers held by two or more customers are joined, so the self
    join touches shared values only. The output is by definition every pair
    within a shared value, so a value held by ``n`` customers yields
    ``n (n - 1) / 2`` rows; :func:`identity_clusters` answers the grouping
    question in linear size.
    """
    links = identifier_links(customers).distinct()
    shared = (links.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("kind", "value"))
    held = links.join(shared, ["kind", "value"], "left_semi")
    a = held.select("kind", "value", F.col("customer_id").alias("customer_id_a"))
    b = held.select("kind", "value", F.col("customer_id").alias("customer_id_b"))
    pairs = a.join(b, ["kind", "value"], "inner").where(F.col("customer_id_a") < F.col("customer_id_b"))
    return pairs.select("customer_id_a", "customer_id_b", F.col("kind").alias("shared"))


def shared_identifier_holders(customers: DataFrame) -> DataFrame:
    """Every SSN or phone that several customers hold, one row per holder.

    Linear in the customers, also for a placeholder value that very many hold:
    its rows are spread over several tasks.
    """
    links = identifier_links(customers)
    shared = links.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return (hot_key_join(links, shared, ["kind", "value"], hot_on="value")
            .select(F.col("kind").alias("shared"), F.col("value").alias("identifier"), "customer_id", "holders"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers in clusters of two or more, linked through shared SSNs or phones.

    Customers and identifier values form a bipartite graph; its connected
    components are the clusters, labelled by their smallest customer id.
    """
    links = identifier_links(customers).select(
        F.col("customer_id").alias("left"), F.concat_ws(":", "kind", "value").alias("right"))
    comp = bipartite_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    # one giant cluster would make its id a hot join key, so hot ids are salted
    return (hot_key_join(comp, sizes.where(F.col("cluster_size") >= 2), "component", "inner")
            .select(F.col("left").alias("customer_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint").alias("cluster_size")))
