"""Candidates registered more than once, as connected groups of index numbers.

Two registrations are linked by a shared normalised email, or by the same
telephone together with the same normalised name.  Members of a key are
linked to the key's smallest index number (a star, never all pairs); the groups
are the connected components of these links, however long their chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import trim_space
from cohortrank.functions.components import connected_components


def link_keys(students: DataFrame) -> DataFrame:
    """(index_no, key) for every linking key a registration carries."""
    email = F.lower(trim_space(F.col("email")))
    name = F.lower(trim_space(F.col("name")))
    by_email = students.where(F.col("email").isNotNull()).select(
        "index_no", F.concat(F.lit("e:"), email).alias("key"))
    by_phone = students.where(F.col("telephone").isNotNull() & F.col("name").isNotNull()).select(
        "index_no", F.concat(F.lit("p:"), F.col("telephone"), F.lit("\u0001"), name).alias("key"))
    return by_email.unionByName(by_phone)


def connected_groups(edges: DataFrame) -> DataFrame:
    """(index_no, label) where label is the smallest index_no of its connected group.

    ``edges`` is (index_no, key): index numbers sharing a key are connected.  Index numbers that
    share no key with another are left out.
    """
    first = edges.groupBy("key").agg(F.min("index_no").alias("first"))
    links = edges.join(first, "key").select("index_no", "first")
    return connected_components(links, "index_no", "first").select(
        F.col("node").alias("index_no"), F.col("component").alias("label"))


def duplicate_candidates(students: DataFrame) -> DataFrame:
    groups = connected_groups(link_keys(students))
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "label").where(F.col("size") >= 2).select(
        "index_no", F.col("label").alias("cluster_id"), "size")
