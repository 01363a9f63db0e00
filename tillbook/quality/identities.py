"""Entity resolution for customers registered more than once, whose revenue is therefore split in reports.

Text is trimmed and lowercased before comparison. Accents and inner spaces are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    sha2,
    trim,
    when,
)

from tillbook.functions import money
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_aggregate, mask_partitioning
from tillbook.operators.spelling import find_similar_names
from tillbook.scratch import materialize


def _normalise_customers(customers: DataFrame) -> DataFrame:
    """Drop rows with a null id, normalise text, convert empty strings to null and hash addresses."""

    def normalise_text(column: str) -> Column:
        return nullif(lower(trim(column)), lit(""))

    return customers.dropna(subset="cliente_id").select(
        "cliente_id",
        normalise_text("nombre").alias("name"),
        when(col("email").contains("@"), normalise_text("email")).alias("email"),
        sha2(normalise_text("direccion"), 256).alias("address"),
    )


def cluster_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer id with the minimum id, size and revenue of its identity cluster.

    Ids are linked transitively by a shared email that contains '@', or by a shared name and address.
    Each id is linked only to the minimum id with the same match key, rather than to all of them.
    """
    # An address hash never contains '@', so the two kinds of match key cannot collide.
    match_keys = array(concat(lit("@"), "email"), concat("address", "name"))
    customer_keys_df = _normalise_customers(customers).select(
        "cliente_id", explode(match_keys).alias("trait")
    )
    shared_keys_df = (
        customer_keys_df.groupBy("trait")
        .agg(F.min("cliente_id").alias("first"), F.max("cliente_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    components_df = connected_components(
        join_aggregate(customer_keys_df, shared_keys_df, "trait").select(
            "cliente_id", "first"
        )
    )

    revenue_df = sales.groupBy("cliente_id").agg(F.sum("monto_total").alias("spent"))
    members_df = (
        customers.select("cliente_id")
        .dropna()
        .distinct()
        .join(
            components_df.withColumnRenamed("node", "cliente_id"), "cliente_id", "left"
        )
        .select("cliente_id", coalesce("root", "cliente_id").alias("cluster_id"))
    )
    clusters_df = (
        members_df.join(revenue_df, "cliente_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            money.total("spent").alias("cluster_total"),
        )
    )
    return join_aggregate(members_df, clusters_df, "cluster_id").select(
        "cliente_id", *clusters_df.columns
    )


def near_duplicates(customers: DataFrame) -> DataFrame:
    """Return all pairs of customer ids with the same address and names that are equal or at most two edits apart."""
    normalised_df = (
        _normalise_customers(customers)
        .select("cliente_id", col("address").alias("block"), "name")
        .dropna()
    )
    shared_blocks_df = (
        normalised_df.groupBy("block")
        .agg((F.min("cliente_id") < F.max("cliente_id")).alias("shared"))
        .filter("shared")
    )
    candidates_df = materialize(
        mask_partitioning(
            join_aggregate(normalised_df, shared_blocks_df, "block", "left_semi"),
            "block",
        ).distinct()
    )

    names_df = candidates_df.select("block", "name").distinct()
    exact_matches_df = names_df.select("block", "name", "name", lit(0)).toDF(
        "block", "name_a", "name_b", "distance"
    )
    pairs_df = find_similar_names(names_df).unionByName(exact_matches_df)
    for side in "ab":
        customer_ids_df = candidates_df.withColumnsRenamed(
            {"name": f"name_{side}", "cliente_id": side}
        )
        pairs_df = pairs_df.join(customer_ids_df, ["block", f"name_{side}"])
    return (
        pairs_df.filter(col("a") != col("b"))
        .groupBy(
            least("a", "b").alias("cliente_id_a"),
            greatest("a", "b").alias("cliente_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )
