"""Joins along the shop's key chains.

All joins are left outer on one key: an item with a broken link is never dropped;
the columns its missing parent would supply are NULL. No join carries a broadcast
hint. The planner broadcasts a side only when its estimated size is below
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks that with
the real shuffle size, and larger sides fall back to a shuffled join (with skewed
partitions split). Catalogue tables stay small as orders grow, so item rows meet
them map-side; reports that need only per-order totals sum the items per order
before they meet the orders table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_lineage(
    facts: DataFrame,
    product_col: str,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame | None = None,
    with_name: bool = False,
) -> DataFrame:
    """Attach ``category_id`` and ``department_id`` (and ``department_name``) to fact rows.

    ``category_id`` is NULL when the product, or its category, is NULL or
    unknown; ``department_id`` is NULL when any link before it breaks. Ids are
    unique in each dimension, so no fact row is multiplied.

    The facts meet each dimension scan directly, one join per link, so the
    planner sees each dimension's own size when it decides whether to broadcast
    it (a pre-joined dimension chain would be estimated as the product of its
    inputs and never broadcast).
    """
    p = products.select(
        F.col("product_id").alias("_lineage_product"), F.col("product_category_id").alias("_lineage_category")
    )
    c = categories.select(F.col("category_id"), F.col("category_department_id").alias("_lineage_department"))
    out = facts.join(p, facts[product_col] == p["_lineage_product"], "left").join(
        c, F.col("_lineage_category") == c["category_id"], "left"
    )
    if departments is not None:
        d = departments.select("department_id", *(["department_name"] if with_name else []))
        out = out.join(d, F.col("_lineage_department") == d["department_id"], "left")
    return out.drop("_lineage_product", "_lineage_category", "_lineage_department")
