"""Relational building blocks shared by the reports."""

from ledgerline.operators.aggregates import concat_sorted_by_key, global_stats, ranked_top
from ledgerline.operators.joins import with_lineage
from ledgerline.operators.udf import map_rows
from ledgerline.operators.views import register_views, run_sql

__all__ = [
    "concat_sorted_by_key",
    "global_stats",
    "ranked_top",
    "with_lineage",
    "map_rows",
    "register_views",
    "run_sql",
]
