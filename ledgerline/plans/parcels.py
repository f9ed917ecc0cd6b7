"""Packing the items of each order into parcels of limited size."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from ledgerline.operators.udtf import apply_table_function


class PackInOrder:
    """Table function: pack each group's rows one after the other into units of limited size.

    It is called once per group, so that rows don't travel to Python one by one. ``group`` names the column that identifies
    the group; ``size`` and ``amount`` name lists with an element per row, in packing order: ``max_units`` limits the sizes,
    the decimal amounts are added up. The first output column takes its type from ``group``, the last from ``amount``.
    """

    @staticmethod
    def analyze(
        rows: AnalyzeArgument, group: AnalyzeArgument, size: AnalyzeArgument, amount: AnalyzeArgument, max_units: AnalyzeArgument
    ) -> AnalyzeResult:
        columns = rows.dataType
        scale = columns[amount.value].dataType.elementType.scale
        schema = T.StructType().add("order_id", columns[group.value].dataType).add("parcel", T.IntegerType())
        schema = schema.add("item_rows", T.LongType()).add("units", T.LongType())
        return AnalyzeResult(schema.add("parcel_value", T.DecimalType(28, scale)))

    def eval(self, rows: Row, group: str, size: str, amount: str, max_units: int) -> Iterator[tuple]:
        parcel, packed, units, value = 1, 0, 0, Decimal(0)
        for more, worth in zip(rows[size], rows[amount]):
            if packed and units + more > max_units:
                yield rows[group], parcel, packed, units, value
                parcel, packed, units, value = parcel + 1, 0, 0, Decimal(0)
            packed += 1
            units += more
            value += worth or 0
        yield rows[group], parcel, packed, units, value


def order_parcels(items: DataFrame, max_units: int = 6) -> DataFrame:
    """Parcels of every order, each of at most ``max_units`` units unless a single row has more.

    Rows follow each other by item id, product, subtotal, price and quantity. A row is never
    split, and a closed parcel is not filled up later. Rows without a positive quantity are
    not packed, equal rows once.
    """
    order = ["order_item_id", "order_item_product_id", "order_item_subtotal", "order_item_product_price", "order_item_quantity"]
    rows = items.where("order_item_quantity >= 1").groupBy("order_item_order_id").agg(
        F.sort_array(F.collect_set(F.struct(*order))).alias("rows")
    )
    rows = rows.select("order_item_order_id", "rows.order_item_quantity", "rows.order_item_subtotal")
    columns = {"group": "order_item_order_id", "size": "order_item_quantity", "amount": "order_item_subtotal"}
    return apply_table_function(rows, udtf(PackInOrder), **columns, max_units=max_units)
