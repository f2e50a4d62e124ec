"""Shop sales from raw ``producto,precio,cantidad`` text lines.

Lines are split at every comma; the product is the first field exactly as
written, price an exact decimal quantity an integer (spaces around numbers
ignored); extra trailing fields are ignored.  A line whose price or quantity does
not parse, or has more digits than are kept (ten after the point, twelve for quantities), fails the job instead of being skipped, whatever the session's ANSI
setting.  Totals are exact decimals, summed with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE = "decimal(24,10)"
QUANTITY = "decimal(12,0)"


def parse_sales(ventas: DataFrame) -> DataFrame:
    """``producto``, ``precio`` (exact decimal) and ``cantidad`` of every line."""
    parts = F.split(F.col("linea"), ",")
    number = lambda k, pattern, kind: F.when(F.trim(F.try_element_at(parts, F.lit(k))).rlike(pattern), F.expr(
        f"try_cast(trim(try_element_at(split(linea, ','), {k})) as {kind})"))
    price = number(2, r"^[+-]?\d*(\.\d{0,10})?$", PRICE)
    qty = number(3, r"^[+-]?\d+$", QUANTITY)
    bad = F.concat(F.lit("unparsable sales line: "), F.coalesce(F.col("linea"), F.lit("NULL")))
    return ventas.select(
        F.element_at(parts, 1).alias("producto"),
        F.when(price.isNull(), F.raise_error(bad)).otherwise(price).cast(PRICE).alias("precio"),
        F.when(qty.isNull(), F.raise_error(bad)).otherwise(qty).cast(QUANTITY).alias("cantidad"))


def _sales_amounts(ventas: DataFrame) -> DataFrame:
    return parse_sales(ventas).select("producto", (F.col("precio") * F.col("cantidad")).alias("importe"))


def sales_by_product(ventas: DataFrame) -> DataFrame:
    """Revenue per product name (exact text), price times quantity summed."""
    return (_sales_amounts(ventas).groupBy("producto").agg(F.sum("importe").alias("t"))
            .select("producto", F.col("t").cast("double").alias("total")))


SALES_BY_PRODUCT_SQL = """
SELECT split_part(linea, ',', 1) AS producto,
       CAST(SUM(CAST(trim(split_part(linea, ',', 2)) AS DECIMAL(24, 10))
                * CAST(trim(split_part(linea, ',', 3)) AS DECIMAL(12, 0))) AS DOUBLE) AS total
FROM ventas GROUP BY 1
"""


def sales_total(ventas: DataFrame) -> DataFrame:
    """One row: the grand total over all lines; NULL when there are none."""
    return _sales_amounts(ventas).agg(F.sum("importe").cast("double").alias("total"))


SALES_TOTAL_SQL = """
SELECT CAST(SUM(CAST(trim(split_part(linea, ',', 2)) AS DECIMAL(24, 10))
                * CAST(trim(split_part(linea, ',', 3)) AS DECIMAL(12, 0))) AS DOUBLE) AS total
FROM ventas
"""


def best_seller(ventas: DataFrame) -> DataFrame:
    """The product with the highest revenue (not units); ties by code-point order."""
    per_product = _sales_amounts(ventas).groupBy("producto").agg(F.sum("importe").alias("t"))
    return (per_product.orderBy(F.desc("t"), F.asc("producto")).limit(1)
            .select("producto", F.col("t").cast("double").alias("total")))


BEST_SELLER_SQL = """
SELECT producto, CAST(t AS DOUBLE) AS total FROM (
  SELECT split_part(linea, ',', 1) AS producto,
         SUM(CAST(trim(split_part(linea, ',', 2)) AS DECIMAL(24, 10))
             * CAST(trim(split_part(linea, ',', 3)) AS DECIMAL(12, 0))) AS t
  FROM ventas GROUP BY 1
) ORDER BY t DESC, producto COLLATE "C" ASC LIMIT 1
"""


def _two_decimals(amount) -> F.Column:
    # Exact value with a dot and two decimals, no grouping (e.g. 1234.50).
    return F.round(amount, 2).cast("decimal(38,2)").cast("string")


def store_sales_report(ventas: DataFrame) -> DataFrame:
    """The sales job's text lines: per-product totals, the store total and the best seller.

    ``archivo`` names the output folder of each line: 'totales' (``producto,total``
    per product), 'total' (``Total tienda,total``) and 'mas_vendido'.
    """
    per_product = _sales_amounts(ventas).groupBy("producto").agg(F.sum("importe").alias("t"))
    totals = per_product.select(
        F.lit("totales").alias("archivo"),
        F.concat_ws(",", F.col("producto"), _two_decimals(F.col("t"))).alias("linea"))
    grand = per_product.agg(F.sum("t").alias("t")).filter(F.col("t").isNotNull()).select(
        F.lit("total").alias("archivo"),
        F.concat_ws(",", F.lit("Total tienda"), _two_decimals(F.col("t"))).alias("linea"))
    best = per_product.orderBy(F.desc("t"), F.asc("producto")).limit(1).select(
        F.lit("mas_vendido").alias("archivo"),
        F.concat_ws(",", F.col("producto"), _two_decimals(F.col("t"))).alias("linea"))
    return totals.unionByName(grand).unionByName(best)


STORE_SALES_REPORT_SQL = """
WITH p AS (
  SELECT split_part(linea, ',', 1) AS producto,
         SUM(CAST(trim(split_part(linea, ',', 2)) AS DECIMAL(24, 10))
             * CAST(trim(split_part(linea, ',', 3)) AS DECIMAL(12, 0))) AS t
  FROM ventas GROUP BY 1
)
SELECT 'totales' AS archivo, producto || ',' || CAST(CAST(round(t, 2) AS DECIMAL(38, 2)) AS VARCHAR)
  AS linea FROM p
UNION ALL
SELECT 'total', 'Total tienda,' || CAST(CAST(round(SUM(t), 2) AS DECIMAL(38, 2)) AS VARCHAR)
FROM p HAVING SUM(t) IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'mas_vendido', producto || ',' || CAST(CAST(round(t, 2) AS DECIMAL(38, 2)) AS VARCHAR)
  FROM p ORDER BY t DESC, producto COLLATE "C" LIMIT 1)
"""
