"""Table-valued functions for the reorder check and stock valuation, callable in a FROM clause.

Both are SQL table functions, so Catalyst inlines them and constant-folds their argument into the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import one_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reorder import reorder_check
from tallyhouse.operators.valuation import METHODS, stock_value


def register_reorder_check(products: DataFrame, stock: DataFrame) -> None:
    """Register ``check_reorder_points([warehouse_id])``. An omitted or null argument means all warehouses."""
    reorder_check(products, stock).createOrReplaceTempView("tallyhouse_reorder_points")
    stock.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION check_reorder_points(only_warehouse_id BIGINT DEFAULT NULL)
        RETURNS TABLE
        RETURN SELECT * FROM tallyhouse_reorder_points
               WHERE only_warehouse_id IS NULL OR warehouse_id = only_warehouse_id
        """)


def register_stock_value(stock: DataFrame, batches: DataFrame) -> None:
    """Define ``calculate_stock_value(method)``. Only the chosen method runs; an unknown one raises."""
    valuations_df = union_by_name(
        stock_value(stock, batches, method).withColumn("valued_by", F.lit(method))
        for method in METHODS
    )
    valuations_df.createOrReplaceTempView("tallyhouse_stock_values")
    stock.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION calculate_stock_value(method STRING)
        RETURNS TABLE
        RETURN SELECT * EXCEPT (valued_by) FROM tallyhouse_stock_values
               WHERE valued_by = if(
                   method {one_of(METHODS)},
                   method,
                   raise_error('Unknown valuation method: ' || coalesce(method, 'NULL'))
               )
        """)
