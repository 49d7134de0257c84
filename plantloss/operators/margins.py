"""Margin erosion per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import CascadeModel
from plantloss.functions.aggregates import total
from plantloss.operators.cascade import with_cascade


def margin_erosion(
    priced_runs: DataFrame, products: DataFrame, model: CascadeModel = CascadeModel()
) -> DataFrame:
    """Compute each registered product's direct and indirect losses as a fraction of its margin on good units."""
    losses = (
        with_cascade(priced_runs, model)
        .groupBy("product_id")
        .agg(
            total("good_units", "actual_quantity - rejected_units"),
            total("direct_loss"),
            total("indirect_loss"),
        )
    )
    return (
        products.join(losses, "product_id", "left")
        .fillna(0, ["good_units", "direct_loss", "indirect_loss"])
        .withColumn(
            "standard_margin", F.expr("good_units * (selling_price - standard_cost)")
        )
        .selectExpr(
            "product_id",
            "good_units",
            "standard_margin",
            "direct_loss",
            "indirect_loss",
            "IF(standard_margin > 0, (direct_loss + indirect_loss) / standard_margin, NULL) AS erosion",
        )
    )
