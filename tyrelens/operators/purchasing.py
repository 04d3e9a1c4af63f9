"""Purchase plans: the cheapest day to order each product before it is too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tyrelens.functions.values import nan_to_null
from tyrelens.schema import DIMENSIONS


def purchase_plan(forecasts: DataFrame) -> DataFrame:
    """What to order, when and at what cost, per forecast table and product with an offer.

    An offer is a day with a price and a volume to order. The cheapest one up
    to the product's last safe order date (``deadline``) is taken, or of any day
    without a deadline. If all come after it, the plan is ``late`` and takes the
    first. Of equal offers the earliest counts, then the one of greatest volume.
    """
    product = ("source_table", *DIMENSIONS)
    price, volume = nan_to_null("price_prediction"), nan_to_null("recommended_volume")
    # The best offer of a day is the same whether the plan is late or not, so one per day goes on.
    offer = F.when((volume > 0) & price.isNotNull() & F.col("date_key").isNotNull(), F.struct(price.alias("price"), (-volume).alias("less")))
    days = forecasts.groupBy(*product, "date_key").agg(F.min("last_safe_order_date").alias("_safe"), F.min(offer).alias("_offer"))
    days = days.withColumn("deadline", F.min("_safe").over(Window.partitionBy(*product))).where("_offer is not null")
    in_time = F.expr("if(deadline is null or date_key <= deadline, struct(_offer.price, date_key, _offer.less), null)")
    chosen = days.groupBy(*product, "deadline").agg(
        F.min(in_time).alias("_in_time"), F.min(F.expr("struct(date_key, _offer.price, _offer.less)")).alias("_first")
    )
    taken = {name: F.coalesce(f"_in_time.{name}", f"_first.{name}") for name in ("date_key", "price", "less")}
    return chosen.select(
        *product, "deadline",
        taken["date_key"].alias("order_day"),
        F.col("_in_time").isNull().alias("late"),
        taken["price"].alias("price"),
        (-taken["less"]).alias("volume"),
        (taken["price"] * -taken["less"]).alias("cost"),
    )
