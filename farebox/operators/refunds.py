"""Revenue without the trips whose money went back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import MONEY, exact_aggregate

#: What a refund has in common with the charge that it cancels, besides the amount.
SAME_TRIP = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")


def refunded_revenue(trips: DataFrame) -> DataFrame:
    """Charges, refunds and revenue of each pickup month, before and after refunds cancel charges.

    A refund is a trip with a negative total, and cancels at most one charge of the
    same trip and amount. Equal charges are alike, so it is enough to count both
    sides of each trip and amount; null vendors count as equal. Trips with a total
    of zero, null or NaN take no part, and refunds that cancel nothing lower no revenue.
    """
    total = F.col("total_amount")
    sides = trips.filter(~F.isnan(total) & (total != 0)).groupBy(*SAME_TRIP, F.abs(total).alias("amount")).agg(
        F.count_if(total > 0).alias("charges"), F.count_if(total < 0).alias("refunds"))
    matched = sides.withColumn("cancelled", F.least("charges", "refunds"))
    left = F.col("charges") - F.col("cancelled")

    def revenue(times):
        return F.coalesce(exact_aggregate(F.sum, F.when(times > 0, F.col("amount") * times), MONEY, 2), F.lit(0.0))

    pickup = F.col("tpep_pickup_datetime")
    return matched.groupBy(F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month")).agg(
        *(F.sum(c).alias(c) for c in ("charges", "refunds", "cancelled")),
        revenue(F.col("charges")).alias("gross_revenue"), revenue(left).alias("net_revenue"),
    ).orderBy("pickup_year", "pickup_month")
