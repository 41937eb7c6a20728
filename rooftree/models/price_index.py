"""A repeat-listing price index (Bailey, Muth and Nourse, 1963).

Comparing prices of the same property over time controls for changes in the mix of listed properties.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.dates import month_start
from rooftree.functions.listings import all_not_null, is_positive, is_sale
from rooftree.operators.medians import group_medians
from rooftree.plans.star import LOCATION, Star

# A price ratio outside this range indicates a data error or a different property rather than market movement.
PLAUSIBLE_RATIOS = (0.5, 2.0)


def monthly_index(star: Star) -> DataFrame:
    """Compute the price index and pair count per state and month. A state's first month with a pair is 100.

    Least squares needs only the count and the summed log ratio of the pairs between any two months. Spark aggregates
    the listings to these statistics, leaving a linear system per state with one unknown per month.
    """
    is_eligible = all_not_null("property_id") & is_sale() & is_positive("list_price")
    sales = star.facts(
        LOCATION,
        where=is_eligible,
        reread=["state", "property_id", "insert_date", "list_price"],
    )
    monthly_prices = group_medians(
        sales.withColumn("month", month_start("insert_date")),
        ["state", "property_id", "month"],
        {"price": F.col("list_price")},
    )
    property_window = Window.partitionBy("state", "property_id").orderBy("month")
    return (
        monthly_prices.withColumn("earlier", F.lag("month").over(property_window))
        .withColumn("ratio", F.col("price") / F.lag("price").over(property_window))
        .filter(F.col("ratio").between(*PLAUSIBLE_RATIOS))
        .groupBy("state", "earlier", F.col("month").alias("later"))
        .agg(F.count("*").alias("pairs"), F.sum(F.ln("ratio")).alias("change"))
        .groupBy("state")
        .applyInArrow(
            _fit_levels, "state STRING, month DATE, price_index DOUBLE, pairs BIGINT"
        )
    )


def _fit_levels(links: pa.Table) -> pa.Table:
    """Solve one state's normal equations for the months connected to its base month by listing pairs."""
    endpoints = np.stack([links["earlier"].to_numpy(), links["later"].to_numpy()])
    months = np.unique(endpoints)
    earlier_idx, later_idx = np.searchsorted(months, endpoints)
    pair_counts, log_change = np.zeros((2, len(months), len(months)))
    pair_counts[earlier_idx, later_idx] = pair_counts[later_idx, earlier_idx] = links[
        "pairs"
    ].to_numpy()
    log_change[earlier_idx, later_idx] = links["change"].to_numpy()

    connected = months == months[0]
    for _ in months:
        connected |= pair_counts[connected].any(axis=0)

    free_idx = np.flatnonzero(connected)[1:]
    pairs_per_month = pair_counts.sum(axis=0)
    normal_matrix = np.diag(pairs_per_month) - pair_counts
    net_change = log_change.sum(axis=0) - log_change.sum(axis=1)
    log_levels = np.zeros(len(months))
    log_levels[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)], net_change[free_idx]
    )
    return pa.table(
        {
            "state": pa.repeat(links["state"][0], int(connected.sum())),
            "month": months[connected],
            "price_index": 100 * np.exp(log_levels[connected]),
            "pairs": pairs_per_month[connected].astype(np.int64),
        }
    )
