"""What it takes to win an auction."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import saved

# Prices are first fitted in stretches, so many to a doubling of the price.
STRETCHES = 16


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring blocks, sorted by price, until their shares of wins rise."""
    blocks: list[list] = []
    for low, bids, won in rows.sort_values("low")[["low", "bids", "won"]].itertuples(index=False):
        blocks.append([low, bids, won])
        # Whole numbers compare shares exactly.
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, bids, won = blocks.pop()
            blocks[-1][1] += bids
            blocks[-1][2] += won
    return pd.DataFrame(blocks, columns=["low", "bids", "won"])


def bid_landscape(df: DataFrame) -> DataFrame:
    """How the chance of winning an auction rises with the bid price, per ad platform.

    ``win_rate`` is the rate that fits the outcomes best (least squares) among all
    that never fall as the price rises. Neighbouring prices whose shares of wins fall are pooled,
    first within stretches of a platform's prices, then between them; pooling in
    parts gives the same fit. Whatever the number of bids, a task sees one row per
    price or block.
    """
    bid = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)
    price = F.when(F.col("bidprice") == 0, F.lit(0.0)).otherwise(F.col("bidprice"))
    bids = (df.where(bid & ~F.isnan("bidprice"))
            .select("sessionid", "adplatformproviderid", price.alias("bidprice"), (F.col("iswin") == 1).cast("long").alias("won"))
            .dropDuplicates(["sessionid"]))
    prices = saved(bids.groupBy("adplatformproviderid", "bidprice")
                   .agg(F.count("*").alias("bids"), F.sum("won").alias("won")), "bids-by-price")

    def pool(blocks: DataFrame, keys: list[str]) -> DataFrame:
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return _pooled(rows).assign(adplatformproviderid=key[0])
        return blocks.groupBy(*keys).applyInPandas(run, "low double, bids long, won long, adplatformproviderid int")

    start = prices.select("adplatformproviderid", F.col("bidprice").alias("low"), "bids", "won")
    stretch = F.floor(F.log2(F.abs("low") + 1) * F.signum("low") * STRETCHES)
    blocks = saved(pool(pool(start.withColumn("stretch", stretch), ["adplatformproviderid", "stretch"]),
                        ["adplatformproviderid"]), "price-blocks")
    marks = (prices.select("adplatformproviderid", "bidprice", "bids", "won", F.lit(None).cast("double").alias("rate"))
             .unionByName(blocks.select("adplatformproviderid", F.col("low").alias("bidprice"), F.lit(None).cast("long").alias("bids"),
                                        F.lit(None).cast("long").alias("won"), (F.col("won") / F.col("bids")).alias("rate"))))
    so_far = (Window.partitionBy("adplatformproviderid").orderBy("bidprice", F.col("rate").isNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    return (marks.withColumn("win_rate", F.last("rate", ignorenulls=True).over(so_far)).where("bids is not null")
            .select("adplatformproviderid", "bidprice", "bids", "won", "win_rate"))
