"""Funnel measures of one event under the two rule sets.

``report`` rules drive the dimension reports; ``sql`` rules drive the
per-user report. They differ in how a request stage is read and in whether a
win also flagged as a bid adds money:

=================  ==========================================  ===============================
measure            ``report``                                  ``sql``
=================  ==========================================  ===============================
raw_requests       requestmode=1 and processnode in (1,2,3)    requestmode=1 and processnode>=1
valid_requests     requestmode=1 and processnode in (2,3)      requestmode=1 and processnode>=2
ad_requests        requestmode=1 and processnode=3             same
bids               billed and isbid=1                          same
won (helper)       billed and iswin=1 and isbid<>1             billed and iswin=1
wins               won and adorderid<>0                        same
impressions        requestmode=2 and iseffective=1             same
clicks             requestmode=3 and iseffective=1             same
spend, cost        winprice, adpayment where won, / 1000       same
=================  ==========================================  ===============================

``billed`` is ``iseffective=1 and isbilling=1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = ("report", "sql")

COUNT_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks",
]
MONEY_MEASURES = ["spend", "cost"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES


def is_impression() -> Column:
    """Whether an event showed an ad."""
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def is_click() -> Column:
    """Whether an event is a click on an ad."""
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def _conditions(rules: str) -> dict[str, Column]:
    if rules not in RULES:
        raise ValueError(f"unknown funnel rules {rules!r}; expected one of {RULES}")
    c = F.col
    request = c("requestmode") == 1
    billed = (c("iseffective") == 1) & (c("isbilling") == 1)
    if rules == "report":
        raw = request & c("processnode").isin(1, 2, 3)
        valid = request & c("processnode").isin(2, 3)
        won = billed & (c("iswin") == 1) & (c("isbid") != 1)
    else:
        raw = request & (c("processnode") >= 1)
        valid = request & (c("processnode") >= 2)
        won = billed & (c("iswin") == 1)
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": request & (c("processnode") == 3),
        "bids": billed & (c("isbid") == 1),
        "wins": won & (c("adorderid") != 0),
        "impressions": is_impression(),
        "clicks": is_click(),
        "won": won,
    }


def measure_columns(rules: str) -> list[Column]:
    """The nine per-event measures; counts are 0/1 longs, money is in yuan."""
    cond = _conditions(rules)
    cols = [F.when(cond[m], F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(m)
            for m in COUNT_MEASURES]
    cols.append(F.when(cond["won"], F.col("winprice") / 1000.0).otherwise(0.0).alias("spend"))
    cols.append(F.when(cond["won"], F.col("adpayment") / 1000.0).otherwise(0.0).alias("cost"))
    return cols


def measure_sums(rules: str, money_scale: float = 1000.0) -> list[Column]:
    """Aggregate expressions summing the nine measures over a group.

    Money is summed in thousandths and divided once by ``money_scale``, which
    keeps the sums of quarter-step prices exact and independent of
    partitioning. Pass ``money_scale=1.0`` for partial sums that are re-added
    later with :func:`resum`.
    """
    cond = _conditions(rules)
    aggs = [F.sum(F.when(cond[m], F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(m)
            for m in COUNT_MEASURES]
    aggs.append((F.sum(F.when(cond["won"], F.col("winprice")).otherwise(0.0)) / money_scale)
                .alias("spend"))
    aggs.append((F.sum(F.when(cond["won"], F.col("adpayment")).otherwise(0.0)) / money_scale)
                .alias("cost"))
    return aggs


def resum(money_scale: float = 1000.0) -> list[Column]:
    """Aggregates that re-add partial measure sums of finer groups."""
    aggs = [F.sum(F.col(m)).cast("bigint").alias(m) for m in COUNT_MEASURES]
    aggs += [(F.sum(F.col(m)) / money_scale).alias(m) for m in MONEY_MEASURES]
    return aggs
