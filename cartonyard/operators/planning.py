"""Looking ahead and back over plans: each part's supply by week, and what
every order-plan file changed.

Cartons, receipts and orders are summed per part and week before they meet,
so a busy part brings one row a week to the running balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.operators import orders as O
from cartonyard.operators.stock import open_demand


def _monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def part_supply_plan(order_lines: DataFrame, receipt_lines: DataFrame, cartons: DataFrame, as_of) -> DataFrame:
    """Each part's cartons week by week from ``as_of``, and the week in which it first runs out.

    A carton is in stock if it was received before ``as_of`` and not issued
    before it.  A receipt line brings the planned cartons that had not arrived
    by then; lines without a date, or with an earlier one, are expected in the
    week of ``as_of``.  Open order lines take their cartons in the week of
    departure.  Weeks in which a part has neither have no row.
    """
    today = F.lit(as_of).cast("date")
    start = today.cast("timestamp_ntz")
    arrived = cartons.filter(F.col("sysdte") < start)
    gone = F.coalesce((F.col("stockquantity") <= 0) & (F.col("sidte") < start), F.lit(False))
    stock = arrived.filter(~gone).groupBy("partno").agg(F.count("*").alias("stock"))

    got = arrived.groupBy(F.col("invoiceno").alias("receivingkey"), "partno").agg(F.count("*").alias("got"))
    missing = (F.col("plnctn") - F.coalesce("got", F.lit(0))).cast("decimal(18,3)")
    incoming = (receipt_lines.join(got, ["receivingkey", "partno"], "left").withColumn("incoming", missing).filter("incoming > 0")
                .select("partno", _monday(F.greatest("receivingdte", today)).alias("week"), "incoming", F.lit(0).alias("outgoing")))
    outgoing = open_demand(order_lines, as_of).select(
        "partno", _monday(F.col("etdtap")).alias("week"), F.lit(0).alias("incoming"), F.col("need").alias("outgoing"))
    weeks = incoming.unionByName(outgoing).groupBy("partno", "week").agg(
        F.sum("incoming").cast("decimal(18,3)").alias("incoming"), F.sum("outgoing").cast("bigint").alias("outgoing"))

    so_far = Window.partitionBy("partno").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.coalesce("stock", F.lit(0)) + F.sum(F.col("incoming") - F.col("outgoing")).over(so_far)
    return (weeks.join(stock, "partno", "left").withColumn("balance", balance.cast("decimal(18,3)"))
            .withColumn("short_weeks", F.count_if(F.col("balance") < 0).over(so_far))
            .select("partno", "week", "incoming", "outgoing", "balance",
                    ((F.col("balance") < 0) & (F.col("short_weeks") == 1)).alias("runs_out")))


def plan_change_report(plans: DataFrame) -> DataFrame:
    """Per order-plan file and customer: PO lines added, cancelled, raised, lowered and unchanged, and the net pieces.

    A record is compared with the revision of its PO line before it.  The
    changes of a line add up to its latest balance.
    """
    records = plans.repartition(*O.LINE_KEY).dropDuplicates(O.LINE_KEY + ["file_name", "line_no"])
    history = Window.partitionBy(*O.LINE_KEY).orderBy(*O.REVISION_ORDER)
    change = F.col("balqty") - F.coalesce("before", F.lit(0))
    kind = (F.when(F.col("revision") == 1, "added").when((F.col("balqty") == 0) & (F.col("before") != 0), "cancelled")
            .when(change > 0, "raised").when(change < 0, "lowered").otherwise("unchanged"))
    changes = (records.select("file_name", "bishpc", "balqty", F.lag("balqty").over(history).alias("before"),
                              F.row_number().over(history).alias("revision"))
               .select("file_name", "bishpc", change.alias("change"), kind.alias("kind")))
    kinds = ("added", "cancelled", "raised", "lowered", "unchanged")
    return changes.groupBy("file_name", "bishpc").agg(
        F.count("*").alias("records"), *[F.count_if(F.col("kind") == name).alias(name) for name in kinds],
        F.sum("change").cast("decimal(18,3)").alias("net"))
