"""Order generation for a whole period, with orders that last from run to run.

Weekly order generation takes a plan record on the first day on which it is
known and its departure lies in the next week.  That day follows from the
record's stamp and departure alone, so a period of any length is one pass over
the records instead of a loop over days.

Orders stay open for later records of the same key until they are invoiced;
records that come after that open a further order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators import orders as O
from cartonyard.plans.storage import RunSeries

RECORD = ["file_name", "line_no"]
NUMBERED = O.ORDER_KEY + ["order_no"]


def days_taken(plans: DataFrame, start, end) -> DataFrame:
    """Every distinct INJ record with ``taken_on``: the first day of the period that takes it, or NULL.

    A day takes records stamped on it or earlier that depart in the week after it and in its own year.
    """
    monday = F.date_trunc("week", "etdtap").cast("date")
    first = F.greatest(F.lit(start).cast("date"), F.to_date("upddte"), F.date_sub(monday, 7), F.trunc("etdtap", "year"))
    last = F.least(F.lit(end).cast("date"), F.date_sub(monday, 1))
    return O.distinct_records(O.inj_plans(plans)).withColumn("taken_on", F.when(first <= last, first))


def _same(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[key].eqNullSafe(right[key]) for key in keys]


def new_records(plans: DataFrame, rules: DataFrame, start, end, taken: DataFrame | None,
                orders: DataFrame | None, invoiced: DataFrame | None) -> DataFrame:
    """The records that the period takes and no earlier run took, each with its order.

    A record joins the last order of its key, unless that one is ``invoiced``.
    """
    found = days_taken(plans, start, end).where("taken_on IS NOT NULL")
    if taken is not None:
        found = found.join(taken, RECORD, "left_anti")
    found = O.with_zone(O.with_order_group(found.withColumn("order_type", R.order_type("reasoncd")), rules))
    found = found.select(*RECORD, "taken_on", *O.ORDER_KEY, "pono", "partno", "balqty", "bistdp")
    if orders is None:
        return found.withColumn("order_no", F.lit(1))
    orders = orders.select(*NUMBERED, F.lit(0).alias("_next"))
    if invoiced is not None:
        done = invoiced.select(*NUMBERED).distinct()
        orders = orders.join(done, _same(orders, done, NUMBERED), "left").select(
            *[orders[name] for name in NUMBERED], done["order_no"].isNotNull().cast("int").alias("_next"))
    open_order = orders.groupBy(*O.ORDER_KEY).agg((F.max("order_no") + F.max_by("_next", "order_no")).alias("_open"))
    return found.join(open_order, _same(found, open_order, O.ORDER_KEY), "left").select(
        *[found[name] for name in found.columns], F.coalesce("_open", F.lit(1)).alias("order_no"))


def updated_orders(taken: DataFrame, orders: DataFrame | None) -> DataFrame:
    """All orders after a run: the records it took added to those of the runs before.

    An order's records are all taken within one week, so ``days`` has seven dates at most.
    """
    new = taken.groupBy(*NUMBERED).agg(F.count("*").alias("plans"), F.sum(F.try_divide("balqty", "bistdp")).alias("cartons"),
                                       F.collect_set("taken_on").alias("days"))
    if orders is None:
        return new
    return orders.unionByName(new).groupBy(*NUMBERED).agg(
        F.sum("plans").alias("plans"), F.sum("cartons").cast(new.schema["cartons"].dataType).alias("cartons"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"))


def lines_of_orders(plans: DataFrame, taken: DataFrame) -> DataFrame:
    """The order lines of all PO lines with records in ``taken``, each under the order that took them last."""
    placed = taken.groupBy(*O.LINE_KEY).agg(F.max_by(F.struct(*[c for c in NUMBERED if c not in O.LINE_KEY]), F.struct(
        "taken_on", "order_no", *RECORD)).alias("_order"))
    lines = O.order_lines(plans.join(placed.select(*O.LINE_KEY), O.LINE_KEY, "left_semi"))
    return lines.join(placed, O.LINE_KEY).select(lines["*"], "_order.*")


def order_catch_up_run(series: RunSeries, plans: DataFrame, rules: DataFrame, start=None, end=None,
                       invoiced: DataFrame | None = None) -> DataFrame:
    """Generate the orders of every day from ``start`` to ``end`` and return all orders so far.

    By default the period reaches from the first stamp to the last departure.
    Each run writes the records that it took, which no later run takes again,
    all orders, the lines of those it changed, and the INJ records that no day
    has taken yet.  ``invoiced`` lists orders by key and ``order_no``.
    """
    if start is None or end is None:
        span = plans.agg(F.to_date(F.min("upddte")), F.max("etdtap")).first()
        start, end = start or span[0], end or span[1]
    run = series.open(str(start), str(end))
    before, orders = series.all("taken"), series.last("orders")
    taken = run.step("taken", lambda: new_records(plans, rules, start, end, before, orders, invoiced))
    found = run.step("orders", lambda: updated_orders(taken, orders))
    run.step("order_lines", lambda: lines_of_orders(plans, taken))
    known = taken.select(*RECORD) if before is None else taken.select(*RECORD).union(before.select(*RECORD))
    run.step("not_taken", lambda: O.distinct_records(O.inj_plans(plans)).join(known, RECORD, "left_anti").select(
        *RECORD, "pono", "partno", "etdtap", "upddte"))
    series.close(run)
    return found.select(*O.ORDER_KEY, F.array_min("days").alias("first_run"), F.array_max("days").alias("last_run"),
                        F.size("days").cast("bigint").alias("runs"), "plans",
                        F.coalesce(F.round("cartons", 0), F.lit(0)).cast("bigint").alias("ctn"))
