"""Stock questions over the carton table: FIFO ageing, on-hand counts,
pick lists, stock-take reconciliation, movements and carton repairs.

Cartons are unique by serial (``runningno``), so counts are row counts.
Aggregations run as partial plus final aggregates; a hot part only makes
its own partial aggregates larger, never one task's input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators.tables import number_rows


def decode_lots(cartons: DataFrame, pivot: int = 2) -> DataFrame:
    """Production year and FIFO month of each carton from its lot number."""
    return cartons.select(
        "runningno", "lotno",
        R.lot_year("lotno", pivot).cast("bigint").alias("fifo_year"),
        R.lot_fifo_month("lotno", pivot).alias("fifo_month"),
    )


def in_stock(cartons: DataFrame, excluded=R.ON_HAND_EXCLUDED) -> DataFrame:
    """Cartons on none of the excluded shelves (NULL shelves go with a list)."""
    return cartons.filter(R.on_shelves_outside("shelve", excluded))


def _decoded(cartons: DataFrame, pivot: int = 2) -> DataFrame:
    return (cartons
            .withColumn("fifo_year", R.lot_year("lotno", pivot).cast("bigint"))
            .withColumn("fifo_month", R.lot_fifo_month("lotno", pivot))
            .filter(F.col("fifo_month").isNotNull()))


def fifo_summary(cartons: DataFrame, excluded=R.PICKABLE_EXCLUDED, pivot: int = 2) -> DataFrame:
    """Oldest pickable stock per part and lot month, with the lowest shelf.

    ``month_ctn`` counts the month's cartons, ``ctn`` the part's cartons over
    all months.  The per-part total is a window over the aggregated rows
    (one per part and month), not over cartons.
    """
    picked = _decoded(in_stock(cartons.select("runningno", "partno", "lotno", "shelve"), excluded), pivot)
    months = picked.groupBy("fifo_year", "fifo_month", "partno").agg(
        F.min("shelve").alias("shelve"), F.count("*").alias("month_ctn"))
    per_part = Window.partitionBy("partno")
    return (months
            .withColumn("ctn", F.sum("month_ctn").over(per_part).cast("bigint"))
            .select("fifo_year", "fifo_month", "partno", "shelve", "month_ctn", "ctn"))


def fifo_pick_list(cartons: DataFrame, part: str, match: str = "exact", pivot: int = 2) -> DataFrame:
    """The cartons of one part to pick, oldest lot month first.

    ``prefix`` takes part numbers starting with ``part`` on pickable
    shelves; ``exact`` takes the part itself on visible shelves and adds
    the pallet.  ``pos`` numbers the list.
    """
    if match == "prefix":
        chosen = cartons.filter(F.col("partno").startswith(part) & R.on_shelves_outside("shelve", R.PICKABLE_EXCLUDED))
        pallet = F.lit(None).cast("string")
    elif match == "exact":
        chosen = cartons.filter((F.col("partno") == part) & R.on_shelves_outside("shelve", R.VISIBLE_EXCLUDED))
        pallet = F.col("palletno")
    else:
        raise ValueError(f"match must be prefix or exact, not {match!r}")
    rows = _decoded(chosen.select("runningno", "partno", "lotno", "shelve", pallet.alias("palletno")), pivot)
    numbered = number_rows(rows, "pos", order=["fifo_month", "partno", "lotno", "runningno"],
                           group=["fifo_month", "partno", "lotno"])
    return numbered.select("pos", "fifo_month", "partno", "lotno", "runningno", "shelve", "palletno")


def open_demand(lines: DataFrame, as_of=None) -> DataFrame:
    """Order lines that still want cartons and, with ``as_of``, depart on or after it, with the whole cartons they ``need``."""
    wanted = lines.filter((F.col("ctn") > 0) & ~F.col("deleteflg").eqNullSafe("D"))
    if as_of is not None:
        wanted = wanted.filter(F.col("etdtap") >= F.lit(as_of).cast("date"))
    return wanted.withColumn("need", F.ceil("ctn").cast("bigint"))


def reserve_cartons(lines: DataFrame, cartons: DataFrame, as_of=None, pivot: int = 2) -> tuple[DataFrame, DataFrame]:
    """Reserve the oldest pickable cartons for open order lines: (demand, pick list).

    Lines that depart on or after ``as_of`` take their part's cartons in
    departure order.  Both sides are numbered per part, so a line's needs are
    places in the part's queue of cartons, and each place finds its carton by
    an equality join.
    """
    line = ["etdtap", "biac", "bishpc", "shiptype", "pono"]
    demand = number_rows(open_demand(lines, as_of).select(*line, "partno", "need"), "first_place",
                         order=line, group=["etdtap"], partition=["partno"], weight="need")
    pickable = in_stock(cartons.filter(F.col("stockquantity") > 0), R.PICKABLE_EXCLUDED)
    supply = number_rows(_decoded(pickable.select("runningno", "partno", "lotno", "shelve"), pivot), "place",
                         order=["fifo_month", "lotno", "runningno"], group=["fifo_month", "lotno"], partition=["partno"])
    stocked = supply.groupBy("partno").agg(F.max("place").alias("stocked"))
    served = demand.join(stocked, "partno").filter(F.col("first_place") <= F.col("stocked"))
    last = F.least(F.col("first_place") + F.col("need") - 1, F.col("stocked"))
    places = served.select(*line, "partno", F.explode(F.sequence("first_place", last)).alias("place"))
    picks = places.join(supply, ["partno", "place"]).select(
        *line, "partno", "place", "runningno", "lotno", "fifo_month", "shelve")
    return demand.drop("first_place"), picks


def reservation_report(demand: DataFrame, picks: DataFrame) -> DataFrame:
    """Per open order line: cartons needed, reserved and short, and the oldest lot month among them."""
    key = ["biac", "bishpc", "shiptype", "etdtap", "pono", "partno"]
    got = picks.groupBy(*key).agg(F.count("*").alias("reserved"), F.min("fifo_month").alias("oldest_month"))
    reserved = F.coalesce("reserved", F.lit(0)).cast("bigint")
    return demand.join(got, key, "left").select(
        *key, "need", reserved.alias("reserved"), (F.col("need") - reserved).alias("short"), "oldest_month")


def shelf_contents(cartons: DataFrame, shelf: str) -> DataFrame:
    """Everything on one shelf by part, lot (NULL last) and serial."""
    rows = cartons.filter(F.col("shelve") == shelf).select(
        "runningno", "partno", "lotno", "stockquantity", "palletno")
    numbered = number_rows(rows, "pos", order=["partno", "lotno", "runningno"], group=["partno", "lotno"])
    return numbered.select("pos", "runningno", "partno", "lotno", "stockquantity", "palletno")


def stale_unshelved(cartons: DataFrame, as_of: dt.date | str, pivot: int = 2) -> DataFrame:
    """Cartons still unshelved and last touched before ``as_of``, oldest first."""
    rows = (cartons
            .filter((F.col("shelve") == R.UNSHELVED) & (F.to_date("upddte") < F.lit(as_of).cast("date")))
            .select("runningno", "partno", "lotno", R.lot_fifo_month("lotno", pivot).alias("fifo_month"), "upddte"))
    numbered = number_rows(rows, "pos", order=["fifo_month", "partno", "lotno", "runningno"],
                           group=["fifo_month", "partno", "lotno"])
    return numbered.select("pos", "runningno", "partno", "lotno", "fifo_month", "upddte")


def on_hand(cartons: DataFrame, excluded=R.ON_HAND_EXCLUDED, by_pack: bool = False) -> DataFrame:
    """Cartons and pieces in stock per part, or per part and pack size.

    Several pack sizes of one part are summed, not overwritten.
    """
    keys = ["partno", "receivingquantity"] if by_pack else ["partno"]
    agg = in_stock(cartons, excluded).groupBy(*keys).agg(
        F.count("*").alias("ctn"), F.sum("stockquantity").cast("decimal(18,3)").alias("pieces"))
    if not by_pack:
        agg = agg.withColumn("receivingquantity", F.lit(None).cast("decimal(18,3)"))
    return agg.select("partno", "receivingquantity", "ctn", "pieces")


def reconcile_stocktake(book: DataFrame, stocktake: DataFrame, cartons: DataFrame) -> DataFrame:
    """Per part: the partner's book, the stock count and the carton table.

    Each side is aggregated per part before the joins, so only one row per
    part crosses the network.
    """
    counted = F.col("stktakechkflg") == 1
    counts = stocktake.groupBy(F.col("partno")).agg(
        F.count_if(counted & R.on_shelves_outside("shelve", R.ON_HAND_EXCLUDED)).alias("counted_valid"),
        F.count_if(counted).alias("counted_all"),
        F.count_if(~F.coalesce(counted, F.lit(False)) & (F.col("shelve") == R.RECHECK_SHELF)).alias("recheck"),
    )
    stock = (cartons.filter(R.on_shelves_outside("shelve", R.CURRENT_EXCLUDED))
             .groupBy("partno").agg(F.count("*").alias("stock_ctn")))
    books = book.groupBy(F.col("part_no").alias("partno")).agg(F.sum("ctn").alias("book_ctn"))
    parts = books.join(counts, "partno", "full_outer").join(stock, "partno", "left")
    out = parts.select(
        "partno",
        F.coalesce("book_ctn", F.lit(0)).cast("bigint").alias("book_ctn"),
        F.coalesce("counted_valid", F.lit(0)).cast("bigint").alias("counted_valid"),
        F.coalesce("counted_all", F.lit(0)).cast("bigint").alias("counted_all"),
        F.coalesce("recheck", F.lit(0)).cast("bigint").alias("recheck"),
        F.coalesce("stock_ctn", F.lit(0)).cast("bigint").alias("stock_ctn"),
    )
    return out.withColumn("matched", F.col("book_ctn") == F.col("counted_valid"))


def reconcile_serials(serials: DataFrame, stocktake: DataFrame) -> DataFrame:
    """Flag each partner serial as matched when it was counted (flag 1).

    The first listed row per serial wins, first meaning the smallest
    (part, lot, die, quantity) with NULLs last.  A matched serial takes the
    counted part number; a lot that is not all digits becomes ``-``.
    """
    order = F.struct(*[x for c in ("part_no", "lot_no", "die_no", "qty")
                       for x in (F.col(c).isNull(), F.col(c))])
    first = serials.groupBy("serial_no").agg(
        F.min_by(F.struct("part_no", "lot_no", "die_no", "qty"), order).alias("r")
    ).select("serial_no", "r.*")
    counted = (stocktake.filter(F.col("stktakechkflg") == 1)
               .groupBy(F.col("runningno").alias("serial_no"))
               .agg(F.min("partno").alias("counted_partno")))
    j = first.join(counted, "serial_no", "left")
    matched = F.col("counted_partno").isNotNull()
    return j.select(
        "serial_no",
        F.when(matched, F.col("counted_partno")).otherwise(F.col("part_no")).alias("partno"),
        F.when(F.col("lot_no").rlike(r"^[0-9]+$") | F.col("lot_no").isNull(), F.col("lot_no"))
        .otherwise(F.lit("-")).alias("lot_no"),
        "die_no", "qty", matched.alias("matched"),
    )


def stocktake_snapshot(stocktake: DataFrame, cartons: DataFrame, snap_date: dt.date | str) -> DataFrame:
    """Dated stock count with lot, shelf and pallet from the carton table."""
    c = cartons.select("partno", "runningno", "lotno", "shelve", "palletno")
    s = stocktake.select("partno", "runningno", F.col("shelve").alias("count_shelve"), "stktakechkflg")
    return s.join(c, ["partno", "runningno"], "left").select(
        F.lit(snap_date).cast("date").alias("snap_date"), "partno", "runningno", "lotno", "shelve",
        "count_shelve", "palletno", "stktakechkflg")


def stock_movement(book: DataFrame, cartons: DataFrame, start, end) -> DataFrame:
    """Per listed part: opening cartons, cartons received and cartons issued out.

    Both bounds are inclusive timestamps.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    moves = cartons.groupBy("partno").agg(
        F.count_if(F.col("sysdte").between(lo, hi)).alias("received"),
        F.count_if((F.col("shelve") == R.ISSUED_SHELF) & F.col("sidte").between(lo, hi)).alias("issued"),
    )
    parts = book.groupBy(F.col("part_no").alias("partno")).agg(F.first("ctn").alias("opening"))
    return parts.join(moves, "partno", "left").select(
        "partno", F.col("opening").cast("bigint").alias("opening"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("issued", F.lit(0)).cast("bigint").alias("issued"))


def repair_carton_status(cartons: DataFrame) -> DataFrame:
    """Correct inconsistent carton states with three ordered rules.

    Each rule sees the previous rule's result, and a rule that fires copies
    the current shelf to ``reclocate``.
    (1) stock with an issue date: clear the issue fields;
    (2) on ``S-CK1``: quantity 0, issue fields kept;
    (3) stock on ``S-PLOUT`` without a kanban id: clear and move to ``S-STOCK``.
    """
    issue = ("sidte", "sino", "siid")
    r1 = (F.col("stockquantity") > 0) & F.col("sidte").isNotNull()
    df = cartons.withColumns({
        **{c: F.when(r1, F.lit(None)).otherwise(F.col(c)) for c in issue},
        "reclocate": F.when(r1, F.col("shelve")).otherwise(F.col("reclocate")),
    })
    r2 = F.col("shelve") == R.CHECK_OUT_SHELF
    df = df.withColumns({
        "stockquantity": F.when(r2, F.lit(0).cast("decimal(18,3)")).otherwise(F.col("stockquantity")),
        "reclocate": F.when(r2, F.col("shelve")).otherwise(F.col("reclocate")),
    })
    r3 = (F.col("stockquantity") > 0) & (F.col("shelve") == R.ISSUED_SHELF) & F.col("tapkanbanid").isNull()
    df = df.withColumns({
        **{c: F.when(r3, F.lit(None)).otherwise(F.col(c)) for c in issue},
        "reclocate": F.when(r3, F.col("shelve")).otherwise(F.col("reclocate")),
        "shelve": F.when(r3, F.lit(R.STOCK_SHELF)).otherwise(F.col("shelve")),
    })
    return df.withColumns({"sidte": F.col("sidte").cast("timestamp_ntz"),
                           "sino": F.col("sino").cast("string"), "siid": F.col("siid").cast("string")})


def moves_from_stocktake(stocktake: DataFrame, to_shelf: str = R.ISSUED_SHELF) -> DataFrame:
    """A move list (shelve, partno, serial, lotno) of the cartons counted on ``S-RECHECK``."""
    return stocktake.filter(F.col("shelve") == R.RECHECK_SHELF).select(
        F.lit(to_shelf).alias("shelve"), "partno", F.col("runningno").alias("serial"),
        F.lit(None).cast("string").alias("lotno"))


def move_cartons(cartons: DataFrame, moves: DataFrame, kind: str, as_of, batch: str) -> tuple[DataFrame, DataFrame]:
    """Issue listed cartons out of stock, or return them; returns (moved, rejects).

    A move matches a carton on part and serial, and on lot when the move
    gives one.  ``issue`` applies to moves bound for ``S-CK1`` or
    ``S-PLOUT``: the old shelf goes to ``reclocate``, the quantity to 0 and
    the issue time and document are stamped.  ``return`` restores the
    received quantity, clears the issue fields and shelves at ``SNON``.
    """
    if kind not in ("issue", "return"):
        raise ValueError(f"kind must be issue or return, not {kind!r}")
    m = moves.dropDuplicates(["partno", "serial"]).select(
        F.col("shelve").alias("to_shelf"), "partno", F.col("serial").alias("runningno"),
        F.col("lotno").alias("move_lot"))
    if kind == "issue":
        m = m.filter(F.col("to_shelf").isin(R.CHECK_OUT_SHELF, R.ISSUED_SHELF))
    c = cartons.select("runningno", "partno", "lotno", "shelve", "reclocate", "receivingquantity")
    j = m.join(c, ["partno", "runningno"], "left")
    found = F.col("receivingquantity").isNotNull()
    hit = found & (F.col("move_lot").isNull() | F.coalesce(F.col("move_lot") == F.col("lotno"), F.lit(False)))
    matched = j.filter(hit)
    rejects = j.filter(~hit).select(F.col("to_shelf").alias("shelve"), "partno",
                                    F.col("runningno").alias("serial"), F.col("move_lot").alias("lotno"))
    if kind == "issue":
        moved = matched.select(
            "runningno", F.col("to_shelf").alias("shelve"), F.col("shelve").alias("reclocate"),
            F.lit(0).cast("decimal(18,3)").alias("stockquantity"),
            F.lit(as_of).cast("timestamp_ntz").alias("sidte"), F.lit(batch).alias("sino"))
    else:
        moved = matched.select(
            "runningno", F.lit(R.UNSHELVED).alias("shelve"), "reclocate",
            F.col("receivingquantity").alias("stockquantity"),
            F.lit(None).cast("timestamp_ntz").alias("sidte"), F.lit(None).cast("string").alias("sino"))
    return moved, rejects


def register_locations(cartons: DataFrame) -> DataFrame:
    """Each shelf seen on cartons once, with the cartons now on it."""
    return (cartons.filter(F.col("shelve").isNotNull())
            .groupBy("shelve").agg(F.count("*").alias("cartons")))


def delete_serials(cartons: DataFrame, serials: DataFrame) -> DataFrame:
    """Cartons left after removing the listed serials (partner rows with no lot)."""
    listed = serials.filter(F.col("lot_no").isNull()).select(F.col("serial_no").alias("runningno")).distinct()
    return (cartons.join(listed, "runningno", "left_anti")
            .select("runningno", "partno", "shelve", "stockquantity"))


def reset_mirror_flags(cartons: DataFrame, start, end) -> DataFrame:
    """Clear the processed flag of cartons received in [start, end] for a replay."""
    inside = F.col("sysdte").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    return cartons.select("runningno", F.when(inside, F.lit(False)).otherwise(F.col("is_check")).alias("is_check"))


def take_pending(cartons: DataFrame, n: int) -> DataFrame:
    """A bounded batch of unmirrored cartons: the first ``n`` by (upddte, runningno).

    The top-n runs as a per-task bounded sort, so no task holds more than ``n``.
    """
    order = [F.col("upddte").asc_nulls_last(), F.col("runningno").asc_nulls_last()]
    top = cartons.filter(~F.coalesce(F.col("is_check"), F.lit(False))).select("runningno", "upddte").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos"), "runningno", "upddte")


def carton_events(cartons: DataFrame) -> DataFrame:
    """Receive events of the cartons not yet mirrored."""
    pending = cartons.filter(~F.coalesce(F.col("is_check"), F.lit(False)))
    return pending.select(
        "runningno", R.factory_of_key("invoiceno").alias("factory"),
        F.col("invoiceno").alias("receive_no"), F.col("partno").alias("part_no"),
        F.col("lotno").alias("lot_no"), F.col("caseid").alias("case_id"),
        F.col("receivingquantity").alias("std_pack_qty"), "shelve",
        F.coalesce("palletno", F.lit("-")).alias("pallet_no"),
        F.coalesce(F.col("shelve") == R.ISSUED_SHELF, F.lit(False)).alias("transfer_out"),
        F.lit("R").alias("event_trigger"))
