"""Invoices from packing lists, issue documents, ticket binding and readiness.

Everything is keyed by invoice number: an invoice's plans, lines, pallets
and tickets are joined on it and numbered within it, so work spreads over
invoices and no window spans more than one invoice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators import orders as O
from cartonyard.operators.tables import number_rows

PLAN_FIELDS = ["biac", "bishpc", "bisafn", "shiptype", "etdtap", "pono", "partno", "partname", "pc", "commercial",
               "bioabt", "reasoncd", "balqty", "bistdp", "biwidt", "bileng", "bihigh", "binewt", "bigrwt", "upddte",
               "deleteflg", "ordermonth"]


def packing_sizes(rows: DataFrame) -> DataFrame:
    """Pallet size and weight given on each packing row (text to decimals)."""
    num = lambda c: F.trim(F.col(c)).try_cast("decimal(18,3)")
    return rows.dropDuplicates(["source_file", "row_no"]).select(
        "source_file", "row_no", num("bhwidt").alias("pallet_width"), num("bhleng").alias("pallet_length"),
        num("bhhigh").alias("pallet_height"), num("bhgrwt").alias("pallet_weight"))


def invoice_plans(matched: DataFrame, plans: DataFrame) -> DataFrame:
    """Matched packing rows with their plan record's fields, factory and zone."""
    recs = O.distinct_records(plans).select(
        F.col("file_name").alias("plan_file"), F.col("line_no").alias("plan_line"), *PLAN_FIELDS)
    m = matched.filter("is_matched").select("invoice", "running_no", "ship_date", "ship_type", "source_file",
                                            "row_no", "pallet", "ctn", "plan_file", "plan_line")
    j = m.join(recs.hint("merge"), ["plan_file", "plan_line"])  # the records are dealt out by this key already
    factory = R.factory_of_file("plan_file")
    return j.withColumns({"factory": factory, "zone": R.shipping_zone(factory, F.col("pono"), F.col("bioabt")),
                          "order_type": R.order_type("reasoncd")})


INVOICE_ORDER_KEY = ["invoice", "biac", "bishpc", "shiptype", "etdtap", "pc", "commercial", "order_type", "bioabt",
                     "zone"]


def invoice_order_lines(iplans: DataFrame) -> DataFrame:
    """Each invoice order's lines: the order's own matched plan revisions folded
    per PO line (a line goes to its own order only).  The packed cartons are
    summed over every packing row, also when one plan record is packed on
    several rows."""
    key = INVOICE_ORDER_KEY + ["pono", "partno"]
    rev = F.struct("upddte", "plan_file", "plan_line")
    g = iplans.groupBy(*key).agg(
        F.count_distinct("plan_file", "plan_line").alias("revisions"),
        F.max_by(F.struct("plan_file", "plan_line", "balqty", "ordermonth", "reasoncd", "bistdp", "biwidt", "bileng",
                          "bihigh", "binewt", "bigrwt", "partname"), rev).alias("_l"),
        F.min_by(F.struct("bistdp", "deleteflg"), rev).alias("_f"),
        F.sum("ctn").alias("packed_ctn"))
    return g.select(*key, "revisions", "_l.*", F.col("_f.bistdp").alias("first_bistdp"),
                    F.col("_f.deleteflg").alias("deleteflg"), "packed_ctn").withColumn(
        "required_ctn", R.cartons_of("balqty", "bistdp"))


def orders_from_packing_list(iplans: DataFrame, consignees: DataFrame) -> dict[str, DataFrame]:
    """Orders, order lines and one invoice per packing-list invoice number.

    The running number comes from the invoice number; the zone code is
    ``YMMDD`` + ship type + that number in 4 digits, the reference
    ``S{prefix}-{yyyyMMdd}-`` + the same 4 digits.  The consignee's counter
    moves to its highest running number.
    """
    orders = iplans.groupBy(*INVOICE_ORDER_KEY).agg(F.count("*").alias("plans"),
                                                    F.sum("ctn").cast("bigint").alias("packed_ctn"))
    lines = invoice_order_lines(iplans)
    book = consignees.select("factory", F.col("aff_code").alias("biac"), F.col("cust_code").alias("bishpc"),
                             "prefix_code", "zone_digit", "cust_name", "last_running_no")
    head = iplans.groupBy("invoice").agg(
        F.min_by(F.struct("factory", "biac", "bishpc", "zone", "ship_date", "ship_type", "running_no", "pc",
                          "commercial"),
                 F.struct("plan_file", "plan_line")).alias("_h"))
    head = head.select("invoice", "_h.*")
    counts = lines.groupBy("invoice").agg(
        F.count_distinct(F.struct(*INVOICE_ORDER_KEY[1:])).alias("orders"), F.count("*").alias("lines"),
        F.sum("required_ctn").alias("required_ctn"), F.sum("packed_ctn").alias("packed_ctn"))
    inv = head.join(book, ["factory", "biac", "bishpc"], "left").join(counts.hint("merge"), "invoice", "left")
    day = F.col("ship_date")
    run4 = R.numbered(F.col("running_no"), 4)
    terms = R.shipping_terms(F.col("ship_type"), F.col("zone"))
    invoices = inv.select(
        "invoice", "factory", "biac", "bishpc", "cust_name", "prefix_code", "zone_digit", "zone", "ship_date",
        "ship_type", "pc", "commercial", F.col("running_no").alias("running_seq"),
        F.concat((F.year(day) % 10).cast("string"), F.date_format(day, "MMdd"), F.col("ship_type"), run4)
        .alias("zone_code"),
        F.concat(F.lit("S"), F.col("prefix_code"), F.lit("-"), F.date_format(day, "yyyyMMdd"), F.lit("-"), run4)
        .alias("references_id"),
        terms["loading_area"].alias("loading_area"), terms["ship_der"].alias("ship_der"),
        terms["packing"].alias("packing"), "orders", "lines",
        F.col("required_ctn").cast("decimal(18,3)").alias("required_ctn"),
        F.col("packed_ctn").cast("bigint").alias("packed_ctn"),
        F.lit("N").alias("invoice_status"), F.lit(False).alias("is_completed"), F.lit(False).alias("is_send_gedi"))
    counters = (invoices.groupBy("factory", "prefix_code").agg(F.max("running_seq").alias("_last"))
                .join(consignees, ["factory", "prefix_code"], "right")
                .withColumn("last_running_no", F.greatest("last_running_no", F.coalesce("_last", "last_running_no")))
                .drop("_last"))
    return {"orders": orders, "order_lines": lines, "invoices": invoices, "consignees": counters}


def issue_headers(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One issue header per unsynced invoice, with its line count.

    The issue number is the factory prefix (``TI`` INJ, ``TW`` AW) +
    consignee prefix + last digit of the departure year + 4-digit running
    number + ship type.  Order type ``-`` reads ``E``.
    """
    per = lines.groupBy("invoice").agg(F.count("*").alias("line_count"),
                                       F.max("order_type").alias("_ot"))
    j = invoices.join(per, "invoice", "left")
    fac = F.when(F.col("factory") == "INJ", "TI").otherwise("TW")
    return j.select(
        F.concat(fac, F.col("prefix_code"), (F.year("ship_date") % 10).cast("string"),
                 R.numbered(F.col("running_seq"), 4), F.col("ship_type")).alias("issue_no"),
        "invoice", "factory", "biac", "bishpc", "cust_name", "prefix_code", "zone_digit", "zone", "ship_date",
        "ship_type", F.when(F.col("_ot") == "-", "E").otherwise(F.col("_ot")).alias("order_type"),
        "running_seq", "references_id", "zone_code", "loading_area",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))


def issue_lines(lines: DataFrame) -> DataFrame:
    """Each invoice's issue lines numbered in plan order, with the latest plan's
    quantity, pack, size and weight."""
    seq = F.row_number().over(Window.partitionBy("invoice").orderBy("plan_file", "plan_line", "pono", "partno"))
    return lines.select(
        "invoice", seq.cast("bigint").alias("line_no"), "pono", "partno", "partname",
        F.col("balqty").alias("qty"), F.col("bistdp").alias("std_pack"), "required_ctn",
        F.col("biwidt").alias("width"), F.col("bileng").alias("length"), F.col("bihigh").alias("height"),
        F.col("binewt").alias("net_weight"), F.col("bigrwt").alias("gross_weight"))


def pallet_specs(pallet_lines: DataFrame, iplans: DataFrame, sizes: DataFrame) -> DataFrame:
    """Size of each pallet: a named pallet's size from its packing rows, a box's
    from its plan's carton size."""
    return size_runs(pallet_lines.withColumn("last_no", F.col("pallet_no")), iplans, sizes).drop("last_no")


def size_runs(boxes: DataFrame, iplans: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sizes as in ``pallet_specs``, with one row for all boxes from ``pallet_no`` to ``last_no``."""
    rows = iplans.select("invoice", "plan_file", "plan_line", "source_file", "row_no", "pallet",
                         "biwidt", "bileng", "bihigh", "bigrwt").join(sizes.hint("merge"), ["source_file", "row_no"], "left")
    named = (rows.filter(F.col("pallet") != "-")
             .withColumn("pallet_no", F.substring("pallet", 2, 10).try_cast("bigint"))
             .groupBy("invoice", "pallet_no").agg(
                 F.max("pallet_width").alias("width"), F.max("pallet_length").alias("length"),
                 F.max("pallet_height").alias("height"), F.max("pallet_weight").alias("weight"))
             .withColumns({"pallet_type": F.lit("P"), "last_no": F.col("pallet_no")}))
    carton = rows.groupBy("invoice", "plan_file", "plan_line").agg(
        F.first("biwidt").alias("cw"), F.first("bileng").alias("cl"), F.first("bihigh").alias("ch"),
        F.first("bigrwt").alias("cg"))
    boxes = (boxes.filter(F.col("pallet_type") == "C")
             .join(carton.hint("merge"), ["invoice", "plan_file", "plan_line"], "left")
             .select("invoice", "pallet_no", F.col("cw").alias("width"), F.col("cl").alias("length"),
                     F.col("ch").alias("height"), F.col("cg").alias("weight"), "pallet_type", "last_no"))
    return named.unionByName(boxes)


def issue_pallets(pallets: DataFrame, specs: DataFrame) -> DataFrame:
    """One issue row per pallet: ``Pnnn`` with the pallet's size, ``Cnnn`` with the carton's."""
    return pallets.join(specs, ["invoice", "pallet_type", "pallet_no"], "left").select(
        "invoice", "pallet_type", "pallet_no", "label", "pallet_total", "width", "length", "height", "weight")


def issue_pack_details(tickets: DataFrame, iplans: DataFrame, rules: DataFrame) -> DataFrame:
    """One pack detail per ticket: PO, part, standard pack as quantity, pallet label and the PO's order group."""
    p = O.with_order_group(iplans.select("invoice", "plan_file", "plan_line", "pono", "partno", "bistdp", "bishpc")
                           .dropDuplicates(["invoice", "plan_file", "plan_line"]), rules)
    return tickets.join(p.hint("shuffle_hash"), ["invoice", "plan_file", "plan_line"], "left").select(
        "ticket_no", "invoice", "pono", "partno", F.col("bistdp").alias("qty"), "label", "seq",
        "order_group")


def stamp_plans(plans: DataFrame, headers: DataFrame, invoice_orders: DataFrame) -> DataFrame:
    """Each plan record's current invoice: the reference number of the last issue
    with an order for the plan's factory, affiliate, customer code and name,
    ship type, zone id and departure, in (departure, consignee prefix, running
    number, reference) order; NULL when none matches.  NULL zone ids match each other.

    The issues are grouped to one row per match key before the join, so the
    plans meet a table no larger than the number of orders.
    """
    key = ["factory", "biac", "bishpc", "bisafn", "shiptype", "bioabt", "etdtap"]
    h = headers.select("invoice", "factory", F.col("cust_name").alias("bisafn"), "prefix_code", "running_seq",
                       "references_id")
    o = invoice_orders.select("invoice", "biac", "bishpc", "shiptype", "etdtap", "bioabt").join(h, "invoice")
    last = o.groupBy(*key).agg(F.max_by("references_id", F.struct("etdtap", "prefix_code", "running_seq",
                                                                  "references_id")).alias("invoice"))
    p = O.distinct_records(plans).withColumn("factory", R.factory_of_file("file_name"))
    last = last.select(F.struct(*key).alias("of"), "invoice")
    same = reduce(Column.__and__, (p[k].eqNullSafe(F.col(f"of.{k}")) for k in key))
    return p.join(last, same, "left").select("file_name", "line_no", "pono", "partno", *key, "invoice")


def bind_tickets(picks: DataFrame, cartons: DataFrame, pack_details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind picked (ticket, serial, lot) rows: (tickets, cartons).

    Each ticket gets its serial and the carton's pallet key (``-`` when
    none); each carton gets its ticket's issue key (the invoice).  A
    ticket picked twice keeps its last pick, a carton bound twice its
    first ticket.
    """
    p = picks.groupBy("ticket_no").agg(F.max_by(F.struct("serial_no", "lot_no"), "pick_order").alias("_p")) \
        .select("ticket_no", "_p.*")
    c = cartons.select(F.col("runningno").alias("serial_no"), "palletkey")
    t = p.join(c, "serial_no", "left").withColumn("palletkey", F.coalesce("palletkey", F.lit("-")))
    tickets = pack_details.join(t, "ticket_no", "left").select(
        "ticket_no", "invoice", "pono", "partno", "label", "seq", F.col("serial_no").alias("carton_id"),
        "lot_no", "palletkey")
    bound = (tickets.filter(F.col("carton_id").isNotNull())
             .groupBy(F.col("carton_id").alias("runningno"))
             .agg(F.min_by("invoice", "ticket_no").alias("issue_key"), F.min("ticket_no").alias("ticket_no")))
    return tickets, bound


def invoice_readiness(invoices: DataFrame, bound_tickets: DataFrame) -> DataFrame:
    """Per unsent invoice: whether all or any tickets are scanned to cartons, and
    whether the required cartons are packed (required minus tickets below 1).

    Completion uses ``all_scanned`` for ``TI``/``TW`` invoices and
    ``all_packed`` for NESC and ICAM ones.
    """
    t = bound_tickets.groupBy("invoice").agg(F.count("*").alias("tickets"),
                                             F.count("carton_id").alias("scanned"))
    j = invoices.filter(~F.col("is_send_gedi")).join(t, "invoice", "left")
    tickets = F.coalesce("tickets", F.lit(0))
    scanned = F.coalesce("scanned", F.lit(0))
    all_scanned = (tickets > 0) & (scanned == tickets)
    all_packed = (F.coalesce("required_ctn", F.lit(0)) - tickets) < 1
    overseas = F.col("zone").isin("NESC", "ICAM")
    return j.select(
        "invoice", "zone", tickets.cast("bigint").alias("tickets"), scanned.cast("bigint").alias("scanned"),
        all_scanned.alias("all_scanned"), (scanned > 0).alias("any_scanned"), all_packed.alias("all_packed"),
        F.when(overseas, all_packed).otherwise(all_scanned).alias("is_completed"))


def resolve_scan_outs(scan_outs: DataFrame, pack_details: DataFrame, cartons: DataFrame) -> DataFrame:
    """Follow each scanned-out ticket to its pack detail and carton.

    Records the carton, its lot and the outbound pallet; a ticket scanned
    twice keeps its latest scan.
    """
    return latest_scan_outs(scan_outs, pack_details, cartons).drop("scan_order")


def latest_scan_outs(scan_outs: DataFrame, pack_details: DataFrame, cartons: DataFrame) -> DataFrame:
    """As ``resolve_scan_outs``, with the ``scan_order`` of the scan that each ticket keeps."""
    s = scan_outs.groupBy("ticket_no").agg(F.max_by(F.struct("serial_no", "pallet_out", "scan_order"), "scan_order").alias("_s")) \
        .select("ticket_no", "_s.*")
    c = cartons.select(F.col("runningno").alias("serial_no"), "lotno", "partno")
    j = s.join(pack_details.select("ticket_no", "invoice", "pono", F.col("partno").alias("ticket_part")),
               "ticket_no", "left").join(c, "serial_no", "left")
    return j.select("ticket_no", "invoice", "pono", F.col("serial_no").alias("carton_id"), "lotno",
                    F.col("pallet_out").alias("pl_out_no"),
                    (F.col("partno") == F.col("ticket_part")).alias("part_matches"), "scan_order")


def link_addresses(sheet: DataFrame, consignees: DataFrame) -> DataFrame:
    """Addresses from the address sheet for INJ consignees whose customer code
    and name both match; the last sheet row wins.

    ``sheet`` has (row_no, cust_code, cust_name, address).
    """
    last = sheet.groupBy("cust_code", "cust_name").agg(F.max_by("address", "row_no").alias("address"))
    inj = consignees.filter(F.col("factory") == "INJ")
    return inj.join(last, [inj["bishpc"] == last["cust_code"], inj["cust_name"] == last["cust_name"]], "left") \
        .select("factory", "biac", "bishpc", inj["cust_name"], "prefix_code", "address")


def ticket_details(tickets: DataFrame, iplans: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Tickets with their PO, part, name, pack and, once bound, carton and lot."""
    p = iplans.select("invoice", "plan_file", "plan_line", "pono", "partno", "partname",
                      F.col("bistdp").alias("qty")).dropDuplicates(["invoice", "plan_file", "plan_line"])
    t = tickets.join(p.hint("shuffle_hash"), ["invoice", "plan_file", "plan_line"], "left")
    if bound is None:
        return t.withColumns({"carton_id": F.lit(None).cast("string"), "lot_no": F.lit(None).cast("string")})
    return t.join(bound.select("ticket_no", "carton_id", "lot_no").hint("merge"), "ticket_no", "left")
