"""Outbound planning: order plans to order groups, zones, due plans, orders,
order lines, invoices and masters.

Plan records are revisions; a PO line (pono, partno, affiliate, customer)
has a handful of them, so windows and aggregates keyed by the line are
small.  Counts de-duplicate copies of a record first; first/last values
do not need it, because copies are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators.tables import number_rows

REVISION_ORDER = ("upddte", "file_name", "line_no")
ORDER_KEY = ["biac", "bishpc", "shiptype", "etdtap", "order_group", "pc", "commercial", "order_type",
             "bioabt", "zone"]
LINE_KEY = ["biac", "bishpc", "shiptype", "etdtap", "pono", "partno"]


def _rev() -> Column:
    return F.struct(*REVISION_ORDER)


def distinct_records(plans: DataFrame) -> DataFrame:
    """One row per record; copies of a record share (file_name, line_no)."""
    return plans.dropDuplicates(["file_name", "line_no"])


def with_factory(plans: DataFrame) -> DataFrame:
    return plans.withColumn("factory", R.factory_of_file("file_name"))


def inj_plans(plans: DataFrame) -> DataFrame:
    return plans.filter(R.file_factory_digit("file_name") == "5")


# --- grouping and zones ------------------------------------------------------

def order_group_expr(pono: Column, bishpc: Column, mode: Column, tokens: Column) -> Column:
    """The order group of a PO under its customer's rule (NULL mode: no rule)."""
    marker = R.po_marker(pono)
    first3 = F.substring(pono, 1, 3)
    last3 = F.substring(pono, -3, 3)
    listed = lambda v: F.coalesce(F.array_contains(tokens, v), F.lit(False))
    return (F.when(mode == "suffix",
                   F.when(listed(last3), F.concat(marker, last3)).otherwise(F.concat(marker, F.lit("ALL"))))
            .when(mode == "prefix",
                  F.when(listed(first3), F.when(marker != "", F.substring(pono, 1, 4)).otherwise(first3))
                  .otherwise(F.lit("ALL")))
            .when(mode == "each", pono)
            .when(mode == "family", F.concat(marker, F.expr("substring(bishpc, 3)")))
            .otherwise(F.concat(marker, F.lit("ALL"))))


def with_order_group(plans: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``order_group``: the customer's own rule, else its family's (two
    letters and ``*``), else none.  The rules are a small configuration
    table; adaptive execution broadcasts it after checking its size."""
    exact = rules.filter(~F.col("customer").endswith("*")).select(
        F.col("customer").alias("_cust"), F.col("mode").alias("_mode_c"), F.col("tokens").alias("_tok_c"))
    family = rules.filter(F.col("customer").endswith("*")).select(
        F.substring("customer", 1, 2).alias("_fam"), F.col("mode").alias("_mode_f"),
        F.col("tokens").alias("_tok_f"))
    j = (plans.join(exact, plans["bishpc"] == exact["_cust"], "left")
         .join(family, F.substring(plans["bishpc"], 1, 2) == family["_fam"], "left"))
    mode = F.coalesce("_mode_c", "_mode_f")
    tokens = F.when(F.col("_mode_c").isNotNull(), F.col("_tok_c")).otherwise(F.col("_tok_f"))
    return (j.withColumn("order_group", order_group_expr(F.col("pono"), F.col("bishpc"), mode, tokens))
            .drop("_cust", "_mode_c", "_tok_c", "_fam", "_mode_f", "_tok_f"))


def assign_order_group(plans: DataFrame, rules: DataFrame) -> DataFrame:
    """Order group of each distinct INJ (customer, PO)."""
    pos = inj_plans(plans).select("bishpc", "pono").distinct()
    return with_order_group(pos, rules).select("bishpc", "pono", "order_group")


def with_zone(plans: DataFrame) -> DataFrame:
    return plans.withColumn("zone", R.shipping_zone(R.factory_of_file("file_name"), F.col("pono"), F.col("bioabt")))


def assign_zone(plans: DataFrame) -> DataFrame:
    """Shipping zone of each distinct (factory, PO, zone digit)."""
    keys = plans.select(R.factory_of_file("file_name").alias("factory"), "pono", "bioabt").distinct()
    return keys.withColumn("zone", R.shipping_zone(F.col("factory"), F.col("pono"), F.col("bioabt")))


def shipping_terms(plans: DataFrame) -> DataFrame:
    """Loading area, transport, zone letter and packing of each (ship type, zone)."""
    pairs = with_zone(plans).select("shiptype", "zone").distinct()
    return pairs.select("shiptype", "zone",
                        *[c.alias(n) for n, c in R.shipping_terms(F.col("shiptype"), F.col("zone")).items()])


# --- due plans and orders ------------------------------------------------------

def next_week(as_of) -> tuple[Column, Column]:
    monday = F.date_add(F.date_trunc("week", F.lit(as_of).cast("date")).cast("date"), 7)
    return monday, F.date_add(monday, 6)


def due_records(plans: DataFrame, as_of, same_year: bool = True) -> DataFrame:
    """INJ records departing Monday to Sunday of next week, with their order type.

    With ``same_year`` the departure must also fall in ``as_of``'s calendar
    year, so late-December runs miss January departures.
    """
    start, end = next_week(as_of)
    keep = F.col("etdtap").between(start, end)
    if same_year:
        keep = keep & (F.year("etdtap") == F.year(F.lit(as_of).cast("date")))
    return (distinct_records(inj_plans(plans)).filter(keep)
            .withColumn("order_type", R.order_type("reasoncd")))


def plans_due(plans: DataFrame, as_of) -> DataFrame:
    return due_records(plans, as_of).select("file_name", "line_no", "pono", "partno", "etdtap", "order_type")


def grouped_due(plans: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Due records with their order group and zone."""
    return with_zone(with_order_group(due_records(plans, as_of), rules))


def order_headers(plans: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Due plans grouped into orders, with record and carton counts.

    ``plans`` counts records, superseded revisions included; ``ctn`` is the
    sum of balance / pack over records (pack 0 adds nothing), rounded half up.
    """
    g = grouped_due(plans, rules, as_of)
    return g.groupBy(*ORDER_KEY).agg(
        F.count("*").alias("plans"),
        F.coalesce(F.round(F.sum(F.try_divide("balqty", "bistdp")), 0), F.lit(0)).cast("bigint").alias("ctn"))


COMMODITY_KEY = ["factory", "biac", "bishpc", "shiptype", "etdtap", "order_group", "pc", "commercial", "ordertype",
                 "bioabt", "bicomd"]


def commodity_plans(plans: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct plan record with its factory and, for INJ, its order group."""
    p = with_order_group(with_factory(distinct_records(plans)), rules)
    return p.withColumn("order_group", F.when(F.col("factory") == "INJ", F.col("order_group")))


def commodity_orders(grouped: DataFrame) -> DataFrame:
    """Orders of both factories split by commodity, whatever the departure; orders without cartons are left out.

    ``plans`` counts records, superseded revisions included, and ``lines`` the distinct (part, PO).
    """
    return grouped.groupBy(*COMMODITY_KEY).agg(
        F.count("*").alias("plans"), F.count_distinct("partno", F.trim("pono")).alias("lines"),
        F.round(F.sum(F.try_divide("balqty", "bistdp")), 0).cast("bigint").alias("ctn")).filter("ctn > 0")


def order_lines(plans: DataFrame, line_key: list[str] = LINE_KEY) -> DataFrame:
    """Fold all revisions of each PO line into one order line.

    Balance, order month, reason and the last file and line come from the
    last revision; pack, name and delete flag from the first.  The records
    are partitioned by the line once; de-duplication and folding both run
    inside that partitioning.
    """
    recs = plans.repartition(*line_key).dropDuplicates(line_key + ["file_name", "line_no"])
    folded = recs.groupBy(*line_key).agg(
        F.count("*").alias("revisions"),
        F.max_by(F.struct("file_name", "line_no", "balqty", "ordermonth", "reasoncd"), _rev()).alias("_l"),
        F.min_by(F.struct("bistdp", "partname", "deleteflg"), _rev()).alias("_f"))
    reason = F.col("_l.reasoncd")
    return folded.select(
        *line_key, F.col("revisions").cast("bigint").alias("revisions"),
        F.col("_l.file_name").alias("last_file"), F.col("_l.line_no").alias("last_line"),
        F.col("_l.balqty").alias("balqty"), F.col("_l.ordermonth").alias("ordermonth"),
        F.when((reason == "") | reason.isNull(), F.lit("-")).otherwise(reason).alias("reasoncd"),
        F.col("_f.bistdp").alias("bistdp"), F.col("_f.partname").alias("partname"),
        F.col("_f.deleteflg").alias("deleteflg"),
        R.cartons_of(F.col("_l.balqty"), F.col("_f.bistdp")).alias("ctn"))


def number_invoices(orders: DataFrame, consignees: DataFrame, factory: str = "INJ", opened: DataFrame | None = None) -> DataFrame:
    """Open one invoice per new order with three counters.

    ``running_seq`` continues the consignee's stored counter (1 when the
    consignee is new) per (factory, prefix) in (departure, order) order;
    ``zone_code`` is year digit + ``MMdd`` + zone letter + a 3-digit count
    per (departure, letter); ``references_id`` is ``S{prefix}-{yyyyMMdd}-``
    + a 4-digit count per (prefix, departure).  The last two go on from the
    invoices ``opened`` before.
    """
    book = consignees.filter(F.col("factory") == factory).select(
        F.col("aff_code").alias("biac"), F.col("cust_code").alias("bishpc"), "prefix_code",
        F.col("last_running_no").alias("_seed"))
    letter = R.shipping_terms(F.col("shiptype"), F.col("zone"))["zone_letter"]
    o = (orders.join(book, ["biac", "bishpc"], "left")
         .withColumn("factory", F.lit(factory)).withColumn("zone_letter", letter)
         .withColumns({"_in_zone": F.lit(0), "_in_day": F.lit(0)}))
    if opened is not None:
        for keys, name in ((["etdtap", "zone_letter"], "_in_zone"), (["prefix_code", "etdtap"], "_in_day")):
            known = opened.withColumn("zone_letter", letter).groupBy(*keys).agg(F.count("*").alias("_known"))
            o = o.join(known, [o[key].eqNullSafe(known[key]) for key in keys], "left").select(
                *[o[column] for column in o.columns if column != name], F.coalesce("_known", F.lit(0)).alias(name))
    key = [F.col(c).asc_nulls_last() for c in ORDER_KEY]
    by_prefix = Window.partitionBy("factory", "prefix_code").orderBy(F.col("etdtap").asc_nulls_last(), *key)
    by_letter = Window.partitionBy("etdtap", "zone_letter").orderBy(*key)
    by_day = Window.partitionBy("prefix_code", "etdtap").orderBy(*key)
    etd = F.col("etdtap")
    return o.select(
        *ORDER_KEY, "prefix_code",
        (F.coalesce("_seed", F.lit(1)) + F.row_number().over(by_prefix)).cast("bigint").alias("running_seq"),
        F.concat((F.year(etd) % 10).cast("string"), F.date_format(etd, "MMdd"), F.col("zone_letter"),
                 R.numbered(F.col("_in_zone") + F.row_number().over(by_letter), 3)).alias("zone_code"),
        F.concat(F.lit("S"), F.col("prefix_code"), F.lit("-"), F.date_format(etd, "yyyyMMdd"), F.lit("-"),
                 R.numbered(F.col("_in_day") + F.row_number().over(by_day), 4)).alias("references_id"))


def consignee_counters(invoices: DataFrame, consignees: DataFrame, factory: str = "INJ") -> DataFrame:
    """Each consignee's stored counter moved to the last running number issued for its factory and prefix."""
    last = invoices.groupBy("prefix_code").agg(F.max("running_seq").alias("_last")).withColumn("factory", F.lit(factory))
    return (consignees.join(last, ["factory", "prefix_code"], "left")
            .withColumn("last_running_no", F.greatest("last_running_no", "_last"))
            .select(*consignees.columns))


def continued_counters(consignees: DataFrame, stored: DataFrame) -> DataFrame:
    """The consignee book with the counters that the last run stored."""
    key = ["factory", "aff_code", "cust_code"]
    counters = stored.groupBy(*key).agg(F.max("last_running_no").alias("_stored"))
    return consignees.join(counters, key, "left").withColumn(
        "last_running_no", F.greatest("last_running_no", "_stored")).select(*consignees.columns)


# --- masters -------------------------------------------------------------------

def derive_consignees(plans: DataFrame) -> DataFrame:
    """One consignee per (factory, affiliate, customer): last name, first prefix."""
    recs = with_factory(distinct_records(plans))
    return recs.groupBy("factory", "biac", "bishpc").agg(
        F.max_by("bisafn", _rev()).alias("cust_name"), F.min_by("biivpx", _rev()).alias("prefix_code"),
        F.count("*").alias("plans"))


def derive_masters(plans: DataFrame) -> dict[str, DataFrame]:
    """Zones, affiliates, customers, reason codes, parts and ledgers seen on plans."""
    recs = with_zone(with_factory(plans))
    return {
        "zones": recs.select("zone").distinct(),
        "affiliates": recs.select("factory", "biac").distinct(),
        "customers": recs.groupBy("bishpc").agg(F.max_by("bisafn", _rev()).alias("cust_name")),
        "consignees": derive_consignees(plans),
        "reason_codes": recs.select("reasoncd").filter(F.col("reasoncd") != "").distinct(),
        "parts": publish_order_plans(plans),
        "ledgers": recs.select("partno", "factory", F.col("factory").alias("whs"),
                               R.part_type("partno").alias("part_type"),
                               R.part_unit("partno").alias("unit")).distinct(),
    }


def publish_order_plans(plans: DataFrame) -> DataFrame:
    """Per part: name, pack and factory of its latest record, and its record count."""
    recs = with_factory(distinct_records(plans))
    return recs.groupBy("partno").agg(
        F.max_by(F.struct("partname", "bistdp", "factory"), _rev()).alias("_l"),
        F.count("*").alias("plans")).select(
        "partno", F.col("_l.partname").alias("partname"), F.col("_l.bistdp").alias("bistdp"),
        F.col("_l.factory").alias("factory"), "plans")


def busiest_po_line(plans: DataFrame) -> DataFrame:
    """(pono, partno) of the PO line with the most records; ties go to the lowest.

    A top-1 over the per-line counts, so each task keeps one candidate.
    """
    counts = distinct_records(plans.select("file_name", "line_no", "pono", "partno")).groupBy(
        "pono", "partno").agg(F.count("*").alias("_n"))
    return counts.orderBy(F.desc("_n"), "pono", "partno").limit(1).select("pono", "partno")


def plan_history(plans: DataFrame, pono: str | None = None, partno: str | None = None) -> DataFrame:
    """Every revision of one PO line in time order, with its cartons.

    Without ``pono`` and ``partno`` the busiest PO line is shown.  The line
    is a single row, so it is broadcast to pick its records.
    """
    if pono is None or partno is None:
        mine = plans.join(F.broadcast(busiest_po_line(plans)), ["pono", "partno"])
    else:
        mine = plans.filter((F.col("pono") == pono) & (F.col("partno") == partno))
    recs = distinct_records(mine)
    rev = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in REVISION_ORDER]))
    return recs.select(rev.cast("bigint").alias("rev"), "file_name", "line_no", "upddte", "balqty", "bistdp",
                       R.cartons_of("balqty", "bistdp").alias("ctn"), "reasoncd")


def part_dimensions(plans: DataFrame) -> DataFrame:
    """Carton size and weights per ledger from its latest plan with a size."""
    sized = with_factory(plans.filter(F.col("biwidt") > 0))
    d = sized.groupBy("partno", "factory").agg(
        F.max_by(F.struct("biwidt", "bileng", "bihigh", "binewt", "bigrwt"), _rev()).alias("_d"))
    thousand = F.lit(1000)
    return d.select(
        "partno", "factory", F.col("_d.biwidt").alias("width"), F.col("_d.bileng").alias("length"),
        F.col("_d.bihigh").alias("height"),
        (F.col("_d.binewt") / thousand).cast("decimal(18,6)").alias("net_weight"),
        (F.col("_d.bigrwt") / thousand).cast("decimal(18,6)").alias("gross_weight"))


def classify_parts(*tables: DataFrame) -> DataFrame:
    """Part type, unit and factory of every part number seen, by prefix."""
    parts = tables[0].select("partno")
    for t in tables[1:]:
        parts = parts.unionByName(t.select("partno"))
    return parts.distinct().select("partno", R.part_type("partno").alias("part_type"),
                                   R.part_unit("partno").alias("unit"), R.part_factory("partno").alias("factory"))
