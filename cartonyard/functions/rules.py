"""Business rules of the warehouse as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shelves left out when counting or picking stock, by purpose.
PICKABLE_EXCLUDED = ("S-XXX", "S-PLOUT", "S-HOLD", "S-P57", "S-P58", "S-P59", "S-CK1")
ON_HAND_EXCLUDED = ("S-PLOUT", "S-XXX", "S-CK1")
VISIBLE_EXCLUDED = ("S-XXX", "S-PLOUT")
CURRENT_EXCLUDED = ("S-PLOUT", "S-CK1")
NOT_SHIPPED_EXCLUDED = ("S-PLOUT",)

# Special shelves.
ISSUED_SHELF = "S-PLOUT"
CHECK_OUT_SHELF = "S-CK1"
RECHECK_SHELF = "S-RECHECK"
UNSHELVED = "SNON"
STOCK_SHELF = "S-STOCK"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_shelves_outside(shelve: str | Column, excluded: tuple[str, ...] | list[str]) -> Column:
    """True for a carton on none of the excluded shelves.

    A non-empty list also drops cartons with no shelf; an empty list keeps all.
    """
    s = col_(shelve)
    if not excluded:
        return F.lit(True)
    return s.isNotNull() & ~s.isin(*excluded)


# --- factories and parts -------------------------------------------------

def file_factory_digit(file_name: str | Column) -> Column:
    """The digit after ``00T`` in an EDI file name (5 boxed parts, 4 wire)."""
    return F.regexp_extract(col_(file_name), r"00T(\d)", 1)


def factory_of_file(file_name: str | Column) -> Column:
    """Parser rule: digit 5 is INJ, anything else AW."""
    return F.when(file_factory_digit(file_name) == "5", "INJ").otherwise("AW")


def factory_of_key(key: str | Column) -> Column:
    """Receipt or invoice key starting ``TI`` is INJ, otherwise AW."""
    return F.when(col_(key).startswith("TI"), "INJ").otherwise("AW")


def part_type(partno: str | Column) -> Column:
    p = col_(partno)
    return F.when(p.startswith("18"), "WIRE").when(p.startswith("71"), "PLATE").otherwise("PART")


def part_unit(partno: str | Column) -> Column:
    return F.when(col_(partno).startswith("18"), "COIL").otherwise("BOX")


def part_factory(partno: str | Column) -> Column:
    return F.when(col_(partno).startswith("18"), "AW").otherwise("INJ")


# --- lots ------------------------------------------------------------------

def lot_year(lotno: str | Column, pivot: int = 2) -> Column:
    """Production year from the lot's first character: 201d above the pivot, else 202d."""
    d = F.substring(col_(lotno), 1, 1)
    digit = d.try_cast("bigint")
    return (F.when(d.rlike(r"^[0-9]$") & (digit > pivot), F.lit(2010) + digit)
            .when(d.rlike(r"^[0-9]$"), F.lit(2020) + digit))


def lot_fifo_month(lotno: str | Column, pivot: int = 2) -> Column:
    """``yyyyMM`` from the lot year and lot characters 2-3 (a month 01-12)."""
    mm = F.substring(col_(lotno), 2, 2)
    year = lot_year(lotno, pivot)
    return F.when(mm.rlike(r"^(0[1-9]|1[0-2])$") & year.isNotNull(),
                  F.concat(year.cast("string"), mm))


# --- receipts ---------------------------------------------------------------

def receipt_route(key: str | Column) -> dict[str, Column]:
    """Group, type, ledger warehouse, site and factory of a receipt key."""
    k = col_(key)
    domestic = k.startswith("TI1")
    factory = factory_of_key(k)
    return {
        "tagrp": F.when(domestic, "D").otherwise("C"),
        "rec_type": F.when(domestic, "05").otherwise("01"),
        "whs": F.when(domestic, "DOM").otherwise(factory),
        "site": F.when(domestic, "CK-1").otherwise("CK-2"),
        "factory": factory,
    }


def clean_part_name(name: str | Column, factory: str | Column) -> Column:
    """Floor-table part name.

    Trim, drop apostrophes and dots; for AW names of three or more words
    (runs of spaces count as one), rebuild as ``first size rest`` with a
    point after the first character of a multi-character size word.
    """
    s = F.regexp_replace(F.trim(col_(name)), r"['.]", "")
    three_words = r"^([^ ]+) +([^ ])([^ ]*) +([^ ].*)$"
    rebuilt = F.when(
        F.regexp_extract(s, three_words, 3) != "",
        F.regexp_replace(s, three_words, "$1 $2.$3 $4"),
    ).otherwise(F.regexp_replace(s, three_words, "$1 $2 $4"))
    return F.when((col_(factory) == "AW") & s.rlike(three_words), rebuilt).otherwise(s)


# --- order plans --------------------------------------------------------------

def po_marker(pono: str | Column) -> Column:
    """``#`` or ``@`` when the PO starts with one, else empty."""
    first = F.substring(col_(pono), 1, 1)
    return F.when(first.isin("#", "@"), first).otherwise(F.lit(""))


def shipping_zone(factory: str | Column, marker_source: str | Column, bioabt: str | Column) -> Column:
    """Zone from a PO marker, the factory and the zone digit."""
    first = F.substring(col_(marker_source), 1, 1)
    digit = col_(bioabt)
    inj = col_(factory) == "INJ"
    return (F.when(first == "#", "NESC")
            .when(first == "@", "ICAM")
            .when(inj & (digit == 1), "CK-1")
            .when(inj & (digit == 2), "NESC")
            .when(inj & (digit == 3), "ICAM")
            .otherwise("CK-2"))


def order_type(reasoncd: str | Column) -> Column:
    r = col_(reasoncd)
    return F.when(r.startswith("0") | r.startswith("M"), "M").otherwise("-")


def shipping_terms(shiptype: str | Column, zone: str | Column) -> dict[str, Column]:
    """Loading area, planned transport, zone letter and packing of an order."""
    st, z = col_(shiptype), col_(zone)
    area = F.when((st == "T") | z.isin("NESC", "ICAM"), "CK-1").otherwise("CK-2")
    return {
        "loading_area": area,
        "ship_der": F.when(st == "T", "TRUCK").when(st == "A", "AIR").otherwise("LCL"),
        "zone_letter": (F.when(z == "CK-2", "C").when(z == "NESC", "N").when(z == "ICAM", "I")
                        .when(st == "T", "I").otherwise(st)),
        "packing": F.when(area == "CK-1", "DOMESTIC").otherwise("BONDED"),
    }


def cartons_of(balqty: str | Column, bistdp: str | Column) -> Column:
    """Balance in cartons; NULL when the pack is zero."""
    return F.try_divide(col_(balqty), col_(bistdp)).cast("decimal(18,3)")


def numbered(number: Column, width: int) -> Column:
    """A number as text with leading zeros up to ``width`` digits; a longer one keeps all its digits."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), F.lit("0"))
