"""Alignment of the differently spelled keys of the CRM and ERP sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col


def category_id(prd_key: ColumnOrName) -> Column:
    """First five characters of the product key with ``-`` turned into ``_`` (``BI-RD`` -> ``BI_RD``)."""
    return F.translate(F.substring(col(prd_key), 1, 5), "-", "_")


def product_number(prd_key: ColumnOrName) -> Column:
    """Product key from character 7 on, trailing spaces kept; ``''`` when shorter."""
    return F.substring(col(prd_key), 7, 1 << 30)


def strip_nas_prefix(cid: ColumnOrName) -> Column:
    """Removes one leading ``NAS`` in any letter case; a leading space prevents the match."""
    return F.when(F.upper(F.substring(col(cid), 1, 3)) == "NAS", F.substring(col(cid), 4, 1 << 30)).otherwise(col(cid))


def remove_dashes(cid: ColumnOrName) -> Column:
    return F.translate(col(cid), "-", "")


def customer_id_from_text(c: ColumnOrName) -> Column:
    """Text customer id as a number: surrounding spaces and leading zeros allowed,
    anything else (signs, letters, inner spaces) gives NULL and so matches nothing."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
