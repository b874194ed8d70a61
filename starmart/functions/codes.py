"""Decoding of the coded columns into readable labels.

Each decoder compares the normalised code (spaces trimmed, upper case) with a
mapping and falls back to ``'n/a'``. All are single ``CASE`` expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col, norm

NOT_AVAILABLE = "n/a"

# CRM marital status code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender code -> label.
CRM_GENDER = {"F": "Female", "M": "Male"}
# CRM product line code -> label.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings -> label.
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
# ERP country spellings -> label; anything else keeps its trimmed text.
COUNTRY = {"Germany": ("DE",), "United States": ("US", "USA", "UNITED STATES")}


def decode(c: ColumnOrName, mapping: Mapping[str, str], fallback: ColumnOrName | None = None) -> Column:
    """Maps normalised codes to labels; unmatched values (NULL included) get ``fallback``."""
    return decode_many(c, {label: (code,) for code, label in mapping.items()}, fallback)


def decode_many(c: ColumnOrName, mapping: Mapping[str, Sequence[str]],
                fallback: ColumnOrName | None = None) -> Column:
    """Like :func:`decode`, with several accepted spellings per label."""
    key = norm(c)
    out = None
    for label, codes in mapping.items():
        cond = key.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fb = F.lit(NOT_AVAILABLE) if fallback is None else (F.lit(fallback) if isinstance(fallback, str) else fallback)
    return fb if out is None else out.otherwise(fb)


def decode_marital_status(c: ColumnOrName) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c: ColumnOrName) -> Column:
    """``F``/``M`` only; a spelled-out ``Female`` is not a CRM code and becomes ``n/a``."""
    return decode(c, CRM_GENDER)


def decode_product_line(c: ColumnOrName) -> Column:
    return decode(c, PRODUCT_LINE)


def normalize_erp_gender(c: ColumnOrName) -> Column:
    return decode_many(c, ERP_GENDER)


def normalize_country(c: ColumnOrName) -> Column:
    """Known spellings become one name; blank or NULL is ``n/a``; others keep their trimmed text."""
    trimmed = F.trim(col(c))
    fallback = F.when(col(c).isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE)).otherwise(trimmed)
    return decode_many(c, COUNTRY, fallback)


def resolve_gender(crm: ColumnOrName, erp: ColumnOrName) -> Column:
    """CRM gender wins unless it is ``n/a``; then the ERP gender; then ``n/a``."""
    return F.coalesce(F.nullif(col(crm), F.lit(NOT_AVAILABLE)), col(erp), F.lit(NOT_AVAILABLE))
