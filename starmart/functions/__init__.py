"""Column expressions of the warehouse: every cleaning rule is one of these."""

from .amounts import repaired_price, repaired_sales, sales_inconsistent
from .checks import (
    bad_cost, bad_int_date, birthdate_out_of_range, null_key, order_after_ship_or_due, starts_after_end, untrimmed,
)
from .codes import (
    NOT_AVAILABLE, decode, decode_crm_gender, decode_many, decode_marital_status, decode_product_line,
    normalize_country, normalize_erp_gender, resolve_gender,
)
from .dates import date_to_int, int_date_out_of_range, int_to_date, month_start, whole_years_between
from .keys import category_id, customer_id_from_text, product_number, remove_dashes, strip_nas_prefix
from .text import is_blank, is_padded, join_key, norm, trim_spaces

__all__ = [
    "bad_cost", "bad_int_date", "birthdate_out_of_range", "null_key", "order_after_ship_or_due",
    "starts_after_end", "untrimmed",
    "NOT_AVAILABLE", "category_id", "customer_id_from_text", "date_to_int", "decode", "decode_crm_gender",
    "decode_many", "decode_marital_status", "decode_product_line", "int_date_out_of_range", "int_to_date",
    "is_blank", "is_padded", "join_key", "month_start", "norm", "normalize_country", "normalize_erp_gender",
    "product_number", "remove_dashes", "repaired_price", "repaired_sales", "resolve_gender",
    "sales_inconsistent", "strip_nas_prefix", "trim_spaces", "whole_years_between",
]
