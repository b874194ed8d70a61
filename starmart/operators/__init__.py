"""DataFrame operators the warehouse is built from."""

from .dedup import first_per_key
from .lookup import fits_broadcast, left_lookup
from .numbering import dense_number
from .profile import column_profile, distinct_values, duplicate_keys, key_counts, union_all
from .versions import next_value, previous_value, validity_end

__all__ = [
    "column_profile", "dense_number", "distinct_values", "duplicate_keys", "first_per_key", "fits_broadcast",
    "key_counts", "left_lookup", "next_value", "previous_value", "union_all", "validity_end",
]
