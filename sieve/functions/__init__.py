"""Column-level helpers shared by every job."""

from sieve.functions.text import (
    concat_key,
    grouped_integer,
    is_blank,
    lookup_text,
    not_blank,
    number_order,
    path_segment,
    plain_decimal,
    plain_double,
    plain_integer,
    trim_spaces,
    two_layout_date,
)

__all__ = [
    "concat_key",
    "grouped_integer",
    "is_blank",
    "lookup_text",
    "not_blank",
    "number_order",
    "path_segment",
    "plain_decimal",
    "plain_double",
    "plain_integer",
    "trim_spaces",
    "two_layout_date",
]
