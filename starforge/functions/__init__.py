"""Column expressions used across the warehouse.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never raise on dirty input: text that cannot
be read becomes NULL instead.
"""

from starforge.functions.codes import (
    digits_only_long,
    first_token,
    normalize_name,
    region_suffix,
    sas_date,
    sas_day_number,
    size_class,
    split_coordinate,
    strict_date,
    text_number,
    truncate_int,
    truncate_long,
    utc_date,
    whole_number_text,
)

__all__ = [
    "digits_only_long",
    "first_token",
    "normalize_name",
    "region_suffix",
    "sas_date",
    "sas_day_number",
    "size_class",
    "split_coordinate",
    "strict_date",
    "text_number",
    "truncate_int",
    "truncate_long",
    "utc_date",
    "whole_number_text",
]
