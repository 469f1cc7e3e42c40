"""Column expressions shared by the operators: key normalisation, lenient and
strict number parsing, date parsing, search patterns and distributed ranking."""

from bomwise.functions.text import (blank_to_null, is_blank, norm_key, remove_ws, strip_ws)
from bomwise.functions.numbers import (lenient_quantity, parse_decimal6,
                                       parse_whole, strict_date)
from bomwise.functions.ranking import with_global_rank

__all__ = [
    "blank_to_null", "is_blank", "norm_key", "remove_ws", "strip_ws",
    "lenient_quantity", "parse_decimal6", "parse_whole", "strict_date",
    "with_global_rank",
]
