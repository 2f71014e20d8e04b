"""Column expressions shared by the table operators (all built-in, JVM-side)."""

from marginwatch.functions.dates import export_ts_is_valid, parse_export_ts
from marginwatch.functions.text import fold, ordinal_label
from marginwatch.functions.money import cents, from_cents, money_sum

__all__ = [
    "export_ts_is_valid",
    "parse_export_ts",
    "fold",
    "ordinal_label",
    "cents",
    "from_cents",
    "money_sum",
]
