"""Column expressions shared by the jobs. All stay inside Spark's code generation."""

from posada.functions.dates import iso_weekday, month_start, nights, valid_date
from posada.functions.text import (normalized, normalized_tokens, split_exact, strip_ws)

__all__ = ["iso_weekday", "month_start", "nights", "valid_date", "normalized",
           "normalized_tokens", "split_exact", "strip_ws"]
