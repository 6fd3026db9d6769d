"""Column-level building blocks shared by the operators: gate predicates,
exact decimal ratios and month and batch-key arithmetic."""

from farebox.functions.exact import exact_average, exact_sum, rounded_ratio
from farebox.functions.gate import has_negative, has_null, passes_gate, rejection_reason
from farebox.functions.months import (
    Month,
    batch_key_from_file,
    month_range,
    parse_month,
)

__all__ = [
    "Month",
    "batch_key_from_file",
    "exact_average",
    "exact_sum",
    "has_negative",
    "has_null",
    "month_range",
    "parse_month",
    "passes_gate",
    "rejection_reason",
    "rounded_ratio",
]
