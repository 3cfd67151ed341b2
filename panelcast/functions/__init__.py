"""Column expressions shared by the operators."""

from panelcast.functions.labels import humanize_magnitude, period_label, title_header
from panelcast.functions.metrics import EPS, metric_aggregates
from panelcast.functions.numbers import strict_number

__all__ = ["EPS", "humanize_magnitude", "metric_aggregates", "period_label",
           "strict_number", "title_header"]
