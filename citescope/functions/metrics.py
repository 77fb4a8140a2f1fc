"""The three report metrics and the dashboard labels that name them."""

from __future__ import annotations

# Metric column names, and the labels the dashboard's selectors show for them.
METRICS = ("publications", "altmetrics_score", "times_cited")
METRIC_LABELS = {"Publications": "publications", "Altmetrics Score": "altmetrics_score", "Times Cited": "times_cited"}


def resolve_metric(metric: str) -> str:
    """Map a metric name or dashboard label to its column; reject anything else."""
    if metric in METRICS:
        return metric
    if metric in METRIC_LABELS:
        return METRIC_LABELS[metric]
    raise ValueError(f"unknown metric {metric!r}; expected one of {list(METRICS) + list(METRIC_LABELS)}")
