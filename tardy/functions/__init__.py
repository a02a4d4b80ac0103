"""Column expressions shared by the operators."""

from tardy.functions.expressions import (
    DELAY_BUCKET_EDGES,
    DELAY_BUCKET_LABELS,
    RISK_BAND_EDGES,
    RISK_BAND_LABELS,
    TIMESTAMP_PATTERN,
    attach_one_row,
    cut,
    label_domain,
    money,
    money_sum,
    parse_timestamp,
    sorted_small,
    whole_days,
)

__all__ = [
    "DELAY_BUCKET_EDGES",
    "DELAY_BUCKET_LABELS",
    "RISK_BAND_EDGES",
    "RISK_BAND_LABELS",
    "TIMESTAMP_PATTERN",
    "attach_one_row",
    "cut",
    "label_domain",
    "money",
    "money_sum",
    "parse_timestamp",
    "sorted_small",
    "whole_days",
]
