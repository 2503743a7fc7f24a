"""Column functions: labels, bands, date keys, event-name normalisation."""

from trialscope.functions.columns import (
    category_of, channel_group, contact_status, date_key, days_between, device_class,
    discount_used, employee_band, event_date, in_list, json_text, lookup, month_start,
    norm_email, parse_date_key, renamed_event, revenue_tier, safe_ratio, yes_no,
    ts_lit, date_lit,
)

__all__ = [
    "category_of", "channel_group", "contact_status", "date_key", "days_between", "device_class",
    "discount_used", "employee_band", "event_date", "in_list", "json_text", "lookup",
    "month_start", "norm_email", "parse_date_key", "renamed_event", "revenue_tier",
    "safe_ratio", "yes_no", "ts_lit", "date_lit",
]
