"""Column -> Column helpers.

All built from Spark's own expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialscope import vocab


def col_of(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_key(key: "str | Column") -> Column:
    """Integer ``yyyyMMdd`` key -> date; null when it is no calendar date (0, day 32...)."""
    return F.try_to_date(col_of(key).cast("string"), "yyyyMMdd")


def date_key(d: _dt.date) -> int:
    """Calendar date -> integer ``yyyyMMdd`` key."""
    return d.year * 10000 + d.month * 100 + d.day


def event_date(ts: "str | Column") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_of(ts))


def month_start(c: "str | Column") -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def renamed_event(name: "str | Column", old: str = vocab.OLD_NAME_TEXT,
                  new: str = vocab.NEW_NAME_TEXT) -> Column:
    """Replace every occurrence of the old name text, anywhere in the name."""
    return F.replace(col_of(name), F.lit(old), F.lit(new))


def in_list(c: "str | Column", values: Iterable) -> Column:
    """Membership that is false (not null) for a null input."""
    return F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def lookup(c: "str | Column", mapping: Mapping, default=None) -> Column:
    """Exact dictionary lookup; a miss gives ``default`` (null unless given)."""
    expr = None
    for key, value in mapping.items():
        cond = col_of(c) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def channel_group(channel: "str | Column", small_scale: bool = True) -> Column:
    """Paid / Orgánico / Baja Escala / Otros from the acquisition channel name.

    With ``small_scale=False`` the small-scale channels fall into 'Otros'
    (the three-way grouping of the cohort studies).
    """
    c = col_of(channel)
    expr = F.when(c.isin(list(vocab.PAID_CHANNELS)), F.lit("Paid")) \
        .when(c.isin(list(vocab.ORGANIC_CHANNELS)), F.lit("Orgánico"))
    if small_scale:
        expr = expr.when(c.isin(list(vocab.SMALL_SCALE_CHANNELS)), F.lit("Baja Escala"))
    return expr.otherwise(F.lit("Otros"))


def employee_band(raw: "str | Column", bands: Mapping[str, str] = vocab.EMPLOYEE_BANDS) -> Column:
    """Raw typed employee range -> band; exact text, anything else null."""
    return lookup(raw, bands)


def revenue_tier(tier: "str | Column", tiers: Mapping[str, str] = vocab.REVENUE_TIERS,
                 other: str = vocab.UNCLASSIFIED_TIER) -> Column:
    """CRM tier -> revenue band label."""
    return lookup(tier, tiers, other)


def contact_status(note: "str | Column", uncontactable: str = vocab.UNCONTACTABLE_PATTERN,
                   junk: str = vocab.JUNK_PATTERN) -> Column:
    """Classify a sales-contact note: Incontactable, No Perfil (Junk) or Contactable."""
    c = col_of(note)
    return (F.when(c.rlike(f"(?i)(?:{uncontactable})"), F.lit("Incontactable"))
            .when(c.rlike(f"(?i)(?:{junk})"), F.lit("No Perfil (Junk)"))
            .otherwise(F.lit("Contactable")))


def device_class(category: "str | Column") -> Column:
    """Browser device category -> pc / mobile / other."""
    c = col_of(category)
    return F.when(c == "desktop", F.lit("pc")).when(c == "mobile", F.lit("mobile")).otherwise(F.lit("other"))


def yes_no(cond: Column) -> Column:
    """'Yes' when the condition holds, else 'No' (null counts as false)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def discount_used(amount: "str | Column") -> Column:
    """'No' when the discount is null or zero, else 'Yes'."""
    a = col_of(amount)
    return F.when(a.isNull() | (a == 0), F.lit("No")).otherwise(F.lit("Yes"))


def category_of(name: "str | Column", categories: Mapping[str, Iterable[str]] = vocab.CATEGORIES) -> Column:
    """Event name -> scorecard category (exact match), null when unlisted."""
    c = col_of(name)
    expr = None
    for category, names in categories.items():
        cond = c.isin(list(names))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr if expr is not None else F.lit(None).cast("string")


def safe_ratio(num: "str | Column", den: "str | Column") -> Column:
    """Real-valued ratio, null when the denominator is 0 or null."""
    return col_of(num).cast("double") / F.nullif(col_of(den).cast("double"), F.lit(0.0))


def days_between(later: "str | Column", earlier: "str | Column") -> Column:
    """Calendar-day difference of two dates or timestamps (date boundaries crossed)."""
    return F.datediff(F.to_date(col_of(later)), F.to_date(col_of(earlier)))


def json_text(doc: "str | Column", key: str) -> Column:
    """Text of a top-level JSON key; null for null, invalid JSON, missing key or JSON null.

    The search for a key reads no further than it must and takes single quotes. So
    the text must also parse as the only element of a list and as a value in an
    object, which a broken text or one with more after its end never does.
    """
    text, strict = col_of(doc), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)) == 1
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", strict)["value"].isNotNull()
    return F.when(alone & inside, F.get_json_object(text, f"$.{key}"))


def norm_email(email: "str | Column") -> Column:
    """E-mail as compared between systems: trimmed, lower-case; empty becomes null."""
    e = F.lower(F.trim(col_of(email)))
    return F.when(e != "", e)


def ts_lit(value: "_dt.date | _dt.datetime | str") -> Column:
    """Timestamp literal without time zone (midnight for a date)."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: "_dt.date | str") -> Column:
    """Date literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")
