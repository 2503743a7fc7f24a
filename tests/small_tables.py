"""Small made-up tables: rows are given as dictionaries, and columns that a row leaves out are null."""

from __future__ import annotations

import datetime as dt

from trialscope.sources.tables import SCHEMAS, Tables


def tables(spark, **rows):
    """Tables of rows given as dictionaries; columns that a row leaves out are null."""
    return Tables.from_frames(spark, {
        name: spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows.get(name, [])], schema)
        for name, schema in SCHEMAS.items()})


def day(month, day):
    return dt.date(2025, month, day)


def time(month, day, hour=0):
    return dt.datetime(2025, month, day, hour)


def paid(company, day, product=2, **more):
    return {"id_company": company, "id_product": product, "date": day, "is_paying_logo": "yes", "is_paying_product": "yes", **more}


DEMO = {"id_plan": 1, "id_product": 2, "plan_name": "DEMO", "internal_name": "d"}


def demo(number, company, start, end=None):
    return {"id": number, "idcompany": company, "idplan": 1, "datestart": start, "dateend": end}


def event(company, when, name, product=2):
    return {"id_company": company, "id_product": product, "event_time": when, "event_name": name, "stream": "ac", "loaded_at": when}
