"""Raw table access with explicit schemas.

Tables are read from Parquet with a fixed ``StructType`` (never inferred), so a
job's plan does not depend on the files it happens to meet, and Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _B, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("id_company", _L), ("appversion", _S), ("profile", _S), ("sector", _S),
        ("segment_type_sales", _S), ("segment_type_onb", _S), ("registration_date", _TS),
        ("employeesnumber", _S), ("phone", _S)),
    "sign_ups": _schema(
        ("id_company", _L), ("id_product", _I), ("product_name", _S), ("app_version", _S),
        ("event_type", _S), ("id_date_registration", _I), ("segment_type_onb", _S),
        ("segment_type_def", _S), ("segment_type_billing", _S)),
    "product_events": _schema(
        ("id_company", _L), ("id_product", _I), ("event_time", _TS), ("event_name", _S),
        ("stream", _S), ("event_timestamp", _TS), ("device_category", _S), ("loaded_at", _TS)),
    "revenue_facts": _schema(
        ("id_company", _L), ("id_product", _I), ("product_name", _S), ("date", _D),
        ("date_month", _D), ("app_version", _S), ("event_logo", _S), ("event_product", _S),
        ("is_paying_logo", _S), ("is_paying_product", _S), ("amount_discount", _F),
        ("segment_type_def", _S)),
    "plans": _schema(("id_plan", _L), ("id_product", _I), ("plan_name", _S), ("internal_name", _S)),
    "subscriptions": _schema(
        ("id", _L), ("idcompany", _L), ("idplan", _L), ("datestart", _TS), ("dateend", _TS)),
    "channels": _schema(
        ("id_company", _L), ("id_product", _I), ("app_version", _S), ("initial_utm_channel", _S)),
    "sales_touches": _schema(
        ("id_company", _L), ("fecha", _TS), ("gestion", _S), ("detalle_gestion", _S),
        ("contactable", _B), ("estado_actual", _B)),
    "app_users": _schema(
        ("id", _L), ("idcompany", _L), ("idlocal", _I), ("email", _S), ("metadata", _S),
        ("dateregistry", _TS), ("device_type", _S)),
    "activity_log": _schema(
        ("idcompany", _L), ("resource", _S), ("operation", _S), ("origin", _S), ("datetime", _TS)),
    "crm_leads": _schema(
        ("lead_id", _L), ("company_id", _L), ("mql_tier", _S), ("fecha_sql", _TS),
        ("last_modified", _TS)),
    "invitations": _schema(
        ("id", _L), ("company_id", _L), ("company_id_invited", _L), ("sent_to_email", _S),
        ("status", _S)),
    "cohort_ids": _schema(("id_company", _L)),
}


def table_path(root: str, name: str) -> str:
    """Location of one table under a root folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """The raw tables a job reads, by name.

    Built either over a folder of Parquet files (``Tables(spark, root)``) or over
    DataFrames already in hand (``Tables.from_frames(spark, {...})``), so the
    same job runs on a warehouse folder and on a small frame made in a test.
    Each table is read once per ``Tables`` object and reused, which lets Spark
    reuse exchanges when several building blocks scan the same table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> "Tables":
        """The tables of a catalog schema, such as ``spark_catalog.sales``, under the columns declared here."""
        return cls(spark, None, {name: spark.table(f"{schema}.{name}").select(*columns.fieldNames())
                                 for name, columns in SCHEMAS.items() if spark.catalog.tableExists(f"{schema}.{name}")})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} is not available")
            self._frames[name] = load(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder path or a ready ``Tables`` object."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
