"""Delimited-text sources and sinks (the scorecard export and its behaviour input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of an exported behaviour file: company x event rows of the demo window, ids kept as text.
BEHAVIOUR_FILE_SCHEMA = (
    "country string, id_company string, profile string, segment string, sign_up_month date, sign_up_date date, last_login_date date, "
    "logo_date date, used_discount string, event_name string, event_date date, event_time timestamp_ntz")

# Text comes back unchanged: quotes are doubled, blanks and line breaks stay.
TEXT_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_behaviour_file(spark: SparkSession, path: str, *, sep: str = ",") -> DataFrame:
    """Behaviour rows of a delimited text file with a header; columns are found by position and empty text is null."""
    rows = (spark.read.schema(BEHAVIOUR_FILE_SCHEMA).options(**TEXT_OPTIONS).option("sep", sep)
            .option("multiLine", True).option("lineSep", "\n").csv(path))
    return rows.select(*(F.nullif(c, F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in rows.dtypes))


def write_delimited(df: DataFrame, path: str, *, single_file: bool = False, sep: str = ",",
                    mode: str = "overwrite") -> None:
    """Write a DataFrame as header-delimited text.

    By default each task writes its own part file (every part has the header),
    which scales with the data. ``single_file`` moves all rows to one writer
    task by a final shuffle (``repartition(1)``) so the folder holds exactly
    one part file; use it only for exports known to be small.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**TEXT_OPTIONS).option("quoteAll", True).option("sep", sep).csv(path)
