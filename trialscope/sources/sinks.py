"""Writers and readers for scored trial tables.

Parquet keeps types; CSV is written with a header and read back with the
declared schema, so a round trip returns the same types and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCORED_SCHEMA = T.StructType([
    T.StructField("nct_number", T.StringType()),
    T.StructField("sponsor", T.StringType()),
    T.StructField("phase_clean", T.StringType()),
    T.StructField("status_clean", T.StringType()),
    T.StructField("medical_domain", T.StringType()),
    T.StructField("enrollment", T.DoubleType()),
    T.StructField("predicted_failure_prob", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
])

#: The scored table with all columns that risk dashboards read.
DASHBOARD_SCHEMA = T.StructType([
    *SCORED_SCHEMA,
    T.StructField("start_year", T.IntegerType()),
    T.StructField("duration_months", T.DoubleType()),
    T.StructField("is_failed", T.IntegerType()),
    T.StructField("intervention_type", T.StringType()),
    T.StructField("funder_type", T.StringType()),
])


def write_scored(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        # An empty string marks null, distinct from the quoted empty text "".
        # Spaces around text are kept: sponsor spellings differ by them.
        (df.write.mode("overwrite").option("header", True).option("nullValue", "")
         .option("emptyValue", '""').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        raise ValueError(f"unsupported format: {fmt}")


def read_scored(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType = SCORED_SCHEMA) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("nullValue", "")
                .option("emptyValue", "").option("escape", '"').option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    raise ValueError(f"unsupported format: {fmt}")
