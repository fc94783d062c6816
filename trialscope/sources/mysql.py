"""Export a table as a MySQL script: DDL statements, then one INSERT per row.

Statements are built as Spark string expressions and written with
``write.text``, so the export streams partition by partition and never
gathers rows on the driver. The DDL comes from the schema alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_name(name: str) -> str:
    """A column or table name in backticks; spaces and hyphens become '_'."""
    clean = name.replace(" ", "_").replace("-", "_").replace("`", "``")
    return f"`{clean}`"


def sql_type(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return "INT"
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "DOUBLE"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "DATETIME"
    return "TEXT"


def _render_exponent_form(shortest: Column) -> Column:
    """Python-style text of a number given as Java ``%e`` text with its shortest digits."""
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    sign = F.regexp_extract(shortest, pattern, 1)
    lead = F.regexp_extract(shortest, pattern, 2)
    frac = F.regexp_extract(shortest, pattern, 3)
    exp = F.regexp_extract(shortest, pattern, 4).cast("int")
    digits = F.concat(lead, frac)
    # 10^exp <= |x| < 10^(exp + 1): the integer part has exp + 1 digits.
    padded = F.rpad(digits, F.greatest(exp + 1, F.length(digits)), F.lit("0"))
    rest = F.substr(padded, exp + 2, F.length(padded))
    big_plain = F.concat(sign, F.substr(padded, F.lit(1), exp + 1), F.lit("."),
                         F.when(rest == "", F.lit("0")).otherwise(rest))
    small_plain = F.concat(sign, F.lit("0."),
                           F.lpad(digits, F.length(digits) - exp - 1, F.lit("0")))
    magnitude = F.abs(exp).cast("string")
    sci = F.concat(sign, lead, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
                   F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.length(magnitude) < 2, F.lpad(magnitude, 2, "0")).otherwise(magnitude))
    return (F.when((exp >= 0) & (exp < 16), big_plain)
            .when((exp < 0) & (exp >= -4), small_plain).otherwise(sci))


def double_text(c: Column) -> Column:
    """Shortest round-trip text of a double, always with a decimal point or exponent.

    Spark's cast gives the shortest digits in plain notation, but switches to
    E notation at 1e7 and below 1e-3, where its digits are not always the
    shortest. Those values take the fewest significant digits that read back
    exactly and are written plainly between 1e-4 and 1e16, else as ``1.5e+16``.
    Lambdas bind each intermediate value once instead of repeating it.
    """
    def text_of(x: Column) -> Column:
        shortest = None
        for k in range(17):
            text = F.format_string(f"%.{k}e", x)
            hit = text.cast("double") == x
            shortest = F.when(hit, text) if shortest is None else shortest.when(hit, text)
        cast = x.cast("string")
        return F.when(cast.contains("E"),
                      F.transform(F.array(shortest), _render_exponent_form)[0]).otherwise(cast)

    return F.transform(F.array(c), text_of)[0]


def value_literal(c: Column, dtype: T.DataType) -> Column:
    """SQL literal of a value: NULL, bare numbers, quoted dates and strings."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        text = c.cast("string")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(c.cast("double"))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit(" 00:00:00'"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        text = c.cast("int").cast("string")
    else:
        escaped = F.replace(F.replace(c.cast("string"), F.lit("\\"), F.lit("\\\\")),
                            F.lit("'"), F.lit("''"))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def ddl_statements(schema: T.StructType, table: str, database: str) -> list[str]:
    cols = ", ".join(f"{sql_name(f.name)} {sql_type(f.dataType)}" for f in schema.fields)
    return [f"CREATE DATABASE IF NOT EXISTS {sql_name(database)};",
            f"USE {sql_name(database)};",
            f"CREATE TABLE IF NOT EXISTS {sql_name(table)} ({cols});"]


def insert_statements(df: DataFrame, table: str) -> DataFrame:
    names = ", ".join(sql_name(f.name) for f in df.schema.fields)
    values = [value_literal(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    stmt = F.concat(F.lit(f"INSERT INTO {sql_name(table)} ({names}) VALUES ("),
                    F.concat_ws(", ", *values), F.lit(");"))
    return df.select(F.lit("insert").alias("kind"), stmt.alias("statement"))


def export_sql(df: DataFrame, table: str = "trials", database: str = "clinical_trials") -> DataFrame:
    """All statements as (kind, statement) rows: the three DDL rows first."""
    spark = df.sparkSession
    ddl = spark.createDataFrame([("ddl", s) for s in ddl_statements(df.schema, table, database)],
                                "kind string, statement string")
    return ddl.unionByName(insert_statements(df, table))


def write_sql_script(df: DataFrame, path: str, table: str = "trials",
                     database: str = "clinical_trials") -> tuple[str, str]:
    """Writes the DDL file, then the INSERT files; returns both folders (run DDL first)."""
    spark = df.sparkSession
    ddl_dir = os.path.join(path, "00_ddl")
    insert_dir = os.path.join(path, "01_insert")
    (spark.createDataFrame([(s,) for s in ddl_statements(df.schema, table, database)], "value string")
     .coalesce(1).write.mode("overwrite").text(ddl_dir))
    insert_statements(df, table).select(F.col("statement").alias("value")).write.mode("overwrite").text(insert_dir)
    return ddl_dir, insert_dir
