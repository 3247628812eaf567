"""Text and CSV sources (batch and streaming) with declared schemas.

Nothing is inferred: every reader takes its schema up front, so a malformed
line becomes a flagged row instead of a changed schema or a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: column ``value``."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("text").load(path)


def read_csv_table(
    spark: SparkSession, path: str, schema: str, streaming: bool = False, keep_spaces: bool = True
) -> DataFrame:
    """Headerless CSV files as a typed table with a declared schema.

    Malformed records land in ``_corrupt_record`` rather than failing the
    job; string fields keep their spaces unless ``keep_spaces`` is false.
    """
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(schema + ", _corrupt_record STRING")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", str(not keep_spaces).lower())
        .option("ignoreTrailingWhiteSpace", str(not keep_spaces).lower())
        .format("csv")
        .load(path)
    )


def parse_csv_lines(lines: DataFrame, line_col: str, names: list[str], types: list[str]) -> DataFrame:
    """Parse unquoted comma-separated lines strictly against declared columns.

    A record is valid when it has exactly ``len(names)`` fields and every
    non-string field, without surrounding spaces, parses as its type.
    String fields keep their spaces.  Adds the columns and ``_valid``.
    """
    parts = F.split(F.col(line_col), ",", -1)
    valid = F.size(parts) == len(names)
    cols = []
    for i, (name, typ) in enumerate(zip(names, types)):
        raw = F.get(parts, i)
        if typ == "string":
            cols.append(F.when(valid, raw).alias(name))
        else:
            text = F.regexp_replace(raw, r"^ +| +$", "")
            if typ in ("bigint", "int", "long", "integer"):
                text_ok = text.rlike(r"^[+-]?[0-9]+$")
            else:
                text_ok = F.lit(True)
            value = F.when(text_ok, text.try_cast(typ))
            valid = valid & F.coalesce(value.isNotNull(), F.lit(False))
            cols.append(value.alias(name))
    out = lines.select("*", *cols).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    for name, typ in zip(names, types):
        out = out.withColumn(name, F.when(F.col("_valid"), F.col(name)))
    return out
