"""Jobs over raw text lines: word counts, tokenizing and click parsing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.format import format_event
from eventflow.functions.text import java_split, java_trim
from eventflow.operators.aggregates import running_word_count, word_count
from eventflow.sources.sinks import write_csv_table
from eventflow.sources.tables import read_table
from eventflow.sources.text import parse_csv_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_lines")


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    return word_count(_lines(spark, base_dir).select("line"), "line", " ")


BATCH_WORD_COUNT_SQL = """
WITH parts AS (
  SELECT line, string_split(line, ' ') AS p FROM raw_lines
), kept AS (
  SELECT CASE WHEN line = '' THEN [''] ELSE
           p[1:(len(p) - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) - 1, len(p)))]
         END AS toks
  FROM parts
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(toks) AS w FROM kept) GROUP BY w
"""


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per occurrence, the running count of its word along (line_id, pos)."""
    out = running_word_count(_lines(spark, base_dir).select("line_id", "line"))
    return out.select("line_id", "pos", "word", F.col("cnt").cast("bigint"))


RUNNING_SUM_SQL = """
WITH parts AS (
  SELECT line_id, line, string_split(line, ' ') AS p FROM raw_lines
), kept AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] ELSE
           p[1:(len(p) - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) - 1, len(p)))]
         END AS toks
  FROM parts
), occ AS (
  SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM kept
)
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM occ
"""


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma-separated fields of every line, trimmed, with Java split rules."""
    lines = _lines(spark, base_dir)
    return lines.select("line_id", F.posexplode(java_split("line", ",")).alias("p", "tok")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), java_trim("tok").alias("token")
    )


TOKENIZE_SQL = """
WITH parts AS (
  SELECT line_id, line, string_split(line, ',') AS p FROM raw_lines
), kept AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] ELSE
           p[1:(len(p) - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) - 1, len(p)))]
         END AS toks
  FROM parts
)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos,
       regexp_replace(unnest(toks), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS token
FROM kept
"""


def _parsed_fields(line: Column) -> Column:
    # Split at commas when the line holds one, else at single spaces.
    return F.when(F.instr(line, ",") > 0, java_split(line, ",")).otherwise(java_split(line, " "))


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``ok``, ``user_id``, ``url``, ``ts_ms``; never fails.

    Fields are trimmed of characters at or below U+0020; a line parses when
    it has at least three fields, the first two are non-empty and the third
    is an optionally signed decimal integer that fits 64 bits.
    """
    f = _parsed_fields(F.col("line"))
    f1, f2, f3 = (java_trim(F.get(f, i)) for i in range(3))
    numeric = f3.rlike(r"^-?[0-9]+$")
    ts = F.when(numeric, f3.try_cast("bigint"))
    ok = (F.size(f) >= 3) & (F.length(f1) > 0) & (F.length(f2) > 0) & numeric & ts.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(
        "*",
        ok.alias("ok"),
        F.when(ok, f1).alias("user_id"),
        F.when(ok, f2).alias("url"),
        F.when(ok, ts).alias("ts_ms"),
    )


def parse_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its parse: typed click fields, or ``ok = false``."""
    parsed = parse_clicks(_lines(spark, base_dir))
    return parsed.select("line_id", "source", "ok", "user_id", "url", "ts_ms")


PARSE_CLICK_LINES_SQL = """
WITH parts AS (
  SELECT line_id, source, line,
         CASE WHEN strpos(line, ',') > 0 THEN string_split(line, ',') ELSE string_split(line, ' ') END AS p
  FROM raw_lines
), kept AS (
  SELECT line_id, source, CASE WHEN line = '' THEN [''] ELSE
           p[1:(len(p) - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) - 1, len(p)))]
         END AS f
  FROM parts
), trimmed AS (
  SELECT line_id, source, len(f) AS n,
         regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f1,
         regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f2,
         regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
  FROM kept
), judged AS (
  SELECT *, coalesce(n >= 3 AND length(f1) > 0 AND length(f2) > 0
                     AND regexp_full_match(f3, '-?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL, false) AS ok
  FROM trimmed
)
SELECT line_id, source, ok,
       CASE WHEN ok THEN f1 END AS user_id,
       CASE WHEN ok THEN f2 END AS url,
       CASE WHEN ok THEN TRY_CAST(f3 AS BIGINT) END AS ts_ms
FROM judged
"""


def click_csv_filter_copy(spark: SparkSession, base_dir: str, user: str = "u_bot_4471") -> DataFrame:
    """Lines read as a typed headerless CSV table; one user's ``(url, user_id)``.

    The observed metrics ``click_csv_filter_copy`` count all lines and the malformed ones.
    """
    return _csv_copy(spark, base_dir, user, "click_csv_filter_copy")


def _csv_copy(spark: SparkSession, base_dir: str, user: str, observation: str | Observation) -> DataFrame:
    table = parse_csv_lines(_lines(spark, base_dir), "line", ["user_id", "url", "ts_ms"], ["string", "string", "bigint"])
    counted = table.observe(observation, F.count("*").alias("lines"), F.count_if(~F.col("_valid")).alias("malformed"))
    return counted.where(F.col("_valid") & (F.col("user_id") == F.lit(user))).select("url", "user_id")


def write_click_csv_copy(spark: SparkSession, base_dir: str, path: str, user: str = "u_bot_4471") -> dict[str, int]:
    """Write one user's clicks as a headerless CSV table; returns how many ``lines`` were read and ``malformed``."""
    seen = Observation()
    write_csv_table(_csv_copy(spark, base_dir, user, seen), path, "errorifexists")
    return seen.get


CLICK_CSV_FILTER_COPY_SQL = """
WITH f AS (SELECT string_split(line, ',') AS p FROM raw_lines)
SELECT p[2] AS url, p[1] AS user_id FROM f
WHERE len(p) = 3 AND regexp_full_match(trim(p[3], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(p[3], ' ') AS BIGINT) IS NOT NULL AND p[1] = 'u_bot_4471'
"""


def click_topic_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lines rendered as event strings, one message per good line.

    The observed metrics ``click_topic_etl`` count all lines and those that fail to parse.
    """
    return click_messages(_lines(spark, base_dir), "click_topic_etl")


def click_messages(lines: DataFrame, observation: str | Observation) -> DataFrame:
    """``line_id, value``: the message of each line that parses."""
    parsed = parse_clicks(lines).observe(observation, F.count("*").alias("lines"), F.count_if(~F.col("ok")).alias("failed"))
    return parsed.where("ok").select("line_id", format_event("user_id", "url", "ts_ms").alias("value"))


def publish_click_messages(spark: SparkSession, base_dir: str, publish: Callable[[DataFrame], None]) -> dict[str, int]:
    """Hand the messages to ``publish``, such as ``kafka.write_topic`` with its servers and topic.

    Messages have no key.  Returns how many ``lines`` were read and ``failed`` to parse.
    """
    seen = Observation()
    publish(click_messages(_lines(spark, base_dir), seen).select("value"))
    return seen.get
