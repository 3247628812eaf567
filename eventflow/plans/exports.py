"""Export jobs: the rows each external write carries, and the writes.

Each job returns the exact payload; the ``write_*`` function beside it puts that
into the store.  Writing the same clicks again changes no store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.format import format_event
from eventflow.plans._common import clicks
from eventflow.sources import sinks
from eventflow.sources.sinks import ClientFactory, assign_batches


def clicks_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``(user_id, url)`` rows one run appends to the database table."""
    return clicks(spark, base_dir).select("user_id", "url")


def write_clicks_to_database(spark: SparkSession, base_dir: str, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append every click to a database table, keyed by ``seq`` so that a repeated run adds nothing."""
    sinks.append_jdbc_once(clicks(spark, base_dir).select("seq", "user_id", "url"), url, table, "seq", properties)


CLICKS_TO_DATABASE_SQL = "SELECT user_id, url FROM click_log"


def last_urls_of(rows: DataFrame) -> DataFrame:
    """``user_id, url, last_seq`` of each user's last-arriving click.

    ``max`` of ``(arrival_ms, seq, url)`` aggregates partially per task, so
    the crawler's clicks never meet in one task.
    """
    last = F.max(F.struct("arrival_ms", "seq", "url"))
    out = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(last.alias("l"))
    return out.select("user_id", F.col("l.url").alias("url"), F.col("l.seq").alias("last_seq"))


def last_url_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the url of the last-arriving click: the final state of the hash."""
    return last_urls_of(clicks(spark, base_dir))


def write_last_urls(spark: SparkSession, base_dir: str, make_client: ClientFactory) -> None:
    """Set each user's field of the hash to their last url, or remove it where that url is null."""
    sinks.upsert_key_value(last_url_per_user(spark, base_dir), "user_id", "url", make_client)


LAST_URL_PER_USER_SQL = """
SELECT user_id, l.u AS url, l.s AS last_seq FROM (
  SELECT user_id, arg_max({'u': url, 's': seq}, (arrival_ms, seq)) AS l
  FROM click_log WHERE user_id IS NOT NULL GROUP BY user_id)
"""


def documents_of(rows: DataFrame) -> DataFrame:
    """``doc_id, doc`` of each click that has a user."""
    named = rows.where(F.col("user_id").isNotNull())
    return named.select(F.col("seq").alias("doc_id"), F.to_json(F.create_map("user_id", "url")).alias("doc"))


def index_click_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One search document per click: ``{user: url}`` under the click's seq."""
    return documents_of(clicks(spark, base_dir))


def write_click_documents(spark: SparkSession, base_dir: str, make_client: ClientFactory) -> None:
    """Index every click's document under its ``seq``."""
    sinks.index_documents(index_click_documents(spark, base_dir), "doc_id", "doc", make_client)


def cells_of(rows: DataFrame) -> DataFrame:
    """One cell per distinct pair of user and url."""
    named = rows.where(F.col("user_id").isNotNull() & F.col("url").isNotNull())
    cells = named.select(F.col("user_id").alias("row_key"), F.col("url").alias("qualifier")).distinct()
    return cells.select("row_key", F.lit("info").alias("family"), "qualifier", F.lit("1").alias("value"))


def click_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-column cells: row key user, family ``info``, qualifier url, value ``1``."""
    return cells_of(clicks(spark, base_dir))


def write_click_cells(spark: SparkSession, base_dir: str, make_client: ClientFactory) -> None:
    """Put every click's cell into the wide-column table."""
    sinks.put_cells(click_cells(spark, base_dir), make_client)


CLICK_CELLS_SQL = """
SELECT DISTINCT user_id AS row_key, 'info' AS family, url AS qualifier, '1' AS value
FROM click_log WHERE user_id IS NOT NULL AND url IS NOT NULL
"""


def _whole_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).select("seq", "user_id", "url", "ts_ms", "arrival_ms")


def buffered_click_export(spark: SparkSession, base_dir: str, batch_size: int = 10) -> DataFrame:
    """Every click with the id of the ten-row chunk it is handed over in."""
    return assign_batches(_whole_clicks(spark, base_dir), batch_size)


def write_buffered_clicks(spark: SparkSession, base_dir: str, make_client: ClientFactory, batch_size: int = 10) -> None:
    """Hand every click to an external writer in chunks of ``batch_size``."""
    sinks.write_batched(_whole_clicks(spark, base_dir), make_client, batch_size)


def rolling_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click as the text line written to the rolling files."""
    return clicks(spark, base_dir).select(format_event("user_id", "url", "ts_ms").alias("line"))


def write_click_text(spark: SparkSession, base_dir: str, path: str, max_file_bytes: int = 1 << 30) -> None:
    """Write every click's line into UTF-8 files of at most ``max_file_bytes`` under one folder."""
    sinks.write_text_rolling(rolling_text_export(spark, base_dir), path, max_file_bytes)
