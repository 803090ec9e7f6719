"""Bronze and silver jobs: typing, validation, deduplication and silver state.

Silver holds one row per (InvoiceNo, StockCode), keys compared exactly and a
NULL StockCode counting as one value.  When several rows compete for a key,
the highest commit version wins, then the latest InvoiceDate, then the
greatest Description, Quantity, UnitPrice, CustomerID and Country, NULL
always losing.  Deletes and pre-images in a feed are ignored, so a line
removed upstream stays in silver.

Each public function taking ``(spark, data_dir)`` reads the named Parquet
tables under ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions.typing import (
    decimal_from_text, integer_from_text, mdy_timestamp_from_text, plain_price_text, timestamp_from_text, trimmed, uniform_text,
)
from changeflow.operators.changes import (
    UPSERT_TYPES, changes_from, diff_changes, drop_change_metadata, keep_upserts, latest_per_key,
    next_cursor, overwrite_changes, upsert,
)
from changeflow.operators.dedupe import keep_greatest
from changeflow.operators.joins import keyed_join
from changeflow.operators.sequence import materialized
from changeflow.plans.incremental import incremental_run
from changeflow.sources.tables import Warehouse, work_root

KEY = ["InvoiceNo", "StockCode"]
PREFER = ["InvoiceDate", "Description", "Quantity", "UnitPrice", "CustomerID", "Country"]
TYPED = ["Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# -- typing --------------------------------------------------------------------


def typed_columns(month_day_year: bool = False) -> dict:
    """Silver-typed expressions for the four typed bronze columns."""
    return {
        "Quantity": integer_from_text("Quantity", "int"),
        "InvoiceDate": timestamp_from_text("InvoiceDate", month_day_year),
        "UnitPrice": decimal_from_text("UnitPrice"),
        "CustomerID": integer_from_text("CustomerID", "bigint"),
    }


def type_lines(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast landed string lines to silver types, dropping lines without an InvoiceNo.

    Key and text columns stay exactly as landed; bad numbers and dates become
    NULL.  Columns in ``keep`` (such as feed metadata) are carried along.
    """
    exprs = typed_columns()
    return (bronze.where(F.col("InvoiceNo").isNotNull())
            .select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in schemas.BRONZE_COLUMNS],
                    *keep))


def dedupe_lines(typed: DataFrame) -> DataFrame:
    """One row per (InvoiceNo, StockCode) by the silver preference order."""
    return keep_greatest(typed, KEY, PREFER)


def silver_state(feed: DataFrame) -> DataFrame:
    """Silver rows from a silver change feed: the newest surviving row per key."""
    return latest_per_key(feed, KEY, PREFER).select(*schemas.SILVER_COLUMNS)


def clean_bronze_changes(bronze_feed: DataFrame) -> DataFrame:
    """Bronze feed rows to silver rows: upserts only, typed, keyed, newest version first."""
    typed = type_lines(keep_upserts(bronze_feed), keep=("_change_type", "_commit_version",
                                                        "_commit_timestamp"))
    return silver_state(typed)


def bad_line_columns() -> F.Column:
    """Names of a landed line's failing columns, InvoiceNo first, then schema order."""
    exprs = typed_columns()
    checks = [F.when(F.col("InvoiceNo").isNull(), F.lit("InvoiceNo"))]
    for c in TYPED:
        checks.append(F.when(F.col(c).isNotNull() & exprs[c].isNull(), F.lit(c)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_bad_lines(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad rows with their ``bad_columns``, good rows) of a landed table."""
    tagged = bronze.withColumn("bad_columns", bad_line_columns())
    bad = tagged.where(F.size("bad_columns") > 0)
    good = tagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    return bad, good


# -- queries over the landed lines ---------------------------------------------


def type_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines cast to silver types, lines without an invoice number dropped."""
    return type_lines(read(spark, data_dir, "bronze_lines"))


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its parsed time (ISO, then M/D/YY H:MM) and row count."""
    lines = read(spark, data_dir, "bronze_lines").where(F.col("InvoiceDate").isNotNull())
    counted = lines.groupBy(F.col("InvoiceDate").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", timestamp_from_text("raw", month_day_year=True).alias("parsed"), "rows")


def dedupe_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed lines reduced to one deterministic row per invoice and stock code."""
    return dedupe_lines(type_lines(read(spark, data_dir, "bronze_lines")))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Set aside landed lines with a missing key or untypable values, naming the failures.

    Bad rows are written to their own ``quarantine`` table and only good rows
    are typed into ``typed_lines``; both are published together.  Returns the
    published quarantine table.
    """
    wh = Warehouse(spark, out_root or work_root(spark))
    bad, good = split_bad_lines(read(spark, data_dir, "bronze_lines"))
    wh.publish(tables={"quarantine": bad, "typed_lines": type_lines(good)})
    return wh.table("quarantine")


def raw_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed column: NULL, blank, padded, failed-typing and distinct value counts."""
    lines = read(spark, data_dir, "bronze_lines")
    exprs = typed_columns()
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in schemas.BRONZE_COLUMNS:
        v = F.col(c)
        failed = F.count(F.when(v.isNotNull() & exprs[c].isNull(), 1)) if c in exprs else F.lit(0)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(trimmed(v) == "", 1)).alias(f"{c}__blank"),
            F.count(F.when(trimmed(v) != v, 1)).alias(f"{c}__padded"),
            failed.cast("long").alias(f"{c}__failed"),
        ]
    # Exact distinct counts come from one pass over (column, value) pairs,
    # reduced map-side, rather than eight separate distinct aggregations.
    pairs = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in schemas.BRONZE_COLUMNS])).alias("p")).select("p.*")
    distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    stats = lines.agg(*aggs)
    rows = stats.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("total_rows"),
            F.col(f"{c}__null").alias("null_rows"),
            F.col(f"{c}__blank").alias("blank_rows"),
            F.col(f"{c}__padded").alias("padded_rows"),
            F.col(f"{c}__failed").alias("failed_rows"),
        ) for c in schemas.BRONZE_COLUMNS])).alias("r")).select("r.*")
    names = spark.createDataFrame([(c,) for c in schemas.BRONZE_COLUMNS], "column_name string")
    distinct = names.join(distinct, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
    return rows.join(F.broadcast(distinct), "column_name").select(
        "column_name", "total_rows", "null_rows", "blank_rows", "padded_rows", "failed_rows",
        "distinct_values")


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines occurring more than once (NULL equal to NULL), with their copy counts."""
    lines = read(spark, data_dir, "bronze_lines")
    return (lines.groupBy(*schemas.BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# -- queries over the change feeds ---------------------------------------------


def line_fates(bronze_feed: DataFrame) -> DataFrame:
    """What became of a bronze feed's rows, counted per (InvoiceNo, StockCode, _commit_version).

    ``ignored_rows`` are deletes and pre-images, ``keyless_rows`` lack an
    InvoiceNo, one row of a line's newest version is among ``surviving_rows``,
    and ``superseded_rows`` lost to it.  Every row is in exactly one column.
    """
    upsert_row = F.coalesce(F.col("_change_type").isin(*UPSERT_TYPES), F.lit(False))
    counts = bronze_feed.groupBy(*KEY, "_commit_version").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count(F.when(upsert_row, 1)).alias("_offered"))
    offered, keyed = F.col("_offered"), F.col("InvoiceNo").isNotNull()
    # A line has one row per version here, so these windows stay small.
    newest = F.max(F.when(offered > 0, F.col("_commit_version"))).over(Window.partitionBy(*KEY))
    survives = F.when(keyed & (offered > 0) & (F.col("_commit_version") == newest), 1).otherwise(0).cast("long")
    return counts.withColumn("surviving_rows", survives).select(
        *KEY, "_commit_version", "feed_rows", (F.col("feed_rows") - offered).alias("ignored_rows"),
        F.when(keyed, 0).otherwise(offered).alias("keyless_rows"),
        F.when(keyed, offered - F.col("surviving_rows")).otherwise(0).alias("superseded_rows"), "surviving_rows")


def bronze_to_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze commit, how many of its rows were ignored, keyless, superseded or reached silver."""
    fates = line_fates(read(spark, data_dir, "bronze_feed"))
    return fates.groupBy("_commit_version").agg(*[F.sum(c).alias(c) for c in (
        "feed_rows", "ignored_rows", "keyless_rows", "superseded_rows", "surviving_rows")])


def feed_upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze feed inserts and post-images without the feed columns, repeats kept."""
    return drop_change_metadata(keep_upserts(read(spark, data_dir, "bronze_feed")))


def read_feed_from_version(spark: SparkSession, data_dir: str, starting_version: int = 9) -> DataFrame:
    """Every silver change from ``starting_version`` on, inclusive, unchanged."""
    return changes_from(read(spark, data_dir, "silver_feed"), starting_version)


def feed_next_cursor(spark: SparkSession, data_dir: str, cursor: int = 5) -> DataFrame:
    """Next unread silver version after reading from ``cursor``, and the rows read."""
    return next_cursor(read(spark, data_dir, "silver_feed"), cursor)


def feed_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze commit and change type: time, rows, distinct invoices, NULL-invoice rows."""
    feed = read(spark, data_dir, "bronze_feed")
    # Invoices are made distinct per (version, type) first, so the count never
    # holds a whole version's invoice set in one aggregation buffer.
    per_invoice = (feed.groupBy("_commit_version", "_change_type", "InvoiceNo")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.max("_commit_timestamp").alias("_at")))
    return per_invoice.groupBy("_commit_version", "_change_type").agg(
        F.max("_at").alias("commit_time"),
        F.sum("_rows").cast("long").alias("row_count"),
        F.count("InvoiceNo").alias("invoice_count"),
        F.coalesce(F.sum(F.when(F.col("InvoiceNo").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("null_invoice_rows"),
    )


def merge_feed_into_table(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Silver state by merging the feed from ``version`` on into the state before it.

    The target is the state of versions below ``version``; later changes are
    reduced per key and upserted (matched rows replaced whole).  The result is
    the same for every ``version``.
    """
    feed = read(spark, data_dir, "silver_feed")
    target = silver_state(feed.where(F.col("_commit_version") < version)) if version > 0 else None
    batch = silver_state(changes_from(feed, version))
    return upsert(target, batch, KEY, null_safe=True, check_keys=False)


def silver_as_of_version(spark: SparkSession, data_dir: str, version: int = 5) -> DataFrame:
    """Silver as it stood after commit ``version``: later versions have no influence."""
    feed = read(spark, data_dir, "silver_feed")
    return silver_state(feed.where(F.col("_commit_version") <= version))


def silver_version_diff(spark: SparkSession, data_dir: str, old_version: int = 5,
                        new_version: int = 11) -> DataFrame:
    """Keyed changes between silver at two versions: inserts and update images."""
    feed = read(spark, data_dir, "silver_feed")
    old = silver_state(feed.where(F.col("_commit_version") <= old_version))
    new = silver_state(feed.where(F.col("_commit_version") <= new_version))
    return diff_changes(old, new, KEY, new_version, dt.datetime(1970, 1, 1)).drop(
        "_commit_version", "_commit_timestamp")


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver changes committed after a newer event of the same lead was already committed.

    The latest date seen per (lead, version) is pre-aggregated, turned into a
    running maximum over earlier versions (a lead has one row per version, so
    that window is small), and joined back.
    """
    ups = keep_upserts(read(spark, data_dir, "silver_feed"))
    per_version = ups.groupBy("InvoiceNo", "_commit_version").agg(F.max("InvoiceDate").alias("_vmax"))
    w = (Window.partitionBy("InvoiceNo").orderBy("_commit_version")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = per_version.select("InvoiceNo", "_commit_version", F.max("_vmax").over(w).alias("seen_max_date"))
    rows = ups.where(F.col("InvoiceDate").isNotNull()).select(
        "InvoiceNo", "StockCode", "InvoiceDate", "_commit_version")
    joined = keyed_join(rows, seen, ["InvoiceNo", "_commit_version"], "inner")
    late = joined.where(F.col("seen_max_date") > F.col("InvoiceDate"))
    return late.select(
        "InvoiceNo", "StockCode", "InvoiceDate", "_commit_version", "seen_max_date",
        F.expr("timestampdiff(SECOND, InvoiceDate, seen_max_date)").alias("late_seconds"),
    )


# -- jobs that write silver ----------------------------------------------------


def build_silver(spark: SparkSession, bronze_feed: DataFrame, silver: Warehouse,
                 at: dt.datetime | str | None = None, keyed: bool = False) -> dict:
    """Rebuild silver from the whole bronze feed and append the write to silver's feed.

    The silver feed records the rewrite as one version: the previous rows as
    deletes and the new rows as inserts, or with ``keyed`` only the lines that
    differ.  Table and feed version publish together.
    """
    rows = clean_bronze_changes(changes_from(bronze_feed, 0))
    version = silver.next_feed_version("silver")
    stamp = at or dt.datetime.now().replace(microsecond=0)
    old = silver.table("silver")

    def change(written: dict) -> DataFrame:
        if keyed and old is not None:
            return diff_changes(old, written["silver"], KEY, version, stamp)
        return overwrite_changes(old, written["silver"], version, stamp)

    return silver.publish(tables={"silver": rows}, feeds={"silver": (change, [version])})


def silver_from_bronze_feed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean, type and deduplicate the whole bronze feed into a published silver table."""
    wh = Warehouse(spark, out_root or work_root(spark))
    build_silver(spark, read(spark, data_dir, "bronze_feed"), wh)
    return wh.table("silver")


def conform_lines(bronze: DataFrame) -> DataFrame:
    """Landed lines with one spelling for each key and country, and with dates and prices that silver can type.

    Invoice numbers, stock codes and countries lose surrounding white space and
    lower case, month/day/year dates become ISO dates, and prices lose currency
    signs and decimal commas.  What can't be read stays as it is.
    """
    return bronze.withColumns({
        **{c: uniform_text(c) for c in (*KEY, "Country")},
        "InvoiceDate": F.coalesce(mdy_timestamp_from_text("InvoiceDate").cast("string"), "InvoiceDate"),
        "UnitPrice": plain_price_text("UnitPrice"),
    })


def silver_conformed_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """A published silver table in which one invoice is never two leads and readable dates and prices aren't lost."""
    wh = Warehouse(spark, out_root or work_root(spark))
    build_silver(spark, conform_lines(read(spark, data_dir, "bronze_feed")), wh)
    return wh.table("silver")


def silver_live_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The silver table without the invoice lines that were deleted upstream, published as its own table.

    A line is deleted when a delete is newer than all of its inserts and
    post-images.  Replacing a whole table records a delete and an insert in one
    version, which leaves the line live.
    """
    wh = Warehouse(spark, out_root or work_root(spark))
    feed = read(spark, data_dir, "bronze_feed")
    changes = feed.where("InvoiceNo is not null and _change_type in ('insert', 'update_postimage', 'delete')")
    kind, version = F.col("_change_type") == "delete", F.col("_commit_version")
    deleted = (changes.groupBy(*KEY).agg(F.max(F.when(kind, version)).alias("gone"), F.max(F.when(~kind, version)).alias("there"))
               .where("gone > there").select(*[F.col(k).alias(f"_{k}") for k in KEY]))
    silver = dedupe_lines(clean_bronze_changes(feed))
    same = F.col(KEY[0]).eqNullSafe(F.col(f"_{KEY[0]}")) & F.col(KEY[1]).eqNullSafe(F.col(f"_{KEY[1]}"))
    wh.publish({"silver_live": silver.join(deleted, same, "left_anti")})
    return wh.table("silver_live")


def upsert_silver_batch(spark: SparkSession, bronze_feed: DataFrame, silver: Warehouse,
                        until_version: int | None = None,
                        at: dt.datetime | str | None = None) -> dict | None:
    """One incremental silver run: changes since the cursor, cleaned, upserted, published.

    Returns the commit, or None when there is nothing new (nothing is written).
    The silver feed gets the keyed changes of the upsert as one version, and
    the new cursor is published with the table.
    """
    version = silver.next_feed_version("silver")
    stamp = at or dt.datetime.now().replace(microsecond=0)

    def step(batch_feed: DataFrame, new_cursor: int) -> tuple[dict, dict]:
        batch = materialized(clean_bronze_changes(batch_feed))
        old = silver.table("silver", schemas.SILVER)
        new = upsert(old, batch, KEY, null_safe=True, check_keys=False)

        def change(written: dict) -> DataFrame:
            if old is None:
                return overwrite_changes(None, written["silver"], version, stamp)
            touched_old = old.join(batch.select(*KEY), [old[k].eqNullSafe(batch[k]) for k in KEY],
                                   "left_semi")
            return diff_changes(touched_old, batch, KEY, version, stamp)

        return {"silver": new}, {"silver": (change, [version])}

    return incremental_run(silver, bronze_feed, step, until_version)


def silver_incremental_upsert(spark: SparkSession, data_dir: str, runs: tuple[int, ...] = (3, 10, 11),
                              out_root: str | None = None) -> DataFrame:
    """Keep silver current run by run; each run ends at the given bronze version.

    The default split is versions 0-3, 4-10 and 11; any split gives the same
    table as a full rebuild, and a repeated run changes nothing.
    """
    wh = Warehouse(spark, out_root or work_root(spark))
    feed = read(spark, data_dir, "bronze_feed")
    for until in runs:
        upsert_silver_batch(spark, feed, wh, until_version=until)
    upsert_silver_batch(spark, feed, wh)
    return wh.table("silver")


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------
# Each constant states a query's result independently of the Spark plan; the
# tests run it in DuckDB over the same tables and compare.

_SQL_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_SQL_INT = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def _sql_integer(c: str, type_name: str) -> str:
    t = _SQL_TRIM.format(c=c)
    return (f"CASE WHEN regexp_matches({t}, '{_SQL_INT}') "
            f"THEN TRY_CAST(regexp_extract({t}, '{_SQL_INT}', 1) AS {type_name}) END")


def _sql_decimal(c: str) -> str:
    t = _SQL_TRIM.format(c=c)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _sql_timestamp(c: str) -> str:
    t = _SQL_TRIM.format(c=c)
    return (f"CASE WHEN regexp_matches({t}, "
            f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?$') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")


# Typed bronze lines: the typing rules as SQL expressions.
TYPED_LINES_SQL_CTE = f"""
typed_lines AS (
  SELECT InvoiceNo, StockCode, Description,
    {_sql_integer("Quantity", "INTEGER")} AS Quantity,
    {_sql_timestamp("InvoiceDate")} AS InvoiceDate,
    {_sql_decimal("UnitPrice")} AS UnitPrice,
    {_sql_integer("CustomerID", "BIGINT")} AS CustomerID,
    Country
  FROM bronze_lines WHERE InvoiceNo IS NOT NULL)
"""

# Silver state: newest upsert row per (InvoiceNo, StockCode) of the silver feed.
SILVER_STATE_SQL_CTE = """
silver_state AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM (SELECT *, row_number() OVER (
          PARTITION BY InvoiceNo, StockCode
          ORDER BY _commit_version DESC, InvoiceDate DESC NULLS LAST, Description DESC NULLS LAST,
                   Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST, CustomerID DESC NULLS LAST,
                   Country DESC NULLS LAST) AS _rn
        FROM silver_feed WHERE _change_type IN ('insert', 'update_postimage'))
  WHERE _rn = 1)
"""

# Lead events of the silver state.
LEAD_EVENTS_SQL_CTE = SILVER_STATE_SQL_CTE + """,
lead_events AS (
  SELECT InvoiceNo AS LeadID, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         CASE WHEN Quantity > 5 THEN 'QUALIFIED' ELSE 'NEW' END AS Status,
         InvoiceDate AS StatusChangeDate,
         'Agent-' || CAST(CustomerID % 3 AS VARCHAR) AS AssignedAgent,
         InvoiceDate AS AssignmentDate, CAST(1 AS INTEGER) AS Calls, CAST(1 AS INTEGER) AS Chats
  FROM silver_state)
"""

SILVER_STATE_SQL = "WITH " + SILVER_STATE_SQL_CTE + " SELECT * FROM silver_state"

TYPED_BRONZE_LINES_SQL = "WITH " + TYPED_LINES_SQL_CTE + " SELECT * FROM typed_lines"

DEDUPED_INVOICE_LINES_SQL = "WITH " + TYPED_LINES_SQL_CTE + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM (SELECT *, row_number() OVER (
        PARTITION BY InvoiceNo, StockCode
        ORDER BY InvoiceDate DESC NULLS LAST, Description DESC NULLS LAST, Quantity DESC NULLS LAST,
                 UnitPrice DESC NULLS LAST, CustomerID DESC NULLS LAST, Country DESC NULLS LAST) AS _rn
      FROM typed_lines)
WHERE _rn = 1
"""

PARSED_INVOICE_DATES_SQL = r"""
WITH raw AS (
  SELECT InvoiceDate AS raw, count(*) AS rows,
         regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g') AS t
  FROM bronze_lines WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceDate)
SELECT raw,
  COALESCE(
    CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$')
         THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END,
    CASE WHEN regexp_matches(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$')
         THEN TRY_CAST('20' || regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3)
              || '-' || lpad(regexp_extract(t, '^([0-9]{1,2})/', 1), 2, '0')
              || '-' || lpad(regexp_extract(t, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0')
              || ' ' || lpad(regexp_extract(t, ' ([0-9]{1,2}):', 1), 2, '0')
              || ':' || regexp_extract(t, ':([0-9]{2})$', 1) || ':00' AS TIMESTAMP) END) AS parsed,
  rows
FROM raw
"""

QUARANTINED_LINES_SQL = f"""
WITH flagged AS (
  SELECT *, list_filter([
    CASE WHEN InvoiceNo IS NULL THEN 'InvoiceNo' END,
    CASE WHEN Quantity IS NOT NULL AND ({_sql_integer("Quantity", "INTEGER")}) IS NULL THEN 'Quantity' END,
    CASE WHEN InvoiceDate IS NOT NULL AND ({_sql_timestamp("InvoiceDate")}) IS NULL THEN 'InvoiceDate' END,
    CASE WHEN UnitPrice IS NOT NULL AND ({_sql_decimal("UnitPrice")}) IS NULL THEN 'UnitPrice' END,
    CASE WHEN CustomerID IS NOT NULL AND ({_sql_integer("CustomerID", "BIGINT")}) IS NULL THEN 'CustomerID' END
  ], lambda x: x IS NOT NULL) AS bad_columns
  FROM bronze_lines)
SELECT * FROM flagged WHERE len(bad_columns) > 0
"""

RAW_LINE_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {_SQL_TRIM.format(c=c)} = '') AS blank_rows,
       count(*) FILTER (WHERE {_SQL_TRIM.format(c=c)} <> {c}) AS padded_rows,
       {f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({e}) IS NULL)" if e else "CAST(0 AS BIGINT)"} AS failed_rows,
       count(DISTINCT {c}) AS distinct_values
FROM bronze_lines"""
    for c, e in [("InvoiceNo", None), ("StockCode", None), ("Description", None),
                 ("Quantity", _sql_integer("Quantity", "INTEGER")),
                 ("InvoiceDate", _sql_timestamp("InvoiceDate")),
                 ("UnitPrice", _sql_decimal("UnitPrice")),
                 ("CustomerID", _sql_integer("CustomerID", "BIGINT")), ("Country", None)])

DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS copies
FROM bronze_lines
GROUP BY ALL
HAVING count(*) > 1
"""

FEED_UPSERT_ROWS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM bronze_feed WHERE _change_type IN ('insert', 'update_postimage')
"""

FEED_FROM_VERSION_SQL = "SELECT * FROM silver_feed WHERE _commit_version >= 9"

NEXT_CURSOR_SQL = """
SELECT COALESCE(max(_commit_version) + 1, 5) AS next_version, count(*) AS rows_read
FROM silver_feed WHERE _commit_version >= 5
"""

FEED_CHANGE_SUMMARY_SQL = """
SELECT _commit_version, _change_type, max(_commit_timestamp) AS commit_time, count(*) AS row_count,
       count(DISTINCT InvoiceNo) AS invoice_count,
       CAST(count(*) FILTER (WHERE InvoiceNo IS NULL) AS BIGINT) AS null_invoice_rows
FROM bronze_feed GROUP BY _commit_version, _change_type
"""

SILVER_AS_OF_VERSION_SQL = SILVER_STATE_SQL.replace(
    "WHERE _change_type IN ('insert', 'update_postimage')",
    "WHERE _change_type IN ('insert', 'update_postimage') AND _commit_version <= 5")

_SILVER_COLS = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

SILVER_VERSION_DIFF_SQL = """
WITH old AS (""" + SILVER_AS_OF_VERSION_SQL + """),
new AS (""" + SILVER_STATE_SQL.replace(
    "WHERE _change_type IN ('insert', 'update_postimage')",
    "WHERE _change_type IN ('insert', 'update_postimage') AND _commit_version <= 11") + """),
j AS (SELECT o.InvoiceNo AS o_key, n.InvoiceNo AS n_key,
             struct_pack(""" + ", ".join(f"{c} := o.{c}" for c in _SILVER_COLS.split(", ")) + """) AS o,
             struct_pack(""" + ", ".join(f"{c} := n.{c}" for c in _SILVER_COLS.split(", ")) + """) AS n
      FROM old o FULL OUTER JOIN new n
      ON o.InvoiceNo = n.InvoiceNo AND o.StockCode IS NOT DISTINCT FROM n.StockCode)
SELECT UNNEST(n), 'insert' AS _change_type FROM j WHERE o_key IS NULL
UNION ALL SELECT UNNEST(o), 'delete' FROM j WHERE n_key IS NULL
UNION ALL SELECT UNNEST(o), 'update_preimage' FROM j
  WHERE o_key IS NOT NULL AND n_key IS NOT NULL AND o IS DISTINCT FROM n
UNION ALL SELECT UNNEST(n), 'update_postimage' FROM j
  WHERE o_key IS NOT NULL AND n_key IS NOT NULL AND o IS DISTINCT FROM n
"""

LATE_LINES_SQL = """
WITH ups AS (SELECT * FROM silver_feed WHERE _change_type IN ('insert', 'update_postimage'))
SELECT r.InvoiceNo, r.StockCode, r.InvoiceDate, r._commit_version, s.seen_max_date,
       CAST(trunc((epoch_us(s.seen_max_date) - epoch_us(r.InvoiceDate)) / 1000000.0) AS BIGINT) AS late_seconds
FROM ups r
JOIN LATERAL (SELECT max(p.InvoiceDate) AS seen_max_date FROM ups p
              WHERE p.InvoiceNo = r.InvoiceNo AND p._commit_version < r._commit_version) s ON TRUE
WHERE r.InvoiceDate IS NOT NULL AND s.seen_max_date > r.InvoiceDate
"""

# Silver built from the bronze feed: upserts typed, keyed, newest version first.
SILVER_FROM_BRONZE_FEED_SQL = "WITH " + TYPED_LINES_SQL_CTE.replace(
    "    Country\n  FROM bronze_lines WHERE InvoiceNo IS NOT NULL)",
    "    Country, _commit_version\n  FROM bronze_feed\n"
    "  WHERE InvoiceNo IS NOT NULL AND _change_type IN ('insert', 'update_postimage'))") + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM (SELECT *, row_number() OVER (
        PARTITION BY InvoiceNo, StockCode
        ORDER BY _commit_version DESC, InvoiceDate DESC NULLS LAST, Description DESC NULLS LAST,
                 Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST, CustomerID DESC NULLS LAST,
                 Country DESC NULLS LAST) AS _rn
      FROM typed_lines)
WHERE _rn = 1
"""

_MDY = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}$"
_DATE = _SQL_TRIM.format(c="InvoiceDate")
SILVER_CONFORMED_LINES_SQL = SILVER_FROM_BRONZE_FEED_SQL.replace("FROM bronze_feed", "FROM (SELECT * REPLACE (" + "".join(
    f"nullif(translate({_SQL_TRIM.format(c=c)}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS {c}, "
    for c in ("InvoiceNo", "StockCode", "Country")) + rf"""
  COALESCE(CASE WHEN regexp_matches({_DATE}, '{_MDY}') THEN strftime(
    try_strptime(regexp_replace({_DATE}, '/([0-9]+) ', '/20\1 '), '%m/%d/%Y %H:%M'), '%Y-%m-%d %H:%M:%S') END, InvoiceDate) AS InvoiceDate,
  regexp_replace(regexp_replace({_SQL_TRIM.format(c="UnitPrice")}, '^[£$€]([0-9.,+-])', '\1'), ',([0-9][0-9]?)$', '.\1') AS UnitPrice)
  FROM bronze_feed)""")

SILVER_LIVE_LINES_SQL = f"""
SELECT * FROM ({SILVER_FROM_BRONZE_FEED_SQL}) s WHERE NOT EXISTS (
  SELECT 1 FROM bronze_feed b WHERE b.InvoiceNo = s.InvoiceNo AND b.StockCode IS NOT DISTINCT FROM s.StockCode
  HAVING max(_commit_version) FILTER (WHERE _change_type = 'delete')
       > max(_commit_version) FILTER (WHERE _change_type IN ('insert', 'update_postimage')))
"""

# The versions of silver's rows, then what is left of each version's feed rows.
BRONZE_TO_SILVER_SQL = "WITH survivors AS (" + SILVER_FROM_BRONZE_FEED_SQL.replace(
    "SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country\nFROM",
    "SELECT _commit_version AS v\nFROM") + """),
surviving AS (SELECT v, count(*) AS n FROM survivors GROUP BY v),
counts AS (
  SELECT _commit_version, count(*) AS feed_rows,
         count(*) FILTER (WHERE _change_type NOT IN ('insert', 'update_postimage')) AS ignored_rows,
         count(*) FILTER (WHERE _change_type IN ('insert', 'update_postimage') AND InvoiceNo IS NULL) AS keyless_rows
  FROM bronze_feed GROUP BY _commit_version)
SELECT _commit_version, feed_rows, ignored_rows, keyless_rows,
       feed_rows - ignored_rows - keyless_rows - COALESCE(n, 0) AS superseded_rows, COALESCE(n, 0) AS surviving_rows
FROM counts LEFT JOIN surviving ON v = _commit_version
"""
