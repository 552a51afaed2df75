"""Jobs over the click, exposure and recommendation log (house_events)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import nan_to_null
from featloom.functions.formula import ratio
from featloom.functions.json import count_at, is_count, json_fields, leaf
from featloom.operators.aggregate import count_by_key
from featloom.operators.filters import recent, trailing_period, wall_clock
from featloom.plans.listings import recent_view_recall
from featloom.plans.parse import event_counts
from featloom.session import fresh_dir, read_table
from featloom.sinks.kv import to_kv, write_kv_files
from featloom.sinks.tables import create_keyed_table, merge_by_key, read_keyed_table, save_table
from featloom.sources.catalog import scan_sql

WEEK = dt.timedelta(days=7)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click, exposure and recommendation log."""
    return read_table(spark, data_dir, "house_events")


def click_values_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house: the number of readable house.click values and their total."""
    e = events(spark, data_dir).where(F.col("house_id").isNotNull())
    parsed = e.select("house_id", count_at("data", "house.click").alias("click"))
    return count_by_key(parsed, "house_id", "click")


def clicks_and_exposures_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house, click totals of click rows beside exposure totals of
    exposure rows, for houses with rows of either kind.

    This is the full outer join of the two per-house totals; since both come
    from one table it is computed as one conditional aggregation (one scan,
    one shuffle, no join).  A side whose house has no rows of that kind, or
    whose values were all unreadable, is null.
    """
    e = events(spark, data_dir).where(
        F.col("house_id").isNotNull() & F.col("log_type").isin("click", "exposure"))
    v = event_counts(e, "house_id")
    return v.groupBy("house_id").agg(
        F.sum(F.when(F.col("log_type") == "click", F.col("value"))).cast("bigint").alias("clicks"),
        F.sum(F.when(F.col("log_type") == "exposure", F.col("value"))).cast("bigint").alias("exposures"),
    )


def recent_events(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 3, 31),
                  period: dt.timedelta = WEEK) -> DataFrame:
    """Log rows with as_of - period <= create_time < as_of."""
    return recent(events(spark, data_dir), "create_time", as_of, period,
                  ["event_id", "house_id", "log_type", "create_time"])


def recommended_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each row's docs array: event_id, fq, pos, doc."""
    e = events(spark, data_dir)
    parsed = e.select("event_id", json_fields("data", {"fq": "string", "docs": "array<string>"}).alias("_j"))
    return parsed.select("event_id", F.col("_j.fq").alias("fq"), F.posexplode(F.col("_j.docs"))).select(
        "event_id", "fq", F.col("pos").cast("int").alias("pos"), F.col("col").alias("doc"))


def recommend_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each house was shown in recommendation lists, and from how
    many distinct source houses; each log row counts once."""
    e = events(spark, data_dir).where(F.col("log_type") == "recommend")
    parsed = e.select("event_id", json_fields("data", {"fq": "string", "docs": "array<string>"}).alias("_j"))
    once = parsed.where(F.col("_j.docs").isNotNull()).select(
        "event_id", F.col("_j.fq").alias("fq"), F.col("_j.docs").alias("docs")).distinct()
    shown = once.select("fq", F.explode("docs").alias("house_id"))
    shown = shown.where(F.col("house_id").isNotNull())
    return shown.groupBy("house_id").agg(
        F.count(F.lit(1)).alias("shown"), F.count_distinct("fq").alias("sources"))


# Validation reasons, in the order they are checked.
REASONS = ("malformed_json", "missing_house", "missing_count", "missing_docs")


def validate_events(e: DataFrame) -> DataFrame:
    """Each log row with ``reason``, its first failing payload check, and
    ``valid``.  Checks: the payload is a JSON object; click and exposure rows
    have a house object holding their count as a JSON number or a string
    holding a whole number; recommend rows have a docs array."""
    paths = {"house.click": "variant", "house.exposure": "variant", "docs": "array<string>"}
    p = e.select("*", json_fields("data", paths).alias("_j"))
    kind = F.col("log_type")
    count = F.when(kind == "click", leaf("_j", "house.click")).when(kind == "exposure", leaf("_j", "house.exposure"))
    reason = (
        F.when(F.col("_j").isNull(), F.lit("malformed_json"))
        .when(kind.isin("click", "exposure") & F.col("_j.house").isNull(), F.lit("missing_house"))
        .when(kind.isin("click", "exposure") & ~is_count(count), F.lit("missing_count"))
        .when((kind == "recommend") & F.col("_j.docs").isNull(), F.lit("missing_docs"))
    )
    return p.withColumn("reason", reason).drop("_j").withColumn("valid", F.col("reason").isNull())


def validate_event_log(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       table_prefix: str | None = None) -> DataFrame:
    """Validate payloads in one pass over the log: valid rows go to the
    clean table ``<prefix>_clean`` and invalid rows, with their reason, to
    the quarantine table ``<prefix>_quarantine``; both are catalog tables
    over the two folders of one partitioned write.  Returns
    (event_id, log_type, valid, reason) per input row, read from the two
    tables."""
    work_dir = work_dir or fresh_dir(spark, "event_log_validation")
    prefix = table_prefix or "house_events_" + work_dir.rsplit("-", 1)[-1][:12]
    checked = validate_events(events(spark, data_dir))
    routed = checked.withColumn("table", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
    routed.drop("valid").write.mode("error").partitionBy("table").parquet(work_dir)
    schema = routed.drop("valid", "table").schema
    # A side with no rows has no folder yet; the explicit schema lets its table read as empty.
    clean = spark.catalog.createTable(f"{prefix}_clean", path=f"{work_dir}/table=clean", source="parquet",
                                      schema=schema)
    quarantine = spark.catalog.createTable(f"{prefix}_quarantine", path=f"{work_dir}/table=quarantine",
                                           source="parquet", schema=schema)
    good = clean.select("event_id", "log_type", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = quarantine.select("event_id", "log_type", F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


def house_ctr(e: DataFrame, as_of: dt.datetime, period: dt.timedelta = WEEK) -> DataFrame:
    """Per house over [as_of - period, as_of): clicks, exposures and CTR.

    Re-delivered rows (same event_id) count once.  Rows sharing an event_id
    are identical copies, so the period's rows are narrowed to a few columns
    and made distinct (a hash aggregate keyed by the event id, spread evenly
    across tasks) before the per-house aggregation, whose partial aggregates
    absorb a hot listing.
    """
    window = e.where(trailing_period("create_time", as_of, period) & F.col("house_id").isNotNull()
                     & F.col("log_type").isin("click", "exposure"))
    v = event_counts(window, "event_id", "house_id").distinct()
    totals = v.groupBy("house_id").agg(
        F.coalesce(F.sum(F.when(F.col("log_type") == "click", F.col("value"))), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("log_type") == "exposure", F.col("value"))), F.lit(0)).cast("bigint")
        .alias("exposures"),
    )
    return totals.withColumn("ctr", ratio(F.col("clicks"), F.col("clicks") + F.col("exposures")))


def house_ctr_weekly(spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None,
                     as_of: dt.datetime = dt.datetime(2024, 3, 31)) -> DataFrame:
    """Weekly per-house CTR written as a catalog table; returns the table."""
    path = path or fresh_dir(spark, "house_ctr_weekly")
    table = table or "house_ctr_weekly_" + path.rsplit("-", 1)[-1][:12]
    save_table(house_ctr(events(spark, data_dir), as_of), table, path)
    return spark.table(table)


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over the whole log: clicks, exposures and CTR."""
    e = events(spark, data_dir).where(F.col("uid").isNotNull() & F.col("log_type").isin("click", "exposure"))
    v = event_counts(e, "event_id", "uid").distinct()
    totals = v.groupBy("uid").agg(
        F.coalesce(F.sum(F.when(F.col("log_type") == "click", F.col("value"))), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("log_type") == "exposure", F.col("value"))), F.lit(0)).cast("bigint")
        .alias("exposures"),
    )
    return totals.withColumn("ctr", ratio(F.col("clicks"), F.col("clicks") + F.col("exposures")))


def upsert_weekly_ctr(spark: SparkSession, data_dir: str, table: str | None = None, work_dir: str | None = None,
                      first: dt.datetime = dt.datetime(2024, 3, 24),
                      second: dt.datetime = dt.datetime(2024, 3, 31), buckets: int = 16) -> DataFrame:
    """Fill a keyed feature table with the weekly CTR as of ``first``, then
    merge the run as of ``second`` into it by house_id."""
    work_dir = work_dir or fresh_dir(spark, "weekly_ctr_table")
    table = table or "weekly_ctr_" + work_dir.rsplit("-", 1)[-1][:12]
    e = events(spark, data_dir)

    def run(as_of: dt.datetime) -> DataFrame:
        return house_ctr(e, as_of).withColumn("as_of", wall_clock(as_of))

    create_keyed_table(spark, table, run(first).schema, f"{work_dir}/table", buckets)
    for version, as_of in enumerate((first, second), 1):
        merge_by_key(spark, table, run(as_of), "house_id", f"{work_dir}/v{version}")
    return read_keyed_table(spark, table)


def listing_features_kv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per listing, ``house:<id>:feat`` with a JSON value holding unit_price
    and clicks (all-time clicks of the log, each event once)."""
    e = events(spark, data_dir).where((F.col("log_type") == "click") & F.col("house_id").isNotNull())
    clicks = (
        event_counts(e, "event_id", "house_id").distinct()
        .groupBy("house_id").agg(F.sum("value").alias("clicks"))
    )
    l = read_table(spark, data_dir, "listings").select(
        "house_id", ratio(nan_to_null("total_price"), nan_to_null("area")).alias("unit_price"))
    feats = l.join(clicks, "house_id", "left").withColumn(
        "clicks", F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint"))
    kv = to_kv(feats, F.concat(F.lit("house:"), F.col("house_id"), F.lit(":feat")), ["unit_price", "clicks"])
    out = out or fresh_dir(spark, "listing_features_kv")
    write_kv_files(kv, out)
    return spark.read.schema(kv.schema).json(out)


# Click rows since an instant, as SQL over the catalog; the table name and the
# values are bound as parameters.
CLICKS_SINCE_SQL = """
SELECT house_id, create_time, log_type
FROM IDENTIFIER(:table)
WHERE log_type = 'click' AND create_time >= :since
"""


def clicks_since(spark: SparkSession, table: str,
                 since: dt.datetime = dt.datetime(2024, 3, 24)) -> DataFrame:
    """Click rows of the catalog event table from ``since`` on."""
    return scan_sql(spark, CLICKS_SINCE_SQL, {"table": table, "since": since.strftime("%Y-%m-%d %H:%M:%S")})


def _click_exposure_totals(v: DataFrame, keys: list[str]) -> DataFrame:
    totals = v.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("log_type") == "click", F.col("value"))), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("log_type") == "exposure", F.col("value"))), F.lit(0)).cast("bigint")
        .alias("exposures"),
    )
    return totals.withColumn("ctr", ratio(F.col("clicks"), F.col("clicks") + F.col("exposures")))


def client_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, exposures and CTR per client platform over the whole log.

    Client names are trimmed and lower-cased, so upper-case variants of one
    platform count together; each event counts once.
    """
    e = events(spark, data_dir).where(F.col("log_type").isin("click", "exposure"))
    e = e.withColumn("client", F.lower(F.trim("client")))
    v = event_counts(e, "event_id", "client").distinct()
    return _click_exposure_totals(v, ["client"])


def house_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, exposures and CTR per house and day the events happened
    (``day`` as yyyyMMdd of create_time, whatever day they arrived)."""
    e = events(spark, data_dir).where(F.col("house_id").isNotNull() & F.col("log_type").isin("click", "exposure"))
    e = e.withColumn("day", F.date_format("create_time", "yyyyMMdd"))
    v = event_counts(e, "event_id", "house_id", "day").distinct()
    return _click_exposure_totals(v, ["house_id", "day"])


def late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day ``pt``: events that arrived that day, how many of
    them happened on an earlier day, and the longest delay in days.  Each
    event counts once."""
    e = events(spark, data_dir).select("event_id", "pt", F.to_date("create_time").alias("happened")).distinct()
    delay = F.datediff(F.to_date("pt", "yyyyMMdd"), F.col("happened"))
    return e.groupBy("pt").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > 0).cast("bigint").alias("late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def house_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house: times shown in recommendation lists, exposures and clicks
    (sums of the logged counts), with click-through and show-to-click rates.
    Each event counts once; a house appears when it has any of the three."""
    shown = recommend_doc_counts(spark, data_dir).select("house_id", "shown")
    e = events(spark, data_dir).where(F.col("house_id").isNotNull() & F.col("log_type").isin("click", "exposure"))
    totals = _click_exposure_totals(event_counts(e, "event_id", "house_id").distinct(), ["house_id"]).drop("ctr")
    funnel = shown.join(totals, "house_id", "full_outer").select(
        "house_id",
        F.coalesce("shown", F.lit(0)).cast("bigint").alias("shown"),
        F.coalesce("exposures", F.lit(0)).cast("bigint").alias("exposures"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
    )
    return funnel.withColumns({
        "ctr": ratio(F.col("clicks"), F.col("clicks") + F.col("exposures")),
        "show_to_click": ratio(F.col("clicks"), F.col("shown")),
    })


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: events (each once), distinct houses, clicks rows, first
    and last event time and the length in seconds."""
    e = events(spark, data_dir).where(F.col("session_id").isNotNull()).select(
        "event_id", "session_id", "house_id", "log_type", "create_time").distinct()
    s = e.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("house_id").alias("houses"),
        F.count_if(F.col("log_type") == "click").cast("bigint").alias("click_rows"),
        F.min("create_time").alias("first_at"),
        F.max("create_time").alias("last_at"),
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")) / F.lit(1e6)
    return s.withColumn("seconds", seconds)


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user of the event log with: clicks, exposures and CTR;
    sessions (distinct session ids); houses_clicked (distinct houses of click
    rows); top_client (the client platform with the most events, names
    trimmed and lower-cased, ties to the alphabetically first); recent and
    recent_clicked from the snapshot's recent-view list (0 without a list).

    Every source is reduced to one row per user before the joins; the
    client mode is two partial aggregations (per user and client, then per
    user), so a very active account is cheap.
    """
    e = events(spark, data_dir).where(F.col("uid").isNotNull()).select(
        "event_id", "uid", "session_id", "house_id", "log_type", F.lower(F.trim("client")).alias("client")
    ).distinct()
    per_user = e.groupBy("uid").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("log_type") == "click", F.col("house_id"))).alias("houses_clicked"),
    )
    per_client = e.groupBy("uid", "client").agg(F.count(F.lit(1)).alias("_n"))
    top = per_client.groupBy("uid").agg(F.min(F.struct((-F.col("_n")).alias("_m"), "client")).alias("_t")).select(
        "uid", F.col("_t.client").alias("top_client"))
    ctr = user_ctr(spark, data_dir)
    recall = recent_view_recall(spark, data_dir).select(
        "uid", "recent", F.col("clicked").alias("recent_clicked"))
    wide = per_user.join(top, "uid", "left").join(ctr, "uid", "left").join(recall, "uid", "left")
    return wide.select(
        "uid",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("exposures", F.lit(0)).cast("bigint").alias("exposures"),
        "ctr", "sessions", "houses_clicked", "top_client",
        F.coalesce("recent", F.lit(0)).cast("bigint").alias("recent"),
        F.coalesce("recent_clicked", F.lit(0)).cast("bigint").alias("recent_clicked"),
    )
