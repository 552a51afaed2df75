"""Run one job from the command line and write its result.

    PYTHONPATH=. spark-submit featloom/cli.py house_ctr_weekly /data/house --out /features/house_ctr

or ``python -m featloom.cli ...``.  The result is written as Parquet to
``--out`` (refusing an existing folder unless ``--mode`` says otherwise), or
printed with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from featloom.plans import chain, daily, events, feeds, houses, lines, listings, streams, users

# Jobs that take (spark, data_dir), by name.
JOBS = {
    "house_ctr_weekly": events.house_ctr_weekly,
    "house_feature_table": houses.house_feature_table,
    "user_feature_table": events.user_feature_table,
    "house_funnel": events.house_funnel,
    "session_activity": events.session_activity,
    "user_ctr_monthly": events.user_ctr,
    "client_ctr": events.client_ctr,
    "house_daily_ctr": events.house_daily_ctr,
    "late_arrival_counts": events.late_arrival_counts,
    "recommend_doc_counts": events.recommend_doc_counts,
    "event_log_validation": events.validate_event_log,
    "kv_feature_export": events.listing_features_kv,
    "feature_table_upsert": events.upsert_weekly_ctr,
    "city_ctr": daily.city_ctr,
    "house_ctr_with_tap": daily.house_ctr_with_tap,
    "uid_one_hot": daily.uid_one_hot,
    "count_statistics": daily.count_statistics,
    "listing_statistics": listings.listing_statistics,
    "listing_attributes_kv": listings.listing_attributes_kv,
    "multi_store_score": listings.multi_store_score_of_tables,
    "house_tag_counts": listings.house_tag_counts,
    "recent_view_recall": listings.recent_view_recall,
    "cleaned_listings": listings.cleaned_listings,
    "latest_user_profile": users.latest_profile,
    "user_house_features": users.feature_table_of_day,
    "latest_showing": lines.latest_showing,
    "latest_price_message": feeds.latest_price_message,
    "join_count_union": chain.join_count_union,
    "expiring_prices": streams.expiring_prices,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its result."""
    p = argparse.ArgumentParser(description="Run a featloom job over a folder of Parquet tables.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir", help="folder holding one Parquet file per table")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--mode", default="error", choices=["error", "overwrite", "append", "ignore"])
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"featloom-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode(args.mode).parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
