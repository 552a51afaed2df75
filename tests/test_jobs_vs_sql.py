"""Each job compared with the plain SQL that states its result, run in
DuckDB over the same tables (the odd copy with nulls and repeats, and
sf0.001)."""

from __future__ import annotations

import pytest

from featloom.plans import daily, events, feeds, houses, lines, listings, users
from featloom.plans import sql_statements as sql
from tests.conftest import data_dirs, duck, rows_of

CASES = {
    "cheap_listings": (listings.cheap_listings, sql.CHEAP_LISTINGS),
    "mid_size_or_large": (listings.mid_size_or_large_listings, sql.MID_SIZE_OR_LARGE_LISTINGS),
    "recent_events": (events.recent_events, sql.RECENT_EVENTS),
    "unit_price": (listings.unit_price, sql.UNIT_PRICE),
    "clicks_by_house": (daily.clicks_by_house, sql.CLICKS_BY_HOUSE),
    "click_values_by_house": (events.click_values_by_house, sql.CLICK_VALUES_BY_HOUSE),
    "clicks_and_exposures": (events.clicks_and_exposures_by_house, sql.CLICKS_AND_EXPOSURES_BY_HOUSE),
    "weekly_house_ctr": (events.house_ctr_weekly, sql.WEEKLY_HOUSE_CTR),
    "user_ctr": (events.user_ctr, sql.USER_CTR),
    "city_ctr": (daily.city_ctr, sql.CITY_CTR),
    "house_ctr_with_tap": (daily.house_ctr_with_tap, sql.HOUSE_TOTALS_CTR),
    "daily_ctr": (daily.daily_ctr, sql.DAILY_CTR),
    "daily_with_listing": (daily.daily_with_listing, sql.DAILY_WITH_LISTING),
    "large_houses": (daily.daily_rows_of_large_houses, sql.DAILY_ROWS_OF_LARGE_HOUSES),
    "uid_one_hot": (daily.uid_one_hot, sql.UID_ONE_HOT),
    "running_index": (daily.exposure_running_index, sql.EXPOSURE_RUNNING_INDEX),
    "count_statistics": (daily.count_statistics, sql.COUNT_STATISTICS),
    "listing_statistics": (listings.listing_statistics, sql.LISTING_STATISTICS),
    "mean_fill": (listings.price_filled_with_mean, sql.PRICE_FILLED_WITH_MEAN),
    "median_fill": (listings.area_filled_with_median, sql.AREA_FILLED_WITH_MEDIAN),
    "pretreat": (listings.cleaned_listings, sql.CLEANED_LISTINGS),
    "price_share": (listings.price_share_of_city, sql.PRICE_SHARE_OF_CITY),
    "latest_price_message": (feeds.latest_price_message, sql.LATEST_PRICE_MESSAGE),
    "all_messages": (feeds.all_messages, sql.ALL_MESSAGES),
    "recommended_docs": (events.recommended_docs, sql.RECOMMENDED_DOCS),
    "recommend_doc_counts": (events.recommend_doc_counts, sql.RECOMMEND_DOC_COUNTS),
    "user_paths": (users.user_paths, sql.USER_PATHS),
    "user_keys": (users.user_keys, sql.USER_KEYS),
    "age_sets": (users.user_age_sets, sql.USER_AGE_SETS),
    "latest_profile": (users.latest_profile, sql.LATEST_PROFILE),
    "latest_showing": (lines.latest_showing, sql.LATEST_SHOWING),
    "scan_showings": (lines.scan_showings, sql.SCAN_SHOWINGS),
    "select_fields": (lines.select_listing_fields, sql.SELECT_LISTING_FIELDS),
    "cast_fields": (lines.cast_listing_fields, sql.CAST_LISTING_FIELDS),
    "key_by_json_path": (lines.key_by_json_path, sql.KEY_BY_JSON_PATH),
    "scan_ratings": (lines.scan_ratings, sql.SCAN_RATINGS),
    "fill_b": (lines.fill_b_constant, sql.FILL_B_CONSTANT),
    "fill_blank_cells": (lines.fill_blank_listing_cells, sql.FILL_BLANK_LISTING_CELLS),
    "formula_value": (lines.listing_formula_value, sql.LISTING_FORMULA_VALUE),
    "sigmoid": (lines.listing_sigmoid, sql.LISTING_SIGMOID),
    "positional_score": (lines.listing_positional_score, sql.LISTING_POSITIONAL_SCORE),
    "positional_score_filled": (lines.listing_positional_score_filled, sql.LISTING_POSITIONAL_SCORE_FILLED),
    "rating_product": (lines.rating_product, sql.RATING_PRODUCT),
    "listing_showings": (lines.join_listing_showings, sql.JOIN_LISTING_SHOWINGS),
    "house_variables": (listings.joined_house_variables, sql.JOINED_HOUSE_VARIABLES),
    "operator_tree": (listings.combined_operator_tree, sql.COMBINED_OPERATOR_TREE),
    "flatten_snapshot": (listings.flatten_snapshot, sql.FLATTENED_SNAPSHOT),
    "multi_store_score": (listings.multi_store_score_of_tables, sql.MULTI_STORE_SCORE),
    "listing_attributes_files": (listings.write_listing_attributes, sql.LISTING_ATTRIBUTES),
    "client_ctr": (events.client_ctr, sql.CLIENT_CTR),
    "house_daily_ctr": (events.house_daily_ctr, sql.HOUSE_DAILY_CTR),
    "late_arrival_counts": (events.late_arrival_counts, sql.LATE_ARRIVAL_COUNTS),
    "house_tag_counts": (listings.house_tag_counts, sql.HOUSE_TAG_COUNTS),
    "recent_view_recall": (listings.recent_view_recall, sql.RECENT_VIEW_RECALL),
    "house_funnel": (events.house_funnel, sql.HOUSE_FUNNEL),
    "session_activity": (events.session_activity, sql.SESSION_ACTIVITY),
    "house_feature_table": (houses.house_feature_table, sql.HOUSE_FEATURE_TABLE),
    "user_feature_table": (events.user_feature_table, sql.USER_FEATURE_TABLE),
}


@pytest.fixture(scope="module")
def folders(data_root):
    return data_dirs(data_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folders, name):
    job, statement = CASES[name]
    for folder in folders:
        got = rows_of(job(spark, folder).collect())
        expected = rows_of(duck(folder).execute(statement).fetchall())
        assert got == expected, f"{name} differs on {folder}"
