"""Jobs whose result plain SQL cannot state exactly, checked by brute force
in Python, by bounds, or by round trips."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from featloom.plans import chain, daily, events, lines, listings, users
from tests.conftest import data_dirs, duck, rows_of


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dirs(data_root)[0]


def _present(values):
    return sorted(v for v in values if v is not None and v == v)


def _within_rank(m, values):
    n = len(values)
    lo = sum(1 for v in values if v < m)
    hi = sum(1 for v in values if v <= m)
    return m in values and lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_approximate_median_fill_is_a_value_near_the_middle(spark, folder):
    areas = _present(r[0] for r in duck(folder).execute("SELECT area FROM listings").fetchall())
    out = listings.area_filled_with_approx_median(spark, folder).collect()
    fills = {r.area for r, src in zip(sorted(out), sorted(duck(folder).execute(
        "SELECT house_id, area FROM listings").fetchall())) if src[1] is None or src[1] != src[1]}
    assert len(fills) == 1 and _within_rank(fills.pop(), areas)


def test_approximate_statistics_bounds(spark, folder):
    got = {r.column_name: r for r in daily.count_statistics_approx(spark, folder).collect()}
    for col in ("click_cnt", "expose_cnt"):
        vals = [r[0] for r in duck(folder).execute(f"SELECT {col} FROM user_house_daily").fetchall()]
        present = _present(vals)
        r = got[col]
        assert (r.n, r.missing, r.min, r.max) == (len(present), len(vals) - len(present), min(present), max(present))
        assert abs(r.approx_distinct - len(set(present))) <= 0.05 * len(set(present))
        assert _within_rank(r.approx_median, present)


def test_title_tokens_match_python_split(spark, folder):
    titles = [r[0] for r in duck(folder).execute("SELECT title FROM listings").fetchall()]
    expect = {}
    for t in titles:
        if t is None:
            continue
        for tok in re.split(r"\s+", t):
            if tok:
                expect[tok] = expect.get(tok, 0) + 1
    got = {r.token: r.n for r in listings.title_tokens(spark, folder).collect()}
    assert got == expect


def test_kv_exports_parse_back(spark, folder):
    con = duck(folder)
    attrs = {f"house:{h}:attr": (c, p, a, r) for h, c, p, a, r in con.execute(
        "SELECT house_id, city_code, total_price, area, rooms FROM listings").fetchall()}
    for r in listings.listing_attributes_kv(spark, folder).collect():
        v = json.loads(r.value)
        c, p, a, rooms = attrs[r.key]
        assert v.get("city_code") == c and v.get("rooms") == rooms
        assert (v.get("total_price") == p) or (p != p and "total_price" in v)
    feats = {r.key: json.loads(r.value) for r in events.listing_features_kv(spark, folder).collect()}
    assert len(feats) == len(attrs)
    assert all(isinstance(v["clicks"], int) for v in feats.values())


def test_event_validation_reasons(spark, folder):
    got = {}
    for r in events.validate_event_log(spark, folder).collect():
        got.setdefault(r.event_id, set()).add((r.log_type, r.valid, r.reason))
    rows = duck(folder).execute("SELECT event_id, log_type, data FROM house_events").fetchall()

    def reason(log_type, data):
        try:
            d = json.loads(data)
        except ValueError:
            return "malformed_json"
        if not isinstance(d, dict):
            return "malformed_json"
        if log_type in ("click", "exposure"):
            h = d.get("house")
            if not isinstance(h, dict):
                return "missing_house"
            v = h.get("click" if log_type == "click" else "exposure")
            ok = (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
                isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v))
            return None if ok else "missing_count"
        if log_type == "recommend" and not isinstance(d.get("docs"), list):
            return "missing_docs"
        return None

    for event_id, log_type, data in rows:
        r = reason(log_type, data)
        assert (log_type, r is None, r) in got[event_id]


def test_user_house_feature_table_by_brute_force(spark, folder):
    day = "20240315"
    out = users.feature_table_of_day(spark, folder, day).collect()
    con = duck(folder)
    log = con.execute("SELECT uid, city_code, house_id, click_cnt, expose_cnt FROM user_house_daily WHERE pt = ?",
                      [day]).fetchall()
    assert len(out) == len(log)
    uids = sorted({f"{u}_{c}" for u, c, *_ in log if u is not None and c is not None})
    for r in out:
        assert r.pt == day
        assert r.uid_size == len(uids)
        assert (r.uid_index is None) if r.uid is None else r.uid_index == uids.index(r.uid)
        if r.click_cnt is not None and r.expose_cnt is not None and r.click_cnt + r.expose_cnt:
            assert r.ctr == pytest.approx(r.click_cnt / (r.click_cnt + r.expose_cnt))
        else:
            assert r.ctr is None
    totals = {}
    for r in out:
        if r.uid is not None and r.price is not None:
            totals[r.uid] = totals.get(r.uid, 0.0) + r.price
    for r in out:
        if r.uid is None or r.price is None or not totals.get(r.uid):
            assert r.price_weight is None
        else:
            assert r.price_weight == pytest.approx(r.price / totals[r.uid])


def test_daily_refresh_keeps_one_copy_per_day(spark, folder):
    table = users.refresh_days(spark, folder)
    got = rows_of(table.collect())
    expect = rows_of(users.user_house_features(spark, folder, "20240314").collect()
                     + users.user_house_features(spark, folder, "20240315").collect())
    assert got == expect


def test_weekly_ctr_upsert(spark, folder):
    from featloom.plans.events import events as read_events, house_ctr
    import datetime as dt

    merged = {r.house_id: r for r in events.upsert_weekly_ctr(spark, folder).collect()}
    e = read_events(spark, folder)
    new = {r.house_id: r for r in house_ctr(e, dt.datetime(2024, 3, 31)).collect()}
    old = {r.house_id: r for r in house_ctr(e, dt.datetime(2024, 3, 24)).collect()}
    assert set(merged) == set(new) | set(old)
    for h, r in merged.items():
        src, when = (new[h], dt.datetime(2024, 3, 31)) if h in new else (old[h], dt.datetime(2024, 3, 24))
        assert (r.clicks, r.exposures, r.as_of) == (src.clicks, src.exposures, when)


def test_showing_scan_flags_malformed_lines(spark, folder):
    got = lines.scan_showings(spark, folder).collect()
    raw = [r[0] for r in duck(folder).execute("SELECT line FROM showing_lines").fetchall()]
    bad = 0
    for line in raw:
        try:
            ok = isinstance(json.loads(line), dict)
        except ValueError:
            ok = False
        bad += not ok
    assert sum(r.malformed for r in got) == bad
    assert all(r.house_code is None and r.dt is None for r in got if r.malformed)


def test_listing_feature_list_covers_both_sources(spark, folder):
    out = listings.listing_feature_list(spark, folder).collect()
    con: duckdb.DuckDBPyConnection = duck(folder)
    n_lines = con.execute("SELECT count(*) FROM listing_lines").fetchone()[0]
    n_list = con.execute("SELECT count(*) FROM listings").fetchone()[0]
    assert sum(r.feature == "line_score" for r in out) == n_lines
    assert sum(r.feature == "unit_price" for r in out) == n_list


def test_named_dataset_feeds_two_steps(spark, folder):
    out = {r.house_id: r for r in listings.shared_cleaned_listings(spark, folder).collect()}
    clean = {r.house_id: r for r in listings.cleaned_listings(spark, folder).collect()}
    cities = {r.house_id: r.city_code for r in listings.listings(spark, folder).collect()}
    assert set(out) == set(clean)
    totals = {}
    for h, r in clean.items():
        if cities[h] is not None and r.total_price is not None:
            totals[cities[h]] = totals.get(cities[h], 0.0) + r.total_price
    for h, r in out.items():
        c = clean[h]
        assert r.unit_price == (pytest.approx(c.total_price / c.area) if c.area else None)
        t = totals.get(cities[h])
        assert r.weight == (pytest.approx(c.total_price / t) if cities[h] is not None and t else None)


def test_delimited_listing_files_refuse_an_existing_target(spark, folder, scratch):
    import uuid

    path = f"{scratch}/listings-{uuid.uuid4().hex}"
    first = listings.write_listing_attributes(spark, folder, path)
    assert first.count() == listings.listings(spark, folder).count()
    with pytest.raises(Exception):
        listings.write_listing_attributes(spark, folder, path)
    assert listings.write_listing_attributes(spark, folder, path, mode="append").count() == 2 * first.count()


def test_step_chain_counts_log_rows_and_unmatched_listings(spark, tmp_path):
    # Rows made up for the test: h1 has two log rows, h2 only a listing, h3 only a log row.
    data = f"file://{tmp_path}"
    spark.createDataFrame([("h1", 3), ("h1", None), ("h3", 5), (None, 1)], "house_id string, click_cnt long").write.parquet(f"{data}/user_house_daily.parquet")
    spark.createDataFrame([("h1",), ("h2",)], "house_id string").write.parquet(f"{data}/listings.parquet")
    spark.createDataFrame([("h1 x 0.5",), ("h1 x 1",), ("h2 x ",)], "line string").write.parquet(f"{data}/rating_lines.parquet")
    rows = chain.join_count_union(spark, data, f"{data}/out").collect()
    assert sorted((r.source, r.house_id, r.n, r.total, r.value) for r in rows if r.house_id != "h2") == [
        ("clicks", "h1", 2, 3.0, 1.5), ("clicks", "h3", 1, 5.0, 5.0), ("ratings", "h1", 2, 1.5, 0.75)]
    assert [(r.n, r.total, r.value) for r in rows if r.house_id == "h2" and r.source == "clicks"] == [(0, 0.0, None)]
