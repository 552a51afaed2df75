"""Jobs that plain SQL states badly, against Python versions that go through all rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from featloom.operators import pairs
from featloom.plans import cleaned, click_score, events, listings, moments, monitoring, recommendations, users
from tests.conftest import data_dirs, duck, rows_of

DAY = dt.timedelta(days=1)
TIME = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)")


@pytest.fixture(scope="module", params=[0, 1], ids=["odd", "small"])
def folder(request, data_root):
    return data_dirs(data_root)[request.param]


def table(folder, name, columns="*"):
    return duck(folder).execute(f"SELECT {columns} FROM {name}").fetchall()


def parsed(text):
    """The JSON object that a text holds, else an empty one."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}


def inner(value, *path):
    for step in path:
        value = value.get(step) if isinstance(value, dict) else None
    return value


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def whole(value):
    """A JSON integer or a string holding one."""
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip()):
        return int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def count(value):
    return value if is_number(value) else whole(value)


def price_messages(folder):
    """(house, ts, offset, price, received) of the messages that count and hold a price."""
    found = []
    for offset, received, text in set(table(folder, "price_msgs", "msg_offset, msg_time, value")):
        message = parsed(text)
        house, price, ts = inner(message, "house", "house_id"), inner(message, "house", "price"), message.get("ts")
        if house and is_number(price) and isinstance(ts, str) and TIME.fullmatch(ts):
            at = dt.datetime.fromisoformat(ts).astimezone(dt.UTC).replace(tzinfo=None)
            found.append((house, at, offset, float(price), received))
    return found


def test_features_hold_nothing_that_became_known_later(spark, folder):
    columns = "event_id, uid, house_id, log_type, create_time, data, pt"
    events = {r[0]: r for r in table(folder, "house_events", columns) if r[3] in ("click", "exposure")}
    prices, ages, daily = defaultdict(list), defaultdict(list), defaultdict(lambda: [0, 0])
    for house, ts, offset, price, received in price_messages(folder):
        prices[house].append((received, ts, offset, price))
    for text, pt in table(folder, "user_snapshots", "search_log, pt"):
        age, uid = whole(inner(parsed(text), "user", "age")), inner(parsed(text), "user", "uid")
        if age is not None and uid is not None:
            ages[uid].append((pt, age))
    for _, _, house, kind, _, data, pt in events.values():
        value = count(inner(parsed(data), "house", kind))
        if value is not None:
            daily[house, pt][kind == "exposure"] += value
    expected = []
    for event_id, uid, house, kind, at, _, _ in events.values():
        price = max((m[1:] for m in prices[house] if m[0] <= at), default=(None,))[-1]
        age = max((a for a in ages[uid] if a[0] < f"{at:%Y%m%d}"), default=(None,))[-1]
        week = [daily.get((house, f"{at - i * DAY:%Y%m%d}"), (0, 0)) for i in range(1, 8)] if house else []
        clicks, total = sum(w[0] for w in week), sum(map(sum, week))
        expected.append((event_id, uid, house, int(kind == "click"), price, age, clicks / total if total else None))
    assert rows_of(moments.point_in_time_features(spark, folder).collect()) == rows_of(expected)


def test_related_houses_count_shared_sessions(spark, folder):
    sessions = defaultdict(set)
    for session, house in table(folder, "house_events WHERE log_type = 'click'", "session_id, house_id"):
        if session is not None and house is not None:
            sessions[session].add(house)
    shared = defaultdict(Counter)
    for houses in sessions.values():
        for house in houses:
            shared[house].update(houses - {house})
    expected = [(house, rank, other, n) for house, others in shared.items()
                for rank, (other, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:10], 1)]
    assert rows_of(recommendations.related_houses(spark, folder).collect()) == rows_of(expected)


def test_parts_of_a_large_group_meet_each_other(spark):
    members = [("large", i) for i in range(40)] + [("small", i) for i in range(0, 40, 13)] + [("small", 0), (None, 1), ("small", None)]
    found = pairs.shared_groups(spark.createDataFrame(members, "g string, i int"), "g", "i", block=7)
    both = {0, 13, 26, 39}
    assert sorted(map(tuple, found.collect())) == [
        (a, b, 2 if {a, b} <= both else 1) for a in range(40) for b in range(40) if a != b]


def test_groups_are_exchanged_once_to_be_sized(spark, capsys):
    members = [("one item", 1), ("one item", 1), ("two", 1), ("two", 2), ("two", 2), (None, 1), (None, 2), ("no second", 3), ("no second", None), ("", 1), ("", 3)]
    found = pairs.shared_groups(spark.createDataFrame(members, "g string, i int"), "g", "i")
    found.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"(?:SortMerge|Hash)Join ", plan)) == 1  # of the items with each other
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (1, 3, 1), (2, 1, 1), (3, 1, 1)]


def test_outcomes_of_recommendations_within_a_day(spark, folder):
    events = set(table(folder, "house_events", "event_id, uid, house_id, log_type, create_time, data"))
    clicks = defaultdict(list)
    for _, uid, house, kind, at, _ in events:
        if kind == "click" and uid is not None and house is not None:
            clicks[uid, house].append(at)
    expected = []
    for event_id, uid, _, kind, at, data in events:
        docs = parsed(data).get("docs")
        if kind == "recommend" and isinstance(docs, list):
            clicked = [i for i, house in enumerate(docs) if any(at < c <= at + DAY for c in clicks.get((uid, house), []))]
            source = parsed(data).get("fq")
            expected.append((event_id, uid, source, len(set(docs) - {None}), len({docs[i] for i in clicked}), min(clicked, default=None)))
    assert rows_of(recommendations.recommendation_outcomes(spark, folder).collect()) == rows_of(expected)


def test_clicks_count_up_to_24_hours_after_the_list(spark):
    """Made-up events around the borders of the day after a list."""
    noon = dt.datetime(2024, 3, 5, 12)
    second = dt.timedelta(microseconds=1)
    times = {"a": [noon], "b": [noon + second], "c": [noon + DAY], "d": [noon + DAY + second], "e": [noon - second, noon + DAY], "f": [noon - DAY]}
    rows = [(i, "u", h, "click", t, "{}") for i, (h, t) in enumerate((h, t) for h, ts in times.items() for t in ts)]
    rows += [(100, "u", "x", "recommend", noon, '{"fq":"x","docs":["a","d",null,"c","b","c","e","f"]}'), (101, None, "x", "recommend", noon, '{"docs":["b"]}'),
             (102, "u", "x", "recommend", noon, '{"fq":"x","docs":[]}'), (103, "u", "x", "recommend", noon, '{"docs":"b"}')]
    log = spark.createDataFrame(rows, "event_id long, uid string, house_id string, log_type string, create_time timestamp_ntz, data string")
    found = {r.event_id: tuple(r)[1:] for r in recommendations.outcomes(log).collect()}
    assert found == {100: ("u", "x", 6, 3, 3), 101: (None, None, 1, 0, None), 102: ("u", "x", 0, 0, None)}


def solved(x, clicks, shown):
    """Weights by Newton's method on the penalised likelihood."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    total, penalty = (clicks + shown).sum(), np.diag([0.01] * (x.shape[1] - 1) + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ ((clicks + shown) * p - clicks) / total + penalty @ w
        w -= np.linalg.solve((x * ((clicks + shown) * p * (1 - p))[:, None]).T @ x / total + penalty, slope)
    return 1 / (1 + np.exp(-x @ w))


def test_fitted_scores_equal_those_of_newtons_method(spark, folder):
    listings = table(folder, "listings", "house_id, total_price, area, rooms")
    clicks = defaultdict(lambda: [0, 0])
    for house, clicked, shown in table(folder, "user_house_daily", "house_id, click_cnt, expose_cnt"):
        clicks[house][0] += max(clicked or 0, 0)
        clicks[house][1] += max(shown or 0, 0)
    log = lambda v: math.log(v) if v is not None and v > 0 and math.isfinite(v) else np.nan
    x = np.array([(log(p), log(a), np.nan if r is None else r) for _, p, a, r in listings])
    x = np.where(np.isnan(x), np.nanmean(x, axis=0), x)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    expected = solved(x, *np.array([clicks[h[0]] for h in listings], float).T)
    found = {r.house_id: r.score for r in click_score.fitted_click_score(spark, folder).collect()}
    assert len(found) == len(listings)
    np.testing.assert_allclose([found[h[0]] for h in listings], expected, atol=1e-6)


def test_scores_without_clicks_or_spread(spark):
    listings = spark.createDataFrame([("a", 5.0, None, 2), ("b", 5.0, None, None)], "house_id string, total_price double, area double, rooms int")
    daily = spark.createDataFrame([("a", 1, 3), ("b", None, -4), ("c", 9, 9)], "house_id string, click_cnt long, expose_cnt long")
    assert [round(r.score, 6) for r in click_score.listing_scores(listings, daily).collect()] == [0.25, 0.25]
    assert [r.score for r in click_score.listing_scores(listings, daily.limit(0)).collect()] == [None, None]


def test_drift_is_the_largest_distance_of_distributions(spark, folder):
    weeks = {"before": ("20240317", "20240323"), "after": ("20240324", "20240330")}
    values = defaultdict(lambda: {"before": [], "after": []})
    for week, (first, last) in weeks.items():
        for clicked, shown in table(folder, f"user_house_daily WHERE pt BETWEEN '{first}' AND '{last}'", "click_cnt, expose_cnt"):
            known = clicked is not None and shown is not None and clicked + shown != 0
            for name, value in (("click_cnt", clicked), ("expose_cnt", shown), ("ctr", clicked / (clicked + shown) if known else None)):
                values[name][week].append(value)
        for (text,) in table(folder, f"user_snapshots WHERE pt BETWEEN '{first}' AND '{last}'", "search_log"):
            values["age"][week].append(whole(inner(parsed(text), "user", "age")))
    expected = []
    for name, both in values.items():
        a, b = ([v for v in both[w] if v is not None] for w in weeks)
        distance = max((abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b}), default=None) if a and b else None
        missing = [sum(v is None for v in both[w]) / len(both[w]) if both[w] else None for w in weeks]
        expected.append((name, len(a), len(b), *missing, distance))
    assert rows_of(monitoring.feature_drift(spark, folder).collect()) == rows_of(expected)


def test_drift_of_equal_separate_and_empty_periods(spark):
    rows = [("equal", float(v), late) for v in (1, 1, 2) for late in (True, False)]
    rows += [("apart", float(v + 10 * late), late) for v in range(5) for late in (True, False)]
    rows += [("one period", 1.0, True), ("missing", None, True), ("missing", float("nan"), False)]
    found = monitoring.drift(spark.createDataFrame(rows, "feature string, value double, late boolean")).collect()
    assert sorted(map(tuple, found)) == [
        ("apart", 5, 5, 0.0, 0.0, 1.0), ("equal", 3, 3, 0.0, 0.0, 0.0), ("missing", 0, 0, 1.0, 1.0, None), ("one period", 0, 1, None, 0.0, None)]


def text_number(value):
    """A number held in text or JSON, else None."""
    if is_number(value):
        return float(value)
    return float(value) if isinstance(value, str) and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", value) else None


def house_stats(folder, entry):
    return {key[6:-5]: text_number((entries or {}).get(entry)) for key, entries in table(folder, "kv_dump", "key, entries")
            if key.startswith("house:") and key.endswith(":stat")}


def test_prices_of_all_stores_are_aligned(spark, folder):
    master = {h: None if p is None or math.isnan(p) else p for h, p in table(folder, "listings", "house_id, total_price")}
    feed, stored = {}, house_stats(folder, "price")
    for house, ts, offset, price, _ in price_messages(folder):
        feed[house] = max(feed.get(house, (dt.datetime.min,)), (ts, offset, price))
    expected = []
    for house in {*master, *feed, *stored}:
        prices = [master.get(house), feed.get(house, (None,))[-1], stored.get(house)]
        present = [p for p in prices if p is not None]
        expected.append((house, *prices, len(present), max(present) - min(present) if len(present) > 1 else None))
    assert rows_of(monitoring.price_store_reconciliation(spark, folder).collect()) == rows_of(expected)


def test_tables_are_cleaned_before_they_meet_the_log(spark, folder):
    follows = house_stats(folder, "follow_cnt")
    known = lambda v: v is not None and not math.isnan(v)
    kept = [(h, p if known(p) else None, a if known(a) else None) for h, p, a in table(folder, "listings", "house_id, total_price, area")]
    kept = [r for r in kept if (r[1] is None or r[1] <= 1000) and (r[2] is None or r[2] > 0)]
    price, area = statistics.fmean(r[1] for r in kept if r[1] is not None), statistics.median(r[2] for r in kept if r[2] is not None)
    houses = {h: (price if p is None else p, area if a is None else a, 1.0 if follows.get(h) is None else follows[h]) for h, p, a in kept}
    users = defaultdict(list)
    for (text,) in table(folder, "user_snapshots WHERE pt = '20240315'", "search_log"):
        uid, city, age = (inner(parsed(text), "user", k) for k in ("uid", "city_code", "age"))
        if uid is not None and city is not None:
            users[f"{uid}_{city}"].append(text_number(age))
    ages = {k: max((a for a in v if a is not None), default=None) for k, v in users.items()}
    mean = statistics.fmean([a for a in ages.values() if a is not None] or [0])
    expected = []
    for uid, city, house, clicked, shown in table(folder, "user_house_daily WHERE pt = '20240315'", "uid, city_code, house_id, click_cnt, expose_cnt"):
        key = f"{uid}_{city}" if uid is not None and city is not None else None
        age = (mean if ages[key] is None else ages[key]) if key in ages else None
        ctr = clicked / (clicked + shown) if clicked is not None and shown is not None and clicked + shown else None
        expected.append((key, house, age, *houses.get(house, (None,) * 3), ctr, "20240315"))
    assert rows_of(cleaned.cleaned_feature_table(spark, folder).collect()) == rows_of(expected)


def quotient(a, b):
    known = a is not None and b is not None and not math.isnan(a) and not math.isnan(b)
    return a / b if known and b else None


def test_exported_features_hold_all_values(spark, folder):
    clicks = Counter()
    for _, house, data in set(table(folder, "house_events WHERE log_type = 'click'", "event_id, house_id, data")):
        clicks[house] += count(inner(parsed(data), "house", "click")) or 0
    expected = {}
    for house, price, area in table(folder, "listings", "house_id, total_price, area"):
        unit = quotient(price, area)
        expected[f"house:{house}:feat"] = ({} if unit is None else {"unit_price": unit}) | {"clicks": clicks[house]}
    found = {r.key: json.loads(r.value) for r in events.listing_features_kv(spark, folder).collect()}
    assert {k: v.keys() for k, v in found.items()} == {k: v.keys() for k, v in expected.items()}
    assert rows_of((k, *v.values()) for k, v in found.items()) == rows_of((k, *v.values()) for k, v in expected.items())


def test_feature_list_holds_all_values(spark, folder):
    expected = [("unit_price", house, quotient(price, area)) for house, price, area in table(folder, "listings", "house_id, total_price, area")]
    for (line,) in table(folder, "listing_lines", "line"):
        cells = re.split(r"[ \t\n\x0b\f\r]", line) + [""] * 5
        x, a, b = map(text_number, cells[2:5])
        known = x is not None and a is not None and b is not None
        expected.append(("line_score", cells[0] or None, 1 / (1 + math.exp(-(a * x + b))) if known else None))
    assert rows_of(listings.listing_feature_list(spark, folder).collect()) == rows_of(expected)


def test_a_user_with_many_rows_is_split_over_tasks(spark, scratch):
    """Made-up log in which one account has a third of all rows."""
    folder = f"{scratch}/hot-{uuid.uuid4().hex}"
    spark.sql("""SELECT if(id % 3 = 0, 'hot', concat('u', id)) AS uid, 'c' AS city_code, concat('h', id % 50) AS house_id, id % 5 AS click_cnt,
        id % 7 AS expose_cnt, '20240315' AS pt FROM range(60000)""").write.parquet(f"{folder}/user_house_daily.parquet")
    spark.sql("""SELECT concat('{"user":{"uid":"u', id, '","city_code":"c","age":', id % 60, '}}') AS search_log, '20240315' AS pt
        FROM range(60000)""").write.parquet(f"{folder}/user_snapshots.parquet")
    spark.sql("SELECT concat('h', id) AS house_id, 10.0D AS total_price FROM range(50)").write.parquet(f"{folder}/listings.parquet")
    conf = {"autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "64k", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "adaptive.skewJoin.skewedPartitionFactor": "1.5", "adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(f"spark.sql.{key}", value)
        features = users.user_house_features(spark, folder, "20240315")
        hot = [r for r in features.collect() if r.uid == "hot_c"]
        assert len(hot) == 20000 and sum(r.price_weight for r in hot) == pytest.approx(1)
        joins = [line for line in features._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "uid" in line]
        assert "skew=true" in joins[0]
    finally:
        for key, value in before.items():
            spark.conf.set(f"spark.sql.{key}", value)
