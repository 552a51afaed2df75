"""Plain SQL (DuckDB dialect) stating what the jobs return, over the tables
registered as views under their own names.  The tests run each statement in
DuckDB and compare its rows with the Spark job's rows."""

# Shared fragments: cells of a line split at every single white-space
# character, a strict decimal number, and a whole number in text.
_CELLS = r"regexp_split_to_array({line}, '[ \t\n\x0B\f\r]')"
_NUM = r"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({x} AS DOUBLE) END)"
_INT = r"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN CAST(trim({x}) AS BIGINT) END)"
_JSTR = "(CASE WHEN json_valid({j}) THEN json_extract_string({j}, '{p}') END)"


def _cells(line: str) -> str:
    return _CELLS.format(line=line)


def _num(x: str) -> str:
    return _NUM.format(x=x)


def _int(x: str) -> str:
    return _INT.format(x=x)


def _jstr(j: str, path: str) -> str:
    return _JSTR.format(j=j, p=path)


def _cell(i: int) -> str:
    return f"nullif(c[{i + 1}], '')"


CHEAP_LISTINGS = """
SELECT house_id, city_code, total_price, area, rooms, listed_at, status, title
FROM listings WHERE total_price <= 300.0
"""

MID_SIZE_OR_LARGE_LISTINGS = """
SELECT house_id, area, rooms FROM listings
WHERE (area >= 60.0 AND area < 120.0) OR rooms >= 4
"""

RECENT_EVENTS = """
SELECT event_id, house_id, log_type, create_time FROM house_events
WHERE create_time >= TIMESTAMP '2024-03-24 00:00:00' AND create_time < TIMESTAMP '2024-03-31 00:00:00'
"""

UNIT_PRICE = """
SELECT house_id,
       CASE WHEN area = 0 OR isnan(area) OR isnan(total_price) THEN NULL ELSE total_price / area END AS unit_price
FROM listings
"""

CLICKS_BY_HOUSE = """
SELECT house_id, count(click_cnt) AS n, sum(click_cnt)::BIGINT AS total
FROM user_house_daily WHERE house_id IS NOT NULL GROUP BY house_id
"""

CLICK_VALUES_BY_HOUSE = f"""
WITH v AS (SELECT house_id, {_int(_jstr('data', '$.house.click'))} AS click FROM house_events
           WHERE house_id IS NOT NULL)
SELECT house_id, count(click) AS n, sum(click)::BIGINT AS total FROM v GROUP BY house_id
"""

_EVENT_VALUE = (
    f"CASE WHEN log_type = 'click' THEN {_int(_jstr('data', '$.house.click'))} "
    f"WHEN log_type = 'exposure' THEN {_int(_jstr('data', '$.house.exposure'))} END"
)

CLICKS_AND_EXPOSURES_BY_HOUSE = f"""
WITH v AS (SELECT house_id, log_type, {_EVENT_VALUE} AS value FROM house_events
           WHERE house_id IS NOT NULL AND log_type IN ('click', 'exposure')),
c AS (SELECT house_id, sum(value)::BIGINT AS clicks FROM v WHERE log_type = 'click' GROUP BY house_id),
e AS (SELECT house_id, sum(value)::BIGINT AS exposures FROM v WHERE log_type = 'exposure' GROUP BY house_id)
SELECT coalesce(c.house_id, e.house_id) AS house_id, clicks, exposures FROM c FULL OUTER JOIN e USING (house_id)
"""

WEEKLY_HOUSE_CTR = f"""
WITH once AS (SELECT DISTINCT ON (event_id) event_id, house_id, log_type, data FROM house_events
              WHERE create_time >= TIMESTAMP '2024-03-24' AND create_time < TIMESTAMP '2024-03-31'
                AND house_id IS NOT NULL AND log_type IN ('click', 'exposure')),
v AS (SELECT house_id, log_type, {_EVENT_VALUE} AS value FROM once),
t AS (SELECT house_id,
             coalesce(sum(value) FILTER (WHERE log_type = 'click'), 0)::BIGINT AS clicks,
             coalesce(sum(value) FILTER (WHERE log_type = 'exposure'), 0)::BIGINT AS exposures
      FROM v GROUP BY house_id)
SELECT house_id, clicks, exposures, clicks / nullif(clicks + exposures, 0) AS ctr FROM t
"""

USER_CTR = f"""
WITH once AS (SELECT DISTINCT ON (event_id) event_id, uid, log_type, data FROM house_events
              WHERE uid IS NOT NULL AND log_type IN ('click', 'exposure')),
v AS (SELECT uid, log_type, {_EVENT_VALUE} AS value FROM once),
t AS (SELECT uid,
             coalesce(sum(value) FILTER (WHERE log_type = 'click'), 0)::BIGINT AS clicks,
             coalesce(sum(value) FILTER (WHERE log_type = 'exposure'), 0)::BIGINT AS exposures
      FROM v GROUP BY uid)
SELECT uid, clicks, exposures, clicks / nullif(clicks + exposures, 0) AS ctr FROM t
"""

CITY_CTR = """
WITH t AS (SELECT l.city_code, coalesce(sum(d.click_cnt), 0)::BIGINT AS clicks,
                  coalesce(sum(d.expose_cnt), 0)::BIGINT AS exposures
           FROM user_house_daily d JOIN listings l ON d.house_id = l.house_id
           WHERE l.city_code IS NOT NULL GROUP BY l.city_code)
SELECT city_code, clicks, exposures, clicks / nullif(clicks + exposures, 0) AS ctr FROM t
"""

HOUSE_TOTALS_CTR = """
WITH t AS (SELECT house_id, coalesce(sum(click_cnt), 0)::BIGINT AS clicks,
                  coalesce(sum(expose_cnt), 0)::BIGINT AS exposures
           FROM user_house_daily WHERE house_id IS NOT NULL GROUP BY house_id)
SELECT house_id, clicks, exposures, clicks / nullif(clicks + exposures, 0) AS ctr FROM t
"""

DAILY_CTR = """
SELECT uid, city_code, house_id, click_cnt, expose_cnt, pt,
       click_cnt::DOUBLE / nullif(click_cnt + expose_cnt, 0) AS ctr
FROM user_house_daily
"""

DAILY_WITH_LISTING = """
SELECT d.uid, d.house_id, d.click_cnt, d.expose_cnt, d.pt, l.total_price, l.area, l.rooms
FROM user_house_daily d LEFT JOIN listings l ON d.house_id = l.house_id
"""

DAILY_ROWS_OF_LARGE_HOUSES = """
SELECT uid, city_code, house_id, click_cnt, expose_cnt, pt FROM user_house_daily
WHERE house_id IN (SELECT house_id FROM listings WHERE rooms >= 5)
"""

UID_ONE_HOT = """
WITH v AS (SELECT uid, (dense_rank() OVER (ORDER BY uid) - 1)::INTEGER AS uid_index
           FROM (SELECT DISTINCT uid FROM user_house_daily WHERE uid IS NOT NULL))
SELECT d.uid, d.house_id, d.pt, v.uid_index,
       (SELECT count(DISTINCT uid) FROM user_house_daily)::INTEGER AS uid_size
FROM user_house_daily d LEFT JOIN v ON d.uid = v.uid
"""

EXPOSURE_RUNNING_INDEX = """
WITH r AS (SELECT house_id, pt, uid, city_code, click_cnt, expose_cnt,
                  row_number() OVER (PARTITION BY house_id ORDER BY pt NULLS FIRST, uid NULLS FIRST,
                      city_code NULLS FIRST, click_cnt NULLS FIRST, expose_cnt NULLS FIRST)::BIGINT AS idx
           FROM user_house_daily WHERE house_id IS NOT NULL AND expose_cnt IS NOT NULL)
SELECT *, (expose_cnt + idx)::BIGINT AS value FROM r
"""

COUNT_STATISTICS = """
WITH s AS (SELECT 'click_cnt' AS column_name, click_cnt::DOUBLE AS value FROM user_house_daily
           UNION ALL SELECT 'expose_cnt', expose_cnt::DOUBLE FROM user_house_daily)
SELECT column_name, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS missing,
       count(DISTINCT value) AS n_distinct, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_samp(value) AS stddev, median(value) AS median
FROM s GROUP BY column_name
"""

LISTING_STATISTICS = """
WITH s AS (SELECT 'total_price' AS column_name, CASE WHEN NOT isnan(total_price) THEN total_price END AS value
           FROM listings
           UNION ALL SELECT 'area', CASE WHEN NOT isnan(area) THEN area END FROM listings
           UNION ALL SELECT 'rooms', rooms::DOUBLE FROM listings)
SELECT column_name, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS missing,
       count(DISTINCT value) AS n_distinct, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_samp(value) AS stddev, median(value) AS median
FROM s GROUP BY column_name
"""

PRICE_FILLED_WITH_MEAN = """
SELECT house_id, CASE WHEN total_price IS NULL OR isnan(total_price)
                      THEN (SELECT avg(total_price) FROM listings WHERE NOT isnan(total_price))
                      ELSE total_price END AS total_price
FROM listings
"""

AREA_FILLED_WITH_MEDIAN = """
SELECT house_id, CASE WHEN area IS NULL OR isnan(area)
                      THEN (SELECT median(area) FROM listings WHERE NOT isnan(area))
                      ELSE area END AS area
FROM listings
"""

CLEANED_LISTINGS = """
WITH l AS (SELECT house_id, CASE WHEN NOT isnan(total_price) THEN total_price END AS p,
                  CASE WHEN NOT isnan(area) THEN area END AS a FROM listings),
s AS (SELECT (SELECT avg(p) FROM l WHERE p <= 1000.0) AS mp, (SELECT median(a) FROM l WHERE a > 0) AS ma)
SELECT house_id, coalesce(p, s.mp) AS total_price, coalesce(a, s.ma) AS area
FROM l, s WHERE (p IS NULL OR p <= 1000.0) AND (a IS NULL OR a > 0)
"""

PRICE_SHARE_OF_CITY = """
WITH t AS (SELECT city_code, sum(total_price) AS total FROM listings
           WHERE city_code IS NOT NULL AND total_price IS NOT NULL GROUP BY city_code)
SELECT l.house_id, l.city_code, l.total_price,
       CASE WHEN t.total = 0 THEN NULL ELSE l.total_price / t.total END AS weight
FROM listings l LEFT JOIN t ON l.city_code = t.city_code
"""

LATEST_PRICE_MESSAGE = """
SELECT msg_offset, msg_partition, msg_time, msg_key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_time DESC, msg_offset DESC) AS r
  FROM price_msgs WHERE msg_key IS NOT NULL) WHERE r = 1
"""

ALL_MESSAGES = """
SELECT msg_offset, msg_partition, msg_time, msg_key, value FROM price_msgs
UNION ALL
SELECT msg_offset, msg_partition, msg_time, msg_key, value FROM area_msgs
"""

RECOMMENDED_DOCS = """
WITH j AS (SELECT event_id, data FROM house_events
           WHERE json_valid(data) AND json_type(json_extract(data, '$.docs')) = 'ARRAY')
SELECT event_id, json_extract_string(data, '$.fq') AS fq, (u.i - 1)::INTEGER AS pos,
       json_extract_string(data, '$.docs[' || (u.i - 1) || ']') AS doc
FROM j, LATERAL (SELECT unnest(range(1, json_array_length(json_extract(data, '$.docs'))::BIGINT + 1)) AS i) u
"""

RECOMMEND_DOC_COUNTS = """
WITH once AS (SELECT DISTINCT ON (event_id) event_id, data FROM house_events
              WHERE log_type = 'recommend' AND json_valid(data)
                AND json_type(json_extract(data, '$.docs')) = 'ARRAY'),
d AS (SELECT json_extract_string(data, '$.fq') AS fq, unnest(json_extract_string(data, '$.docs[*]')) AS house_id
      FROM once)
SELECT house_id, count(*) AS shown, count(DISTINCT fq) AS sources FROM d
WHERE house_id IS NOT NULL GROUP BY house_id
"""

_USER = {
    "uid": _jstr("search_log", "$.user.uid"),
    "city": _jstr("search_log", "$.user.city_code"),
    "age": _jstr("search_log", "$.user.age"),
    "edu": _jstr("search_log", "$.user.edu"),
}

USER_PATHS = f"""
SELECT {_USER['uid']} AS uid, {_USER['city']} AS city_code, {_USER['age']} AS age, {_USER['edu']} AS edu
FROM user_snapshots
"""

USER_KEYS = f"""
SELECT {_USER['uid']} || '_' || {_USER['city']} AS user_key, pt FROM user_snapshots
"""

USER_AGE_SETS = f"""
WITH u AS (SELECT {_USER['uid']} || '_' || {_USER['city']} AS user_key, pt,
                  {_int(_USER['age'])}::INTEGER AS age FROM user_snapshots),
s AS (SELECT user_key, list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))) AS age_set
      FROM u WHERE user_key IS NOT NULL GROUP BY user_key)
SELECT u.user_key, u.pt, u.age, coalesce(s.age_set, CASE WHEN u.user_key IS NOT NULL THEN [] END) AS age_set
FROM u LEFT JOIN s ON u.user_key = s.user_key
"""

LATEST_PROFILE = f"""
WITH u AS (SELECT {_USER['uid']} || '_' || {_USER['city']} AS user_key, pt,
                  {_int(_USER['age'])}::INTEGER AS age, nullif(lower(trim({_USER['edu']})), '') AS edu
           FROM user_snapshots),
k AS (SELECT * FROM u WHERE user_key IS NOT NULL)
SELECT user_key,
       arg_max(age, (pt, age)) FILTER (WHERE age IS NOT NULL) AS age,
       (SELECT min(edu) FROM k k2 WHERE k2.user_key = k.user_key AND k2.edu IS NOT NULL
          AND k2.pt = (SELECT max(pt) FROM k k3 WHERE k3.user_key = k.user_key AND k3.edu IS NOT NULL)) AS edu,
       max(pt) AS last_pt
FROM k GROUP BY user_key
"""

_SHOW = {
    "code": _jstr("line", "$.house.house_code"),
    "cnt": _int(_jstr("line", "$.house.total_showing_cnt")),
    "dt": _jstr("line", "$.dt"),
}

LATEST_SHOWING = f"""
WITH s AS (SELECT {_SHOW['code']} AS house_id, {_SHOW['cnt']} AS c, {_SHOW['dt']} AS dt FROM showing_lines),
ok AS (SELECT * FROM s WHERE house_id IS NOT NULL AND c IS NOT NULL)
SELECT house_id, max(dt) AS dt, arg_max(c, (dt, c)) AS total_showing_cnt FROM ok GROUP BY house_id
"""

SCAN_SHOWINGS = f"""
WITH s AS (SELECT line, coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS ok
           FROM showing_lines)
SELECT CASE WHEN ok THEN {_SHOW['code']} END AS house_code,
       CASE WHEN ok THEN {_SHOW['cnt']} END AS total_showing_cnt,
       CASE WHEN ok THEN {_SHOW['dt']} END AS dt,
       NOT ok AS malformed
FROM s
"""

LINE_COUNTS = "SELECT line, count(*) AS n FROM showing_lines GROUP BY line"

_L = f"(SELECT line, {_cells('line')} AS c FROM listing_lines)"
_R = f"(SELECT line, {_cells('line')} AS c FROM rating_lines)"

SELECT_LISTING_FIELDS = f"SELECT {_cell(0)} AS house_id, {_cell(3)} AS b FROM {_L}"

CAST_LISTING_FIELDS = f"""
SELECT {_cell(0)} AS house_id,
       CASE WHEN json_valid(c[2]) AND json_type(json_extract(c[2], '$.house.age')) IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(c[2], '$.house.age') AS INTEGER) END AS age,
       {_num('c[3]')} AS a, {_num('c[4]')} AS b, {_num('c[5]')} AS x
FROM {_L}
"""

KEY_BY_JSON_PATH = f"""
SELECT {_jstr('c[2]', '$.house.houseid')} AS house_id, {_num('c[3]')} AS a FROM {_L}
"""

SCAN_RATINGS = f"""
SELECT {_cell(0)} AS house_id, {_cell(1)} AS kind, {_num('c[3]')} AS a, {_cell(3)} AS tag FROM {_R}
"""

FILL_B_CONSTANT = f"SELECT {_cell(0)} AS house_id, coalesce({_num('c[4]')}, 4.0) AS b FROM {_L}"

FILL_BLANK_LISTING_CELLS = f"""
SELECT line, list_transform(c, lambda x: CASE WHEN x = '' THEN '4' ELSE x END) AS cells FROM {_L}
"""

LISTING_FORMULA_VALUE = f"""
SELECT {_cell(0)} AS house_id, {_num('c[3]')} * {_num('c[5]')} + {_num('c[4]')} AS value FROM {_L}
"""

LISTING_SIGMOID = f"""
SELECT house_id, z, 1 / (1 + exp(-z)) AS s FROM (SELECT {_cell(0)} AS house_id, {_num('c[5]')} AS z FROM {_L})
"""

LISTING_POSITIONAL_SCORE = f"""
SELECT line, 1 / (1 + exp(-({_num('c[4]')} * {_num('c[3]')} + {_num('c[5]')}))) AS score FROM {_L}
"""

_F = "coalesce(nullif(c[{i}], ''), '4')"

LISTING_POSITIONAL_SCORE_FILLED = f"""
SELECT line, 1 / (1 + exp(-({_num(_F.format(i=4))} * {_num(_F.format(i=3))} + {_num(_F.format(i=5))}))) AS score
FROM {_L}
"""

RATING_PRODUCT = f"""
SELECT house_id, product(a) AS product FROM
  (SELECT {_cell(0)} AS house_id, {_num('c[3]')} AS a FROM {_R}) WHERE house_id IS NOT NULL GROUP BY house_id
"""

_SCORE_VARS = f"""
WITH l AS (SELECT {_cell(0)} AS house_id, {_num(_jstr('c[2]', '$.house.age'))} AS x,
                  coalesce({_num('c[4]')}, 4.0) AS b FROM {_L}),
r AS (SELECT {_cell(0)} AS house_id, coalesce({_num('c[3]')}, 3.0) AS a FROM {_R}),
v AS (SELECT l.house_id, x, a, b FROM l JOIN r ON l.house_id = r.house_id)
"""

KEYED_SCORE = _SCORE_VARS + "SELECT house_id, 1 / (1 + exp(-(a * x + b))) AS score FROM v"

TWO_STAGE_SCORE = _SCORE_VARS + "SELECT house_id, x, a, b, 1 / (1 + exp(-(a * x + b))) AS score FROM v"

JOIN_LISTING_SHOWINGS = f"""
WITH l AS (SELECT {_cell(0)} AS house_id, {_num('c[3]')} AS a FROM {_L}),
s AS (SELECT {_SHOW['code']} AS house_id, {_SHOW['cnt']} AS showings FROM showing_lines)
SELECT coalesce(l.house_id, s.house_id) AS house_id, a, showings FROM l FULL OUTER JOIN s ON l.house_id = s.house_id
"""

_STAT = "(SELECT regexp_extract(key, '^house:(.*):stat$', 1) AS house_id, entries FROM kv_dump WHERE type = 'map' AND key LIKE 'house:%:stat')"

JOINED_HOUSE_VARIABLES = f"""
WITH s AS (SELECT {_SHOW['code']} AS house_id, {_SHOW['cnt']} AS showings FROM showing_lines),
f AS (SELECT house_id, {_int("entries['follow_cnt']")} AS follows FROM {_STAT})
SELECT l.house_id, l.total_price AS price, s.showings, f.follows
FROM listings l JOIN s ON l.house_id = s.house_id JOIN f ON l.house_id = f.house_id
"""

COMBINED_OPERATOR_TREE = f"""
WITH f AS (SELECT house_id, {_num("entries['follow_cnt']")} AS fc, {_num("entries['visit_cnt']")} AS vc FROM {_STAT})
SELECT l.house_id,
       CASE WHEN l.total_price = 0 OR isnan(l.total_price) THEN NULL ELSE (fc + vc) / l.total_price END AS value
FROM listings l JOIN f ON l.house_id = f.house_id
"""

FLATTENED_SNAPSHOT = """
SELECT key, type, unnest(map_keys(entries)) AS name, NULL::INTEGER AS pos, unnest(map_values(entries)) AS value
FROM kv_dump WHERE type = 'map'
UNION ALL SELECT key, type, NULL, NULL::INTEGER, unnest(items) FROM kv_dump WHERE type = 'set'
UNION ALL SELECT key, type, NULL, (generate_subscripts(items, 1) - 1)::INTEGER, unnest(items)
FROM kv_dump WHERE type = 'list'
"""

MULTI_STORE_SCORE = f"""
WITH a AS (SELECT house_id, a FROM (SELECT {_cell(0)} AS house_id, coalesce({_num('c[3]')}, 1.0) AS a FROM {_R})
           WHERE house_id IS NOT NULL AND a <= 5.0),
x AS (SELECT {_SHOW['code']} AS house_id, {_SHOW['cnt']}::DOUBLE AS x FROM showing_lines),
b AS (SELECT house_id, {_num("entries['follow_cnt']")} AS b FROM {_STAT}),
d AS (SELECT house_id, CASE WHEN NOT isnan(area) THEN area END AS d FROM listings)
SELECT a.house_id, 1 / (1 + exp(-(a * x + CASE WHEN d = 0 THEN NULL ELSE b / d END))) AS score
FROM a JOIN x ON a.house_id = x.house_id JOIN b ON a.house_id = b.house_id JOIN d ON a.house_id = d.house_id
"""

LISTING_ATTRIBUTES = "SELECT house_id, city_code, total_price, area, rooms FROM listings"

CLIENT_CTR = f"""
WITH once AS (SELECT DISTINCT event_id, lower(trim(client)) AS client, log_type, data FROM house_events
              WHERE log_type IN ('click', 'exposure')),
v AS (SELECT client, log_type, {_EVENT_VALUE} AS value FROM once),
t AS (SELECT client,
             coalesce(sum(value) FILTER (WHERE log_type = 'click'), 0)::BIGINT AS clicks,
             coalesce(sum(value) FILTER (WHERE log_type = 'exposure'), 0)::BIGINT AS exposures
      FROM v GROUP BY client)
SELECT client, clicks, exposures, clicks / nullif(clicks + exposures, 0) AS ctr FROM t
"""

HOUSE_DAILY_CTR = f"""
WITH once AS (SELECT DISTINCT event_id, house_id, strftime(create_time, '%Y%m%d') AS day, log_type, data
              FROM house_events WHERE house_id IS NOT NULL AND log_type IN ('click', 'exposure')),
v AS (SELECT house_id, day, log_type, {_EVENT_VALUE} AS value FROM once),
t AS (SELECT house_id, day,
             coalesce(sum(value) FILTER (WHERE log_type = 'click'), 0)::BIGINT AS clicks,
             coalesce(sum(value) FILTER (WHERE log_type = 'exposure'), 0)::BIGINT AS exposures
      FROM v GROUP BY house_id, day)
SELECT house_id, day, clicks, exposures, clicks / nullif(clicks + exposures, 0) AS ctr FROM t
"""

LATE_ARRIVAL_COUNTS = """
WITH e AS (SELECT DISTINCT event_id, pt, CAST(create_time AS DATE) AS happened FROM house_events),
d AS (SELECT pt, date_diff('day', happened, strptime(pt, '%Y%m%d')::DATE) AS delay FROM e)
SELECT pt, count(*) AS events, count(*) FILTER (WHERE delay > 0) AS late, max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY pt
"""

HOUSE_TAG_COUNTS = """
WITH t AS (SELECT DISTINCT regexp_extract(key, '^house:(.*):tags$', 1) AS house_id, unnest(items) AS tag
           FROM kv_dump WHERE type = 'set' AND key LIKE 'house:%:tags'),
p AS (SELECT house_id, CASE WHEN area = 0 OR isnan(area) OR isnan(total_price) THEN NULL
                            ELSE total_price / area END AS unit_price FROM listings)
SELECT tag, count(*) AS listings, avg(unit_price) AS mean_unit_price
FROM t JOIN p USING (house_id) WHERE tag IS NOT NULL GROUP BY tag
"""

RECENT_VIEW_RECALL = """
WITH r AS (SELECT DISTINCT regexp_extract(key, '^user:(.*):recent$', 1) AS uid, unnest(items) AS house_id
           FROM kv_dump WHERE type = 'list' AND key LIKE 'user:%:recent'),
c AS (SELECT DISTINCT uid, house_id FROM house_events
      WHERE log_type = 'click' AND uid IS NOT NULL AND house_id IS NOT NULL),
u AS (SELECT r.uid, count(*) AS recent, count(c.uid) AS clicked
      FROM r LEFT JOIN c ON r.uid = c.uid AND r.house_id = c.house_id WHERE r.house_id IS NOT NULL GROUP BY r.uid)
SELECT uid, recent, clicked, clicked::DOUBLE / nullif(recent, 0) AS share FROM u
"""

HOUSE_FUNNEL = f"""
WITH once AS (SELECT DISTINCT ON (event_id) event_id, house_id, log_type, data FROM house_events
              WHERE house_id IS NOT NULL AND log_type IN ('click', 'exposure')),
v AS (SELECT house_id, log_type, {_EVENT_VALUE} AS value FROM once),
t AS (SELECT house_id, coalesce(sum(value) FILTER (WHERE log_type = 'click'), 0)::BIGINT AS clicks,
             coalesce(sum(value) FILTER (WHERE log_type = 'exposure'), 0)::BIGINT AS exposures
      FROM v GROUP BY house_id),
r AS (SELECT DISTINCT ON (event_id) event_id, data FROM house_events
      WHERE log_type = 'recommend' AND json_valid(data) AND json_type(json_extract(data, '$.docs')) = 'ARRAY'),
s AS (SELECT house_id, count(*) AS shown FROM
        (SELECT unnest(json_extract_string(data, '$.docs[*]')) AS house_id FROM r) WHERE house_id IS NOT NULL
      GROUP BY house_id),
f AS (SELECT coalesce(s.house_id, t.house_id) AS house_id, coalesce(shown, 0)::BIGINT AS shown,
             coalesce(exposures, 0)::BIGINT AS exposures, coalesce(clicks, 0)::BIGINT AS clicks
      FROM s FULL OUTER JOIN t ON s.house_id = t.house_id)
SELECT *, clicks / nullif(clicks + exposures, 0) AS ctr, clicks / nullif(shown, 0) AS show_to_click FROM f
"""

SESSION_ACTIVITY = """
WITH e AS (SELECT DISTINCT event_id, session_id, house_id, log_type, create_time FROM house_events
           WHERE session_id IS NOT NULL)
SELECT session_id, count(*) AS events, count(DISTINCT house_id) AS houses,
       count(*) FILTER (WHERE log_type = 'click') AS click_rows, min(create_time) AS first_at,
       max(create_time) AS last_at, epoch_us(max(create_time) - min(create_time)) / 1e6 AS seconds
FROM e GROUP BY session_id
"""

HOUSE_FEATURE_TABLE = f"""
WITH c AS ({WEEKLY_HOUSE_CTR}),
r AS (SELECT DISTINCT ON (event_id) event_id, data FROM house_events
      WHERE log_type = 'recommend' AND json_valid(data) AND json_type(json_extract(data, '$.docs')) = 'ARRAY'),
s AS (SELECT house_id, count(*) AS shown FROM
        (SELECT unnest(json_extract_string(data, '$.docs[*]')) AS house_id FROM r) WHERE house_id IS NOT NULL
      GROUP BY house_id),
sh AS ({LATEST_SHOWING}),
k AS (SELECT house_id, {_num("entries['follow_cnt']")} AS follow_cnt, {_num("entries['visit_cnt']")} AS visit_cnt
      FROM {_STAT}),
ra AS (SELECT house_id, count(a) AS rating_n, avg(a) AS rating_mean FROM
         (SELECT {_cell(0)} AS house_id, {_num('c[3]')} AS a FROM {_R}) WHERE house_id IS NOT NULL GROUP BY house_id)
SELECT l.house_id, l.city_code,
       CASE WHEN l.area = 0 OR isnan(l.area) OR isnan(l.total_price) THEN NULL ELSE l.total_price / l.area END
         AS unit_price,
       coalesce(c.clicks, 0)::BIGINT AS clicks_7d, coalesce(c.exposures, 0)::BIGINT AS exposures_7d, c.ctr AS ctr_7d,
       coalesce(s.shown, 0)::BIGINT AS shown, sh.total_showing_cnt AS showings, k.follow_cnt, k.visit_cnt,
       coalesce(ra.rating_n, 0)::BIGINT AS rating_n, ra.rating_mean
FROM listings l
LEFT JOIN c ON l.house_id = c.house_id LEFT JOIN s ON l.house_id = s.house_id
LEFT JOIN sh ON l.house_id = sh.house_id LEFT JOIN k ON l.house_id = k.house_id
LEFT JOIN ra ON l.house_id = ra.house_id
"""

USER_FEATURE_TABLE = f"""
WITH e AS (SELECT DISTINCT event_id, uid, session_id, house_id, log_type, lower(trim(client)) AS client
           FROM house_events WHERE uid IS NOT NULL),
pu AS (SELECT uid, count(DISTINCT session_id) AS sessions,
              count(DISTINCT house_id) FILTER (WHERE log_type = 'click') AS houses_clicked FROM e GROUP BY uid),
pc AS (SELECT uid, client, count(*) AS n FROM e GROUP BY uid, client),
top AS (SELECT uid, arg_min(client, (-n, client)) AS top_client FROM pc GROUP BY uid),
c AS ({USER_CTR}),
r AS ({RECENT_VIEW_RECALL})
SELECT pu.uid, coalesce(c.clicks, 0)::BIGINT AS clicks, coalesce(c.exposures, 0)::BIGINT AS exposures, c.ctr,
       pu.sessions, pu.houses_clicked, top.top_client, coalesce(r.recent, 0)::BIGINT AS recent,
       coalesce(r.clicked, 0)::BIGINT AS recent_clicked
FROM pu LEFT JOIN top ON pu.uid = top.uid LEFT JOIN c ON pu.uid = c.uid LEFT JOIN r ON pu.uid = r.uid
"""

# Different users per house over seven days, for every day from the first to the last visit.
WEEKLY_VISITORS = """
WITH visits AS (SELECT DISTINCT house_id, uid, CAST(create_time AS DATE) AS visited FROM house_events
                WHERE log_type = 'click' AND uid IS NOT NULL AND house_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY)) AS DATE) AS day FROM visits)
SELECT house_id, day, count(DISTINCT uid) AS visitors
FROM days JOIN visits ON visited BETWEEN day - 6 AND day GROUP BY house_id, day"""

# Every listing beside the median unit price of the others of its city and size.
COMPARABLE_PRICES = """
WITH known AS (SELECT house_id, city_code, CASE WHEN total_price > 0 AND isfinite(total_price) THEN total_price END AS price,
                      CASE WHEN area > 0 AND isfinite(area) THEN area END AS area FROM listings),
homes AS (SELECT house_id, city_code, floor(area) AS size, price / area AS unit_price FROM known)
SELECT h.house_id, h.unit_price, count(o.house_id) AS comparables, median(o.unit_price) AS typical_price,
       h.unit_price / median(o.unit_price) AS ratio
FROM homes h LEFT JOIN homes o ON o.city_code = h.city_code AND abs(o.size - h.size) <= 10
                              AND o.house_id <> h.house_id AND o.unit_price IS NOT NULL
GROUP BY h.house_id, h.unit_price"""

# Clicks per user and house, halved for every week up to the last one.
USER_HOUSE_INTEREST = """
WITH clicks AS (SELECT uid, house_id, click_cnt, try_strptime(pt, '%Y%m%d') AS day FROM user_house_daily
                WHERE uid IS NOT NULL AND click_cnt > 0 AND day IS NOT NULL),
dated AS (SELECT *, max(day) OVER (PARTITION BY uid, house_id) AS last FROM clicks)
SELECT uid, house_id, CAST(sum(click_cnt) AS BIGINT) AS clicks, sum(click_cnt * pow(0.5, date_diff('day', day, last) / 7)) AS interest,
       strftime(max(last), '%Y%m%d') AS last_day
FROM dated GROUP BY uid, house_id"""
