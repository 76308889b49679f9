"""Expected-result SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same result as the job of the same name in
``mobilog.plans.jobs``, over views named like the input tables.  The SQL is
formulated independently of the Spark operators (plain windows over whole
groups, recursive CTEs, direct joins), so comparing the two checks the
skew-safe formulations against the straightforward ones.  Tests run both at
small scale.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared fragments

_NOT_BLANK = "({c} IS NOT NULL AND trim({c}, ' ') <> '')"

CLEAN_CONDITION = " AND ".join(
    [_NOT_BLANK.format(c=c) for c in ("deviceid", "eventid", "sessionid")]
    + ["properties IS NOT NULL", "cardinality(properties) > 0",
       "\"timestamp\" IS NOT NULL", "CAST(epoch_ms(\"timestamp\") AS DATE) = dt"])

RAW_COLS = ("account, appid, appversion, carrier, deviceid, devicetype, eventid, ip, latitude, longitude, "
            "nettype, osname, osversion, properties, releasechannel, resolution, sessionid, \"timestamp\", dt")

_CLEAN_CTE = f"clean AS (SELECT {RAW_COLS} FROM app_event_log WHERE {CLEAN_CONDITION})"


def _split_cte(gap_ms: int = 15000, name: str = "split") -> str:
    return f"""
_d_{name} AS (SELECT DISTINCT dt, sessionid, "timestamp" FROM clean),
_g_{name} AS (
  SELECT dt, sessionid, "timestamp",
         CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > {gap_ms}
              THEN 1 ELSE 0 END AS brk
  FROM _d_{name} WINDOW w AS (PARTITION BY dt, sessionid ORDER BY "timestamp")),
_p_{name} AS (
  SELECT dt, sessionid, "timestamp",
         sum(brk) OVER (PARTITION BY dt, sessionid ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) - 1 AS part
  FROM _g_{name}),
{name} AS (
  SELECT c.*, c.sessionid || '-' || CAST(p.part AS VARCHAR) AS newsessionid
  FROM clean c JOIN _p_{name} p USING (dt, sessionid, "timestamp"))"""


def _valid(lat: str = "latitude", lon: str = "longitude") -> str:
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
            f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)")


def _geohash(lat: str = "latitude", lon: str = "longitude") -> str:
    ok = _valid(lat, lon)
    lon_idx = f"CAST(least(floor((round(CASE WHEN {ok} THEN {lon} ELSE 0 END, 6) + 180.0) * 8192.0 / 360.0), 8191) AS BIGINT)"
    lat_idx = f"CAST(least(floor((round(CASE WHEN {ok} THEN {lat} ELSE 0 END, 6) + 90.0) * 4096.0 / 180.0), 4095) AS BIGINT)"
    # Bit 2j of the 25-bit code is longitude bit j, bit 2j+1 latitude bit j.
    terms = [f"(((({lon_idx}) >> {j}) & 1) << {2 * j})" for j in range(13)]
    terms += [f"(((({lat_idx}) >> {j}) & 1) << {2 * j + 1})" for j in range(12)]
    code = "(" + " | ".join(terms) + ")"
    chars = [f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((({code}) >> {20 - 5 * i}) & 31 AS INTEGER) + 1, 1)"
             for i in range(5)]
    return f"(CASE WHEN {_valid(lat, lon)} THEN {' || '.join(chars)} END)"


_DIM_CTE = f"""
dim AS (
  SELECT p.areaname AS province, c.areaname AS city, d.areaname AS region, s.areaname AS street,
         s.bd09_lng AS longitude, s.bd09_lat AS latitude, {_geohash('s.bd09_lat', 's.bd09_lng')} AS geohash5
  FROM area_nodes p JOIN area_nodes c ON c.parentid = p.id JOIN area_nodes d ON d.parentid = c.id
       JOIN area_nodes s ON s.parentid = d.id
  WHERE p.parentid = 0)"""

_CELL_CTE = """
cell_best AS (
  SELECT geohash5, province AS d_province, city AS d_city, region AS d_district FROM (
    SELECT *, row_number() OVER (PARTITION BY geohash5 ORDER BY province NULLS FIRST, city NULLS FIRST,
                                 region NULLS FIRST) AS rn
    FROM dim WHERE geohash5 IS NOT NULL) WHERE rn = 1)"""

_REPLY_CTE = """
reply_best AS (
  SELECT latitude AS r_lat, longitude AS r_lon, province AS r_province, city AS r_city, district AS r_district
  FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY province, city NULLS FIRST,
                                     district NULLS FIRST) AS rn
        FROM geo_replies WHERE province IS NOT NULL) WHERE rn = 1)"""


def _enriched_cte(source: str, with_dim: bool = True, name: str = "detail") -> str:
    cell_join = "LEFT JOIN cell_best cb ON cb.geohash5 = e._cell" if with_dim else ""
    d_hit = "cb.geohash5 IS NOT NULL" if with_dim else "FALSE"
    d_col = (lambda c: f"cb.d_{c}") if with_dim else (lambda c: "NULL")
    cols = ", ".join(
        f"CASE WHEN NOT e._ok THEN NULL WHEN {d_hit} THEN {d_col(c)} "
        f"WHEN rb.r_lat IS NOT NULL THEN rb.r_{c} ELSE '未知' END AS {c}"
        for c in ("province", "city", "district"))
    source_col = (f"CASE WHEN NOT e._ok THEN 'no_point' WHEN {d_hit} THEN 'dimension' "
                  f"WHEN rb.r_lat IS NOT NULL THEN 'reply' ELSE 'unknown' END AS geo_source")
    return f"""
_e_{name} AS (SELECT *, {_valid()} AS _ok, round(latitude, 6) AS _lat, round(longitude, 6) AS _lon,
                     {_geohash()} AS _cell FROM {source}),
{name} AS (
  SELECT e.* EXCLUDE (_ok, _lat, _lon, _cell), {cols}, {source_col}
  FROM _e_{name} e {cell_join}
  LEFT JOIN reply_best rb ON e._ok AND NOT ({d_hit}) AND rb.r_lat = e._lat AND rb.r_lon = e._lon)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_SESSIONS_CTE = """
sessions AS (
  SELECT dt, deviceid, newsessionid, province, city, district, devicetype,
         arg_min(properties['url'], ("timestamp", properties['url']))
           FILTER (WHERE eventid = 'pageView' AND properties['url'] IS NOT NULL) AS enter_url,
         CAST(max("timestamp") - min("timestamp") AS BIGINT) AS session_time
  FROM detail
  GROUP BY ALL
  HAVING bool_or(eventid = 'pageView'))"""


def _half_up(n: str, d: str, pct: bool = False) -> str:
    f = 20000 if pct else 200
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST((({f} * CAST({n} AS HUGEINT) + ({d})) // (2 * ({d}))) AS DOUBLE) / 100 END)"


# ---------------------------------------------------------------- event preparation

WASH_EVENT_LOG = _with(_CLEAN_CTE) + "SELECT * FROM clean"

SPLIT_EVENT_SESSIONS = _with(_CLEAN_CTE, _split_cte()) + "SELECT * FROM split"

SCAN_EVENT_PARTITIONS = "SELECT * FROM app_event_log WHERE dt BETWEEN DATE '2026-04-01' AND DATE '2026-04-07'"

_REASON = ("CASE WHEN NOT " + _NOT_BLANK.format(c="deviceid") + " THEN 'bad_deviceid' "
           "WHEN NOT " + _NOT_BLANK.format(c="eventid") + " THEN 'bad_eventid' "
           "WHEN NOT " + _NOT_BLANK.format(c="sessionid") + " THEN 'bad_sessionid' "
           "WHEN properties IS NULL OR cardinality(properties) = 0 THEN 'bad_properties' "
           "WHEN \"timestamp\" IS NULL OR CAST(epoch_ms(\"timestamp\") AS DATE) <> dt THEN 'bad_timestamp' END")

QUARANTINE_REJECTED_EVENTS = f"SELECT * FROM (SELECT {RAW_COLS}, {_REASON} AS reason FROM app_event_log) WHERE reason IS NOT NULL"

WASH_REJECTION_REPORT = (f"SELECT dt, reason, count(*) AS rows FROM ({QUARANTINE_REJECTED_EVENTS}) GROUP BY dt, reason")

LATE_EVENT_REPORT = """
SELECT dt, event_day, CAST(date_diff('day', event_day, dt) AS INTEGER) AS lag_days, count(*) AS rows
FROM (SELECT dt, CAST(epoch_ms("timestamp") AS DATE) AS event_day FROM app_event_log WHERE "timestamp" IS NOT NULL)
WHERE event_day <> dt GROUP BY dt, event_day"""

DUPLICATE_EVENT_AUDIT = f"""
WITH g AS (
  SELECT dt, count(*) AS n FROM (
    SELECT * EXCLUDE (properties), list_sort(map_entries(properties)) AS props FROM app_event_log)
  GROUP BY {RAW_COLS.replace("properties", "props")})
SELECT dt, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies, CAST(count_if(n > 1) AS BIGINT) AS repeated_groups
FROM g GROUP BY dt"""

EVENT_TYPE_DAILY_COUNTS = _with(_CLEAN_CTE) + """
SELECT dt, eventid, count(*) AS events, count(DISTINCT deviceid) AS devices FROM clean GROUP BY dt, eventid"""

DEVICE_DAILY_ACTIVITY_PROFILE = _with(_CLEAN_CTE, _split_cte()) + """
SELECT dt, deviceid, count(*) AS events, count(DISTINCT newsessionid) AS sessions,
       CAST(count_if(eventid = 'pageView') AS BIGINT) AS page_views,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, max("timestamp") - min("timestamp") AS active_span_ms
FROM split GROUP BY dt, deviceid"""

# ---------------------------------------------------------------- geography

_STATE = "appversion, osname, osversion, carrier"
DEVICE_ATTRIBUTE_HISTORY = _with(_CLEAN_CTE) + f"""
, last_event AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY deviceid, dt ORDER BY timestamp DESC,
    appversion DESC NULLS LAST, osname DESC NULLS LAST, osversion DESC NULLS LAST, carrier DESC NULLS LAST) = 1)
, changed AS (SELECT * FROM last_event QUALIFY row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER (PARTITION BY deviceid ORDER BY dt))
SELECT deviceid, {_STATE}, dt AS valid_from, coalesce(CAST(lead(dt) OVER (PARTITION BY deviceid ORDER BY dt) - INTERVAL 1 DAY AS DATE),
    DATE '9999-12-31') AS valid_to FROM changed"""

BUILD_AREA_GEO_DIMENSION = _with(_DIM_CTE) + "SELECT * FROM dim"

ASSIGN_GEOHASH_CELLS = f"""
SELECT latitude, longitude, {_geohash()} AS geohash5
FROM (SELECT DISTINCT latitude, longitude FROM app_event_log WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

GEO_CELL_NAME_CONFLICTS = _with(_DIM_CTE, _CELL_CTE) + """
SELECT g.geohash5, g.street_count, g.name_variants, c.d_province AS province, c.d_city AS city, c.d_district AS region
FROM (SELECT geohash5, count(*) AS street_count, count(DISTINCT (province, city, region)) AS name_variants
      FROM dim WHERE geohash5 IS NOT NULL GROUP BY geohash5) g
JOIN cell_best c USING (geohash5)
WHERE g.name_variants >= 2"""

ENRICH_EVENT_DETAIL = (_with(_CLEAN_CTE, _split_cte(), _DIM_CTE, _CELL_CTE, _REPLY_CTE, _enriched_cte("split"))
                       + "SELECT * EXCLUDE (geo_source) FROM detail")

ENRICH_EVENT_DETAIL_WITHOUT_DIMENSION = (_with(_CLEAN_CTE, _split_cte(), _REPLY_CTE,
                                               _enriched_cte("split", with_dim=False))
                                         + "SELECT * EXCLUDE (geo_source) FROM detail")

GEO_MISS_DAILY_REPORT = (_with(_CLEAN_CTE, _DIM_CTE, _CELL_CTE, _REPLY_CTE, _enriched_cte("clean")) + """
SELECT dt, count(*) AS events,
       CAST(count_if(geo_source = 'dimension') AS BIGINT) AS dimension_hits,
       CAST(count_if(geo_source = 'reply') AS BIGINT) AS reply_hits,
       CAST(count_if(geo_source = 'unknown') AS BIGINT) AS unknown,
       CAST(count_if(geo_source = 'no_point') AS BIGINT) AS no_point
FROM detail GROUP BY dt""")

PROVINCE_DAILY_ACTIVE_DEVICES = (_with(_CLEAN_CTE, _DIM_CTE, _CELL_CTE, _REPLY_CTE, _enriched_cte("clean")) + """
SELECT dt, province, count(DISTINCT deviceid) AS devices, count(*) AS events FROM detail GROUP BY dt, province""")

GEOHASH_CELL_ACTIVITY = _with(_CLEAN_CTE) + f"""
SELECT dt, {_geohash()} AS geohash5, count(*) AS events, count(DISTINCT deviceid) AS devices
FROM clean WHERE {_valid()} GROUP BY ALL"""

RESOLVE_GEO_MISSES = _with(_CLEAN_CTE, _DIM_CTE, _REPLY_CTE) + f"""
, pts AS (SELECT DISTINCT round(latitude, 6) AS latitude, round(longitude, 6) AS longitude FROM clean WHERE {_valid()})
SELECT p.latitude, p.longitude,
       coalesce(r.r_province, '未知') AS province,
       CASE WHEN r.r_lat IS NULL THEN '未知' ELSE r.r_city END AS city,
       CASE WHEN r.r_lat IS NULL THEN '未知' ELSE r.r_district END AS district,
       r.r_lat IS NOT NULL AS resolved
FROM pts p LEFT JOIN reply_best r ON r.r_lat = p.latitude AND r.r_lon = p.longitude
WHERE {_geohash('p.latitude', 'p.longitude')} NOT IN (SELECT geohash5 FROM dim WHERE geohash5 IS NOT NULL)"""

GROW_GEO_DIMENSION = _with(_DIM_CTE) + f"""
, misses AS ({RESOLVE_GEO_MISSES})
SELECT * FROM dim
UNION ALL
(SELECT DISTINCT province, city, district AS region, CAST(NULL AS VARCHAR) AS street, longitude, latitude,
        {_geohash()} AS geohash5
 FROM misses WHERE resolved
 EXCEPT
 SELECT * FROM dim)"""

VALIDATE_AREA_TREE = """
WITH RECURSIVE lv(id, level, path) AS (
  SELECT id, 1, [id] FROM area_nodes WHERE parentid = 0
  UNION ALL
  SELECT n.id, lv.level + 1, list_append(lv.path, n.id) FROM area_nodes n JOIN lv ON n.parentid = lv.id
  WHERE lv.level < 64),
leaves AS (SELECT * FROM lv WHERE level = 4),
with_leaf AS (SELECT DISTINCT unnest(path[1:3]) AS id FROM leaves)
SELECT DISTINCT id, reason FROM (
  SELECT id, 'orphan' AS reason FROM area_nodes WHERE parentid <> 0 AND parentid NOT IN (SELECT id FROM area_nodes)
  UNION ALL SELECT id, 'too_deep' FROM lv WHERE level > 4
  UNION ALL SELECT id, 'no_street' FROM lv WHERE level < 4 AND id NOT IN (SELECT id FROM with_leaf)
  UNION ALL SELECT l.id, 'missing_point' FROM leaves l JOIN area_nodes a ON a.id = l.id
            WHERE a.bd09_lng IS NULL OR a.bd09_lat IS NULL)"""

# ---------------------------------------------------------------- traffic

SESSION_AGGREGATION_DAILY = (_with(_CLEAN_CTE, _split_cte(), _DIM_CTE, _CELL_CTE, _REPLY_CTE,
                                   _enriched_cte("split"), _SESSIONS_CTE) + "SELECT * FROM sessions")

_SESSION_BASE = _with(_CLEAN_CTE, _split_cte(), _DIM_CTE, _CELL_CTE, _REPLY_CTE, _enriched_cte("split"), _SESSIONS_CTE)

VISIT_COUNT_BY_PROVINCE = _SESSION_BASE + f"""
SELECT dt, province, count(*) AS session_cnt, count(DISTINCT deviceid) AS device_cnt,
       {_half_up('count(*)', 'count(DISTINCT deviceid)')} AS avg_session_cnt
FROM sessions GROUP BY dt, province"""

SESSION_TRAFFIC_CUBE = _SESSION_BASE + f"""
SELECT dt, province, city, enter_url, devicetype,
       CAST(grouping(province, city, enter_url, devicetype) AS BIGINT) AS grouping_id,
       CAST(sum(session_time) AS BIGINT) AS total_session_time, count(*) AS total_session_cnt,
       count(DISTINCT deviceid) AS device_cnt,
       {_half_up('count(*)', 'count(DISTINCT deviceid)')} AS avg_session_cnt,
       {_half_up('sum(session_time)', 'count(DISTINCT deviceid)')} AS avg_session_time
FROM sessions
GROUP BY GROUPING SETS ((dt, province), (dt, province, city), (dt, province, devicetype), (dt, enter_url),
                        (dt, devicetype), (dt, province, enter_url))"""

DEVICE_TYPE_DAILY_VISITS = _with(_CLEAN_CTE, _split_cte(1800000)) + f"""
, visits AS (SELECT dt, deviceid, newsessionid, devicetype FROM split GROUP BY ALL HAVING bool_or(eventid = 'pageView'))
SELECT dt, devicetype, count(*) AS session_cnt, count(DISTINCT deviceid) AS device_cnt,
       {_half_up('count(*)', 'count(DISTINCT deviceid)')} AS avg_session_cnt
FROM visits GROUP BY dt, devicetype"""

ENTRY_PAGE_TOP_URLS = _SESSION_BASE + """
SELECT dt, CAST(rank AS INTEGER) AS rank, enter_url, session_cnt FROM (
  SELECT dt, enter_url, count(*) AS session_cnt,
         row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, enter_url) AS rank
  FROM sessions WHERE enter_url IS NOT NULL GROUP BY dt, enter_url)
WHERE rank <= 10"""

# ---------------------------------------------------------------- activity and retention

DAILY_ACTIVE_DEVICES = _with(_CLEAN_CTE) + "SELECT DISTINCT dt, deviceid FROM clean"

_NEW_CTE = """
new_dev AS (
  SELECT deviceid, min(dt) AS create_date FROM clean
  WHERE dt BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'
    AND deviceid NOT IN (SELECT deviceid FROM device_registry)
  GROUP BY deviceid),
reg AS (SELECT DISTINCT deviceid, create_date FROM (SELECT deviceid, create_date FROM device_registry
                                                    UNION ALL SELECT * FROM new_dev)),
act AS (SELECT DISTINCT dt, deviceid FROM clean WHERE dt BETWEEN DATE '2026-03-01' AND DATE '2026-04-30')"""

NEW_DEVICE_REGISTRATION = _with(_CLEAN_CTE, _NEW_CTE) + "SELECT * FROM new_dev"

NEW_DEVICE_DAILY_COUNT = _with(_CLEAN_CTE, _NEW_CTE) + """
SELECT create_date, count(DISTINCT deviceid) AS new_mid_count FROM reg GROUP BY create_date"""

_RETAINED = """
retained AS (
  SELECT DISTINCT r.deviceid, r.create_date, CAST(date_diff('day', r.create_date, a.dt) AS INTEGER) AS retention_day
  FROM reg r JOIN act a ON a.deviceid = r.deviceid
  WHERE date_diff('day', r.create_date, a.dt) IN (1, 2, 3))"""

DEVICE_RETENTION_DETAIL = _with(_CLEAN_CTE, _NEW_CTE, _RETAINED) + "SELECT * FROM retained"

RETENTION_DAILY_COUNT = _with(_CLEAN_CTE, _NEW_CTE, _RETAINED) + """
SELECT create_date, retention_day, count(DISTINCT deviceid) AS retention_count FROM retained GROUP BY ALL"""

RETENTION_DAILY_RATE = _with(_CLEAN_CTE, _NEW_CTE, _RETAINED) + """
, cnt AS (SELECT create_date, retention_day, count(DISTINCT deviceid) AS retention_count FROM retained GROUP BY ALL),
coh AS (SELECT create_date, count(DISTINCT deviceid) AS new_mid_count FROM reg GROUP BY create_date)
SELECT CAST(create_date + retention_day AS DATE) AS stat_date, create_date, retention_day, retention_count,
       new_mid_count, retention_count / new_mid_count * 100.0 AS retention_ratio
FROM cnt JOIN coh USING (create_date)"""

COHORT_RETENTION_MATRIX = _with(_CLEAN_CTE, _NEW_CTE) + """
, coh AS (SELECT create_date, count(DISTINCT deviceid) AS cohort_size FROM reg
          WHERE create_date >= DATE '2026-03-01' GROUP BY create_date),
grid AS (SELECT create_date, cohort_size, CAST(n AS INTEGER) AS retention_day FROM coh, range(1, 8) t(n)
         WHERE create_date + CAST(n AS INTEGER) <= DATE '2026-04-30'),
kept AS (SELECT r.create_date, CAST(date_diff('day', r.create_date, a.dt) AS INTEGER) AS retention_day,
                count(DISTINCT r.deviceid) AS retained
         FROM reg r JOIN act a ON a.deviceid = r.deviceid
         WHERE r.create_date >= DATE '2026-03-01' AND date_diff('day', r.create_date, a.dt) BETWEEN 1 AND 7
         GROUP BY ALL)
SELECT g.create_date, g.retention_day, g.cohort_size, coalesce(k.retained, 0) AS retained,
       coalesce(k.retained, 0) / g.cohort_size * 100.0 AS retention_ratio
FROM grid g LEFT JOIN kept k USING (create_date, retention_day)"""

DAILY_KPI_SUMMARY = (_with(_CLEAN_CTE, _NEW_CTE, _split_cte(), _DIM_CTE, _CELL_CTE, _REPLY_CTE,
                           _enriched_cte("split"), _SESSIONS_CTE) + """
SELECT a.dt, a.active_devices, coalesce(n.new_devices, 0) AS new_devices, coalesce(s.sessions, 0) AS sessions,
       coalesce(p.page_view_sessions, 0) AS page_view_sessions,
       CAST(coalesce(p.total_session_time, 0) AS BIGINT) AS total_session_time
FROM (SELECT dt, count(DISTINCT deviceid) AS active_devices FROM clean GROUP BY dt) a
LEFT JOIN (SELECT create_date AS dt, count(*) AS new_devices FROM new_dev GROUP BY 1) n USING (dt)
LEFT JOIN (SELECT dt, count(DISTINCT newsessionid) AS sessions FROM split GROUP BY dt) s USING (dt)
LEFT JOIN (SELECT dt, count(*) AS page_view_sessions, sum(session_time) AS total_session_time
           FROM sessions GROUP BY dt) p USING (dt)""")

ACTIVE_RANGE_DAILY_UPDATE = _with(_CLEAN_CTE) + """
, prev AS (SELECT DISTINCT deviceid, first_login, start_dt, end_dt FROM active_range_snapshot
           WHERE dt = DATE '2026-02-28'),
act AS (SELECT DISTINCT deviceid FROM clean WHERE dt = DATE '2026-03-01'),
upd AS (SELECT p.deviceid, p.first_login, p.start_dt,
               CASE WHEN p.end_dt = DATE '9999-12-31' AND a.deviceid IS NULL THEN DATE '2026-02-28' ELSE p.end_dt END
                 AS end_dt
        FROM prev p LEFT JOIN act a USING (deviceid)),
dev AS (SELECT deviceid, max(start_dt) AS latest, bool_or(end_dt = DATE '9999-12-31') AS has_open,
               min(first_login) AS fl FROM upd GROUP BY deviceid)
SELECT u.deviceid, u.first_login, u.start_dt, u.end_dt, DATE '2026-03-01' AS dt
FROM upd u JOIN dev d USING (deviceid)
WHERE u.end_dt >= DATE '2026-01-30' OR u.start_dt = d.latest
UNION ALL
SELECT a.deviceid, coalesce(d.fl, DATE '2026-03-01'), DATE '2026-03-01', DATE '9999-12-31', DATE '2026-03-01'
FROM act a LEFT JOIN dev d USING (deviceid)
WHERE d.deviceid IS NULL OR NOT d.has_open"""

# ---------------------------------------------------------------- funnels and attribution

_DEFS_CTE = """
defs AS (
  SELECT funnel_name, CAST(row_number() OVER (PARTITION BY funnel_name ORDER BY step) AS INTEGER) AS step_no,
         step, eventid
  FROM funnel_steps
  WHERE funnel_name IS NOT NULL AND funnel_name NOT IN (
    SELECT funnel_name FROM funnel_steps WHERE funnel_name IS NOT NULL GROUP BY funnel_name
    HAVING count_if(step IS NULL) > 0 OR count_if(eventid IS NULL OR eventid = '') > 0
        OR count(step) > count(DISTINCT step)))"""

LOAD_FUNNEL_DEFINITIONS = _with(_DEFS_CTE) + "SELECT funnel_name, step_no, step, eventid FROM defs"

_PROGRESS_CTES = """
fev AS (
  SELECT d.funnel_name, c.deviceid, c."timestamp", c.eventid,
         row_number() OVER (PARTITION BY d.funnel_name, c.deviceid ORDER BY c."timestamp", c.eventid) AS seq
  FROM clean c JOIN (SELECT DISTINCT funnel_name, eventid FROM defs) d ON d.eventid = c.eventid
  WHERE c.dt BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'),
walk(funnel_name, deviceid, k, seq) AS (
  SELECT DISTINCT funnel_name, deviceid, 0, CAST(0 AS BIGINT) FROM fev
  UNION ALL
  SELECT w.funnel_name, w.deviceid, w.k + 1,
         (SELECT min(f.seq) FROM fev f JOIN defs s ON s.funnel_name = f.funnel_name AND s.eventid = f.eventid
          WHERE f.funnel_name = w.funnel_name AND f.deviceid = w.deviceid AND s.step_no = w.k + 1 AND f.seq > w.seq)
  FROM walk w WHERE w.seq IS NOT NULL),
progress AS (
  SELECT deviceid, funnel_name, CAST(max(k) FILTER (WHERE seq IS NOT NULL) AS INTEGER) AS max_step,
         DATE '2026-03-01' AS funnel_starttime, DATE '2026-04-30' AS funnel_endtime
  FROM walk GROUP BY deviceid, funnel_name)"""

BUY_FUNNEL_PROGRESS = "WITH RECURSIVE " + ",\n".join(
    c.strip() for c in (_CLEAN_CTE, _DEFS_CTE, _PROGRESS_CTES)) + "\nSELECT * FROM progress"

_STEP_COUNTS = """
step_counts AS (
  SELECT d.funnel_name, d.step_no AS step,
         (SELECT count(*) FROM progress p WHERE p.funnel_name = d.funnel_name AND p.max_step >= d.step_no) AS user_count,
         DATE '2026-03-01' AS funnel_starttime, DATE '2026-04-30' AS funnel_endtime
  FROM defs d)"""

FUNNEL_STEP_AGGREGATION = "WITH RECURSIVE " + ",\n".join(
    c.strip() for c in (_CLEAN_CTE, _DEFS_CTE, _PROGRESS_CTES, _STEP_COUNTS)) + "\nSELECT * FROM step_counts"

FUNNEL_RATE_REPORT = "WITH RECURSIVE " + ",\n".join(
    c.strip() for c in (_CLEAN_CTE, _DEFS_CTE, _PROGRESS_CTES, _STEP_COUNTS)) + f"""
SELECT funnel_name, step, user_count,
       {_half_up('user_count', 'coalesce(lag(user_count) OVER w, user_count)', pct=True)} AS conversion_rate,
       {_half_up('user_count', 'first_value(user_count) OVER w', pct=True)} AS completion_rate,
       funnel_starttime, funnel_endtime
FROM step_counts WINDOW w AS (PARTITION BY funnel_name, funnel_starttime, funnel_endtime ORDER BY step)"""


FUNNEL_TIME_TO_CONVERT = "WITH RECURSIVE " + ",\n".join(
    c.strip() for c in (_CLEAN_CTE, _DEFS_CTE, _PROGRESS_CTES)) + """,
reached AS (
  SELECT w.funnel_name, w.deviceid, w.k, f."timestamp" - lag(f."timestamp") OVER (PARTITION BY w.funnel_name, w.deviceid ORDER BY w.k) AS ms
  FROM walk w JOIN fev f USING (funnel_name, deviceid, seq)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY funnel_name, k ORDER BY ms) AS r, count(*) OVER (PARTITION BY funnel_name, k) AS n
  FROM reached WHERE k > 1)
SELECT d.funnel_name, d.step_no AS step, count(r.ms) AS devices, min(ms) AS min_ms,
       min(ms) FILTER (WHERE 2 * r >= n) AS p50_ms, min(ms) FILTER (WHERE 10 * r >= 9 * n) AS p90_ms, max(ms) AS max_ms
FROM defs d LEFT JOIN ranked r ON r.funnel_name = d.funnel_name AND r.k = d.step_no
WHERE d.step_no > 1 GROUP BY ALL"""

QUARANTINE_REJECTED_FUNNELS = """
SELECT s.*, CASE WHEN funnel_name IS NULL THEN 'no_name' WHEN b.no_step THEN 'no_step' WHEN b.no_event THEN 'no_eventid' ELSE 'repeated_step' END AS reason
FROM funnel_steps s LEFT JOIN (
  SELECT funnel_name, count_if(step IS NULL) > 0 AS no_step, count_if(eventid IS NULL OR eventid = '') > 0 AS no_event,
         count(step) > count(DISTINCT step) AS again FROM funnel_steps WHERE funnel_name IS NOT NULL GROUP BY funnel_name) b USING (funnel_name)
WHERE funnel_name IS NULL OR b.no_step OR b.no_event OR b.again"""


def _attribution(source: str, ts: str, model: str = "首次触点归因分析", pick: str = "arg_min") -> str:
    return f"""
WITH ev AS (
  SELECT deviceid, eventid, {ts} AS ts FROM {source} WHERE eventid IS NOT NULL
    AND eventid IN ('提交订单', 'APP激活', '坑位曝光')),
ordered AS (
  SELECT *, count(*) FILTER (WHERE eventid = '提交订单') OVER (
              PARTITION BY deviceid ORDER BY ts, CASE WHEN eventid = '提交订单' THEN 1 ELSE 0 END, eventid
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journey
  FROM ev),
closed AS (SELECT deviceid, count(*) AS targets FROM ev WHERE eventid = '提交订单' GROUP BY deviceid),
firsts AS (
  SELECT o.deviceid, o.journey, {pick}(o.eventid, (o.ts, o.eventid)) AS attributed_event
  FROM ordered o JOIN closed c USING (deviceid)
  WHERE o.eventid <> '提交订单' AND o.journey < c.targets
  GROUP BY o.deviceid, o.journey)
SELECT '提交订单事件归因分析' AS analysis_name, '{model}' AS model_name, deviceid,
       '提交订单' AS target_event, attributed_event, 1 AS weight
FROM firsts"""


FIRST_TOUCH_ATTRIBUTION = _attribution("event_trail", "ts")

ATTRIBUTION_LAST_TOUCH = _attribution("event_trail", "ts", "末次触点归因分析", "arg_max")

FIRST_TOUCH_ATTRIBUTION_ON_DETAIL = _with(_CLEAN_CTE).rstrip() + ", " + _attribution("clean", '"timestamp"').strip()[5:]

ATTRIBUTION_TOUCH_SUMMARY = f"""
WITH a AS ({FIRST_TOUCH_ATTRIBUTION})
SELECT attributed_event, count(*) AS conversions, count(DISTINCT deviceid) AS devices,
       count(*) * 100.0 / (SELECT count(*) FROM a) AS share
FROM a GROUP BY attributed_event"""


# Job name -> expected-result SQL, for the jobs that have one.
# ---------------------------------------------------------------- studies of traffic and devices

PAGE_FLOW_DAILY = _with(_CLEAN_CTE, _split_cte()) + """
, views AS (
  SELECT DISTINCT dt, deviceid, newsessionid, "timestamp" AS ts, properties['url'] AS url
  FROM split WHERE eventid = 'pageView' AND properties['url'] IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER w AS r, lead(url) OVER w AS next_url, lead(ts) OVER w - ts AS ms
  FROM views WINDOW w AS (PARTITION BY dt, deviceid, newsessionid ORDER BY ts, url)),
moves AS (
  SELECT dt, deviceid, url AS from_url, next_url AS to_url, ms FROM ordered
  UNION ALL SELECT dt, deviceid, NULL, url, NULL FROM ordered WHERE r = 1)
SELECT dt, from_url, to_url, count(*) AS moves, count(DISTINCT deviceid) AS devices, CAST(sum(ms) AS BIGINT) AS time_ms FROM moves GROUP BY ALL"""

SESSION_SPLIT_SKEW_AUDIT = _with(_CLEAN_CTE) + """
SELECT k.dt, key_type, key_value, row_count, day_rows, row_count / day_rows * 100 AS share
FROM (SELECT dt, 'session' AS key_type, sessionid AS key_value, count(*) AS row_count FROM clean GROUP BY ALL
      UNION ALL SELECT dt, 'device', deviceid, count(*) FROM clean GROUP BY ALL) k
JOIN (SELECT dt, count(*) AS day_rows FROM clean GROUP BY dt) d USING (dt)
WHERE 20 * row_count > day_rows"""

DEVICE_GROWTH_ACCOUNTING = _with(_CLEAN_CTE, _NEW_CTE) + """
, days AS (SELECT CAST(d AS DATE) AS dt FROM range(DATE '2026-03-01', DATE '2026-05-01', INTERVAL 1 DAY) r(d)),
active AS (
  SELECT DISTINCT deviceid, dt FROM clean
  UNION SELECT deviceid, CAST(unnest(range(start_dt, least(end_dt, DATE '2026-02-28') + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE)
  FROM active_range_snapshot WHERE dt = DATE '2026-02-28'),
marked AS (
  SELECT a.deviceid, a.dt, n.deviceid IS NOT NULL AS is_new, b.deviceid IS NOT NULL AS was_active
  FROM active a LEFT JOIN new_dev n ON n.deviceid = a.deviceid AND n.create_date = a.dt
  LEFT JOIN active b ON b.deviceid = a.deviceid AND b.dt = a.dt - 1),
lost AS (SELECT a.dt + 1 AS dt, count(*) AS n FROM active a ANTI JOIN active b ON b.deviceid = a.deviceid AND b.dt = a.dt + 1 GROUP BY ALL)
SELECT dt, (SELECT count(*) FROM marked m WHERE m.dt = d.dt) AS active_devices,
       (SELECT count(*) FROM marked m WHERE m.dt = d.dt AND is_new) AS new_devices,
       (SELECT count(*) FROM marked m WHERE m.dt = d.dt AND NOT is_new AND was_active) AS continuing_devices,
       (SELECT count(*) FROM marked m WHERE m.dt = d.dt AND NOT is_new AND NOT was_active) AS returning_devices,
       coalesce((SELECT n FROM lost l WHERE l.dt = d.dt), 0) AS lost_devices,
       (SELECT count(DISTINCT deviceid) FROM active a WHERE a.dt BETWEEN d.dt - 6 AND d.dt) AS active_7d,
       (SELECT count(DISTINCT deviceid) FROM active a WHERE a.dt BETWEEN d.dt - 29 AND d.dt) AS active_30d
FROM days d"""

NEAREST_STREET_FOR_UNKNOWN_POINTS = f"""
WITH missed AS ({RESOLVE_GEO_MISSES}),
known AS (SELECT * FROM ({BUILD_AREA_GEO_DIMENSION}) WHERE {_valid()}),
far AS (
  SELECT m.latitude, m.longitude, k.province, k.city, k.region, k.street,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(k.latitude - m.latitude) / 2), 2)
           + cos(radians(m.latitude)) * cos(radians(k.latitude)) * pow(sin(radians(k.longitude - m.longitude) / 2), 2)))) AS km
  FROM missed m LEFT JOIN known k ON true WHERE NOT m.resolved)
SELECT latitude, longitude, province, city, region AS district, street, km AS distance_km
FROM far QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY round(km, 9), province NULLS LAST, city NULLS LAST, region NULLS LAST, street NULLS LAST) = 1"""

_OWN_DAY = f"""
WITH clean AS (
  SELECT * REPLACE (CAST(epoch_ms("timestamp") AS DATE) AS dt), CAST(epoch_ms("timestamp") AS DATE) <> dt AS moved
  FROM app_event_log
  WHERE {CLEAN_CONDITION.rsplit(" AND ", 1)[0]}
    AND "timestamp" BETWEEN epoch_ms(TIMESTAMP '2026-03-01') AND epoch_ms(TIMESTAMP '2026-05-01') - 1)"""

RESTATE_DAYS_WITH_LATE_EVENTS = _OWN_DAY + ", " + _split_cte() + """
, firsts AS (SELECT min(dt) AS dt FROM clean WHERE deviceid NOT IN (SELECT deviceid FROM device_registry) GROUP BY deviceid)
SELECT dt, count(*) AS events, count_if(moved) AS moved_events, count(DISTINCT deviceid) AS active_devices,
       count(DISTINCT newsessionid) AS sessions, (SELECT count(*) FROM firsts f WHERE f.dt = s.dt) AS new_devices
FROM split s GROUP BY dt"""

RELATED_PAGES = f"""
WITH {_CLEAN_CTE},
views AS (SELECT DISTINCT deviceid, properties['url'] AS url FROM clean WHERE eventid = 'pageView' AND properties['url'] <> ''),
viewers AS (SELECT url, count(*) AS n FROM views GROUP BY url),
shared AS (SELECT a.url, b.url AS related_url, count(*) AS both_devices FROM views a JOIN views b USING (deviceid)
           WHERE a.url <> b.url GROUP BY ALL HAVING count(*) >= 3),
pairs AS (SELECT s.*, both_devices / CAST(v.n + w.n - both_devices AS DOUBLE) AS similarity
          FROM shared s JOIN viewers v ON v.url = s.url JOIN viewers w ON w.url = s.related_url)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY similarity DESC, related_url) AS rank, related_url, both_devices, similarity
FROM pairs QUALIFY rank <= 10"""

EXPECTED_SQL = {
    "wash_event_log": WASH_EVENT_LOG,
    "split_event_sessions": SPLIT_EVENT_SESSIONS,
    "scan_event_partitions": SCAN_EVENT_PARTITIONS,
    "quarantine_rejected_events": QUARANTINE_REJECTED_EVENTS,
    "wash_rejection_report": WASH_REJECTION_REPORT,
    "late_event_report": LATE_EVENT_REPORT,
    "duplicate_event_audit": DUPLICATE_EVENT_AUDIT,
    "event_type_daily_counts": EVENT_TYPE_DAILY_COUNTS,
    "device_daily_activity_profile": DEVICE_DAILY_ACTIVITY_PROFILE,
    "build_area_geo_dimension": BUILD_AREA_GEO_DIMENSION,
    "assign_geohash_cells": ASSIGN_GEOHASH_CELLS,
    "geo_cell_name_conflicts": GEO_CELL_NAME_CONFLICTS,
    "enrich_event_detail": ENRICH_EVENT_DETAIL,
    "enrich_event_detail_without_dimension": ENRICH_EVENT_DETAIL_WITHOUT_DIMENSION,
    "geo_miss_daily_report": GEO_MISS_DAILY_REPORT,
    "province_daily_active_devices": PROVINCE_DAILY_ACTIVE_DEVICES,
    "geohash_cell_activity": GEOHASH_CELL_ACTIVITY,
    "resolve_geo_misses": RESOLVE_GEO_MISSES,
    "grow_geo_dimension": GROW_GEO_DIMENSION,
    "validate_area_tree": VALIDATE_AREA_TREE,
    "session_aggregation_daily": SESSION_AGGREGATION_DAILY,
    "visit_count_by_province": VISIT_COUNT_BY_PROVINCE,
    "session_traffic_cube": SESSION_TRAFFIC_CUBE,
    "device_type_daily_visits": DEVICE_TYPE_DAILY_VISITS,
    "entry_page_top_urls": ENTRY_PAGE_TOP_URLS,
    "daily_active_devices": DAILY_ACTIVE_DEVICES,
    "new_device_registration": NEW_DEVICE_REGISTRATION,
    "new_device_daily_count": NEW_DEVICE_DAILY_COUNT,
    "device_retention_detail": DEVICE_RETENTION_DETAIL,
    "retention_daily_count": RETENTION_DAILY_COUNT,
    "retention_daily_rate": RETENTION_DAILY_RATE,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX,
    "daily_kpi_summary": DAILY_KPI_SUMMARY,
    "active_range_daily_update": ACTIVE_RANGE_DAILY_UPDATE,
    "load_funnel_definitions": LOAD_FUNNEL_DEFINITIONS,
    "buy_funnel_progress": BUY_FUNNEL_PROGRESS,
    "funnel_step_aggregation": FUNNEL_STEP_AGGREGATION,
    "funnel_rate_report": FUNNEL_RATE_REPORT,
    "first_touch_attribution": FIRST_TOUCH_ATTRIBUTION,
    "first_touch_attribution_on_detail": FIRST_TOUCH_ATTRIBUTION_ON_DETAIL,
    "attribution_touch_summary": ATTRIBUTION_TOUCH_SUMMARY,
    "attribution_last_touch": ATTRIBUTION_LAST_TOUCH,
    "restate_days_with_late_events": RESTATE_DAYS_WITH_LATE_EVENTS,
    "funnel_time_to_convert": FUNNEL_TIME_TO_CONVERT,
    "quarantine_rejected_funnels": QUARANTINE_REJECTED_FUNNELS,
    "page_flow_daily": PAGE_FLOW_DAILY,
    "related_pages": RELATED_PAGES,
    "session_split_skew_audit": SESSION_SPLIT_SKEW_AUDIT,
    "device_growth_accounting": DEVICE_GROWTH_ACCOUNTING,
    "nearest_street_for_unknown_points": NEAREST_STREET_FOR_UNKNOWN_POINTS,
}


# Streaming jobs end equal to their batch counterparts once all input is consumed.
STREAMING_EXPECTED_SQL = {
    "streaming_event_wash": WASH_EVENT_LOG,
    "streaming_session_split": SPLIT_EVENT_SESSIONS,
    "streaming_session_summary": SESSION_AGGREGATION_DAILY,
    "streaming_daily_active_devices": DAILY_ACTIVE_DEVICES,
    "streaming_new_device_detection": NEW_DEVICE_REGISTRATION,
    "streaming_geo_enrichment": ENRICH_EVENT_DETAIL,
    "streaming_funnel_progress": BUY_FUNNEL_PROGRESS,
    "streaming_first_touch_attribution": FIRST_TOUCH_ATTRIBUTION,
    "streaming_event_type_counts": EVENT_TYPE_DAILY_COUNTS,
}


def _warehouse_counts(first: str, last: str) -> str:
    """Rows per day of the six warehouse tables over [first, last], 0 for empty days."""
    parts = [("washed", WASH_EVENT_LOG, "dt"), ("split", SPLIT_EVENT_SESSIONS, "dt"),
             ("detail", SPLIT_EVENT_SESSIONS, "dt"), ("sessions", SESSION_AGGREGATION_DAILY, "dt"),
             ("active_day", DAILY_ACTIVE_DEVICES, "dt"), ("new_device", NEW_DEVICE_REGISTRATION, "create_date")]
    counts = "\nUNION ALL\n".join(
        f"SELECT {col} AS dt, '{name}' AS table_name, count(*) AS row_count FROM ({sql}) GROUP BY 1"
        for name, sql, col in parts)
    names = ", ".join(f"('{name}')" for name, _, _ in parts)
    return f"""
WITH counts AS ({counts}),
grid AS (SELECT CAST(d AS DATE) AS dt, t AS table_name
         FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d), (VALUES {names}) v(t))
SELECT g.dt, g.table_name, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM grid g LEFT JOIN counts c USING (dt, table_name)"""


DAILY_WAREHOUSE_RUN = f"SELECT table_name, row_count FROM ({_warehouse_counts('2026-04-15', '2026-04-15')})"

BACKFILL_DATE_RANGE = _warehouse_counts("2026-03-01", "2026-04-30")

EXPECTED_SQL["device_attribute_history"] = DEVICE_ATTRIBUTE_HISTORY
EXPECTED_SQL["daily_warehouse_run"] = DAILY_WAREHOUSE_RUN
EXPECTED_SQL["backfill_date_range"] = BACKFILL_DATE_RANGE
STREAMING_EXPECTED_SQL["resume_backfill_after_stop"] = BACKFILL_DATE_RANGE
