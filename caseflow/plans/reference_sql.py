"""Reference SQL (DuckDB dialect) stating what the batch plans return, for tests.

The statements read the feed tables under their own names (``region_feed``,
``supply_feed``, ``offset_ledger``, ``stock_board``) and apply the record rules with
DuckDB's JSON functions, independently of Spark's JSON reader. They are built from the
same field lists as the parsers, one constant per result.
"""

from __future__ import annotations

from caseflow.schemas import (
    HISTORY_INT_FIELDS,
    IMPORTED_LABEL,
    KIND_COLUMNS,
    MEASURES,
    REPORT_INT_FIELDS,
    REPORT_TEXT_FIELDS,
    TREND_MEASURES,
)

_INT_TEXT = "'-?[0-9]+'"


def _path(field: str) -> str:
    return f"'$.\"{field}\"'"


def _text(src: str, field: str) -> str:
    """A field as text: strings unquoted, other JSON values as their JSON text, null as NULL."""
    t = f"json_type({src}, {_path(field)})"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string({src}, {_path(field)}) "
        f"ELSE CAST(json_extract({src}, {_path(field)}) AS VARCHAR) END"
    )


def _int(src: str, field: str, empty_is_zero: bool = True) -> str:
    """A count field as INTEGER, or NULL when it breaks the integer rule."""
    t = f"json_type({src}, {_path(field)})"
    s = f"json_extract_string({src}, {_path(field)})"
    missing = "0" if empty_is_zero else "NULL"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN {missing} "
        f"WHEN {t} = 'VARCHAR' THEN CASE WHEN {s} = '' THEN {missing} "
        f"WHEN regexp_full_match({s}, {_INT_TEXT}) THEN TRY_CAST({s} AS INTEGER) ELSE NULL END "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) ELSE NULL END"
    )


def _all_not_null(columns: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


# Valid region reports with typed fields, then province reports and their history rows.
REGION_REPORTS_CTE = f"""
WITH env AS (
  SELECT topic, "partition", "offset", value, TRY(decode(value)) AS raw FROM region_feed
), parsed AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS js FROM env
), obj AS (
  SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS txt FROM parsed
), fields AS (
  SELECT "partition", "offset",
         {", ".join(f"{_text('txt', f)} AS {f}" for f in REPORT_TEXT_FIELDS)},
         {", ".join(f"{_int('txt', f)} AS {f}" for f in REPORT_INT_FIELDS)}
  FROM obj WHERE txt IS NOT NULL
), reports AS (
  SELECT * FROM fields WHERE {_all_not_null(REPORT_INT_FIELDS)}
), provinces AS (
  SELECT * FROM reports WHERE statisticsData IS NOT NULL
), cities AS (
  SELECT * FROM reports WHERE statisticsData IS NULL
), history_json AS (
  SELECT *, CASE WHEN json_valid(statisticsData) THEN statisticsData END AS hj FROM provinces
), arrays AS (
  SELECT *, CASE WHEN json_type(hj) = 'ARRAY' THEN hj END AS ha FROM history_json
), elements AS (
  SELECT "partition", "offset", provinceShortName AS parentName, locationId AS parentId,
         unnest(json_extract(ha, '$[*]')) AS e,
         generate_subscripts(json_extract(ha, '$[*]'), 1) - 1 AS pos
  FROM arrays WHERE ha IS NOT NULL
), entries AS (
  SELECT "partition", "offset", pos, parentName, parentId, json_type(eo) IS NOT NULL AS is_object,
         {_text('eo', 'dateId')} AS dateId, {_text('eo', 'provinceShortName')} AS provinceShortName,
         {", ".join(f"{_int('eo', f)} AS {f}" for f in HISTORY_INT_FIELDS)}
  FROM (SELECT *, CASE WHEN json_type(e) = 'OBJECT' THEN e END AS eo FROM elements)
), usable AS (
  SELECT "partition", "offset" FROM entries GROUP BY "partition", "offset"
  HAVING bool_and(is_object AND {_all_not_null(HISTORY_INT_FIELDS)})
), history AS (
  SELECT entries.* FROM entries JOIN usable USING ("partition", "offset")
)
"""

_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)
_TREND_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in TREND_MEASURES)
_ENTRY_COUNTS = ", ".join(f for f in HISTORY_INT_FIELDS if f != "locationId")

PARSE_REGION_REPORT_SQL = REGION_REPORTS_CTE + "SELECT * FROM reports"
PROVINCE_FILTER_SQL = REGION_REPORTS_CTE + 'SELECT "partition", "offset" FROM provinces'
CITY_FILTER_SQL = REGION_REPORTS_CTE + 'SELECT "partition", "offset", cityName FROM cities'
IMPORTED_FILTER_SQL = REGION_REPORTS_CTE + (
    'SELECT "partition", "offset", datetime, provinceShortName, pid, confirmedCount '
    f"FROM cities WHERE cityName = '{IMPORTED_LABEL}'"
)
PROVINCE_SNAPSHOT_SQL = REGION_REPORTS_CTE + (
    f"SELECT datetime, locationId, provinceShortName, {', '.join(MEASURES)} FROM provinces"
)
PARSE_HISTORY_ARRAY_SQL = REGION_REPORTS_CTE + (
    'SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, dateId, provinceShortName, '
    f"{', '.join(HISTORY_INT_FIELDS)} FROM history"
)
HISTORY_UNNEST_SQL = REGION_REPORTS_CTE + (
    "SELECT dateId, parentName AS provinceShortName, parentId AS locationId, "
    f"{_ENTRY_COUNTS} FROM history"
)
NATIONAL_SUMMARY_SQL = REGION_REPORTS_CTE + f"SELECT datetime, {_SUMS} FROM provinces GROUP BY datetime"
NATIONAL_TREND_SQL = REGION_REPORTS_CTE + f"SELECT dateId, {_TREND_SUMS} FROM history GROUP BY dateId"
IMPORTED_TOTALS_SQL = REGION_REPORTS_CTE + (
    "SELECT datetime, provinceShortName, pid, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount "
    f"FROM cities WHERE cityName = '{IMPORTED_LABEL}' GROUP BY datetime, provinceShortName, pid"
)
IMPORTED_RANKING_SQL = IMPORTED_TOTALS_SQL + (
    " ORDER BY confirmedCount DESC, datetime ASC NULLS FIRST, provinceShortName ASC NULLS FIRST, "
    "pid ASC NULLS FIRST"
)

# Keyed result tables: the same results without the rows a null key would refuse.
KEYED_NATIONAL_SUMMARY_SQL = REGION_REPORTS_CTE + (
    f"SELECT datetime, {_SUMS} FROM provinces WHERE datetime IS NOT NULL GROUP BY datetime"
)
KEYED_NATIONAL_TREND_SQL = REGION_REPORTS_CTE + (
    f"SELECT dateId, {_TREND_SUMS} FROM history WHERE dateId IS NOT NULL GROUP BY dateId"
)
KEYED_IMPORTED_TOTALS_SQL = REGION_REPORTS_CTE + (
    "SELECT datetime, provinceShortName, pid, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount "
    f"FROM cities WHERE cityName = '{IMPORTED_LABEL}' AND datetime IS NOT NULL "
    "AND provinceShortName IS NOT NULL GROUP BY datetime, provinceShortName, pid"
)
LATEST_PROVINCE_SNAPSHOT_SQL = REGION_REPORTS_CTE + f"""
SELECT datetime, locationId, provinceShortName, {', '.join(MEASURES)} FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime, locationId ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM provinces WHERE datetime IS NOT NULL
) WHERE rn = 1
"""
PAYLOAD_DECODE_SQL = 'SELECT topic, "partition", "offset", TRY(decode(value)) AS json FROM region_feed'

# Valid supply movements, their signed vectors and per-item totals.
_KINDS = ", ".join(f"'{kind}'" for kind, _, _ in KIND_COLUMNS)
SUPPLY_MOVEMENTS_CTE = f"""
WITH env AS (
  SELECT topic, "partition", "offset", value, TRY(decode(value)) AS raw FROM supply_feed
), parsed AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS js FROM env
), obj AS (
  SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS txt FROM parsed
), fields AS (
  SELECT "partition", "offset", {_text('txt', 'name')} AS name,
         CASE WHEN json_type(txt, {_path('from')}) = 'VARCHAR'
              THEN json_extract_string(txt, {_path('from')}) END AS kind,
         {_int('txt', 'count', empty_is_zero=False)} AS count
  FROM obj WHERE txt IS NOT NULL
), movements AS (
  SELECT * FROM fields WHERE kind IN ({_KINDS}) AND count IS NOT NULL
), routed AS (
  SELECT "partition", "offset", name,
         {", ".join(f"CASE WHEN kind = '{kind}' THEN {sign} * CAST(count AS BIGINT) ELSE 0 END AS {col}"
                    for kind, col, sign in KIND_COLUMNS)}
  FROM movements
), routed_kc AS (
  SELECT *, {" + ".join(col for _, col, _ in KIND_COLUMNS)} AS kc FROM routed
), totals AS (
  SELECT name, {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in ["cg", "xb", "jz", "xh", "xq", "kc"])}
  FROM routed_kc GROUP BY name
)
"""

PARSE_MOVEMENT_SQL = SUPPLY_MOVEMENTS_CTE + 'SELECT "partition", "offset", name, kind, count FROM movements'
MOVEMENT_ROUTE_SQL = SUPPLY_MOVEMENTS_CTE + "SELECT * FROM routed_kc"
SUPPLY_TOTALS_SQL = SUPPLY_MOVEMENTS_CTE + "SELECT * FROM totals"
KEYED_BALANCES_SQL = SUPPLY_MOVEMENTS_CTE + "SELECT * FROM totals WHERE name IS NOT NULL"
BATCH_PREVIEW_SQL = SUPPLY_MOVEMENTS_CTE + 'SELECT * FROM routed_kc ORDER BY "partition", "offset" LIMIT 10'
KEYED_UPSERT_SQL = SUPPLY_MOVEMENTS_CTE + """
SELECT name, CAST(cg AS BIGINT) AS cg, CAST(xb AS BIGINT) AS xb, CAST(jz AS BIGINT) AS jz,
       CAST(xh AS BIGINT) AS xh, CAST(xq AS BIGINT) AS xq, CAST(kc AS BIGINT) AS kc
FROM stock_board WHERE name NOT IN (SELECT name FROM totals WHERE name IS NOT NULL)
UNION ALL SELECT * FROM totals WHERE name IS NOT NULL
"""

# Positions of the supply group.
_GROUP = "'stock-sync'"
_TOPIC = "'relief_supplies'"
OFFSET_LOOKUP_SQL = (
    f'SELECT "partition", "offset" FROM offset_ledger WHERE groupid = {_GROUP} AND topic = {_TOPIC}'
)
OFFSET_RANGES_SQL = (
    'SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset '
    'FROM supply_feed GROUP BY topic, "partition"'
)
OFFSET_COMMIT_SQL = f"""
WITH ranges AS ({OFFSET_RANGES_SQL}),
fresh AS (SELECT topic, "partition", {_GROUP} AS groupid, until_offset AS "offset" FROM ranges)
SELECT l.topic, l."partition", l.groupid, l."offset" FROM offset_ledger l
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.topic = l.topic AND f."partition" = l."partition"
                  AND f.groupid = l.groupid)
UNION ALL SELECT * FROM fresh
"""
RESUMED_SUPPLY_BALANCE_SQL = SUPPLY_MOVEMENTS_CTE.replace(
    "FROM supply_feed",
    f"""FROM supply_feed f WHERE NOT EXISTS (
    SELECT 1 FROM offset_ledger l WHERE l.groupid = {_GROUP} AND l.topic = {_TOPIC}
      AND f.topic = {_TOPIC} AND l."partition" = f."partition" AND f."offset" < l."offset")""",
) + "SELECT * FROM totals"
NONEMPTY_BATCH_GUARD_SQL = "SELECT count(*) AS records, count(*) > 0 AS nonempty FROM supply_feed"
LEDGER_LAG_SQL = f"""
WITH ends AS ({OFFSET_RANGES_SQL})
SELECT l.groupid, l.topic, l."partition", l."offset" AS stored_offset, e.until_offset AS end_offset,
       e.until_offset - l."offset" AS lag
FROM offset_ledger l JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
"""
PROVINCE_HISTORY_LATEST_SQL = REGION_REPORTS_CTE + f"""
, latest AS (
  SELECT "partition", "offset" FROM (
    SELECT "partition", "offset",
           row_number() OVER (PARTITION BY locationId ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM provinces) WHERE rn = 1
)
SELECT p.locationId, p.provinceShortName, p.datetime, CAST(h.pos AS INTEGER) AS pos, h.dateId,
       {", ".join("h." + f for f in HISTORY_INT_FIELDS if f != "locationId")}
FROM latest l JOIN provinces p USING ("partition", "offset") JOIN history h USING ("partition", "offset")
"""
PROVINCE_DAILY_INCREMENTS_SQL = REGION_REPORTS_CTE + f"""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime, locationId ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM provinces WHERE datetime IS NOT NULL) WHERE rn = 1
)
SELECT datetime, locationId, provinceShortName, {", ".join(MEASURES)},
       {", ".join(f"CAST({m} AS BIGINT) - CAST(lag({m}) OVER (PARTITION BY locationId ORDER BY datetime) AS BIGINT) AS {m}Change" for m in MEASURES)}
FROM latest
"""

# Reports with their arrival order and calendar day.
_ARRIVED_CTE = REGION_REPORTS_CTE + """
, times AS (SELECT "partition", "offset", "timestamp" AS ts FROM region_feed),
arrived AS (SELECT reports.*, ts FROM reports JOIN times USING ("partition", "offset")),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN TRY_CAST(replace(datetime, '/', '-') AS DATE) END AS day FROM arrived
)
"""
_LAST = 'ORDER BY ts DESC, "partition" DESC, "offset" DESC'
SITUATION_REPORT_SQL = _ARRIVED_CTE + f"""
, latest AS (
  SELECT * FROM dated WHERE statisticsData IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY locationId, day {_LAST}) = 1
), days AS (SELECT DISTINCT day FROM latest), known AS (
  SELECT days.day, latest.* EXCLUDE (day) FROM days JOIN latest ON latest.day <= days.day
  QUALIFY row_number() OVER (PARTITION BY days.day, locationId ORDER BY latest.day DESC) = 1
), totals AS (SELECT day, count(*) AS provinces, {_SUMS} FROM known GROUP BY day)
SELECT *, confirmedCount - lag(confirmedCount) OVER (ORDER BY day) AS confirmedChange FROM totals
"""
EPIDEMIC_CURVE_SQL = _ARRIVED_CTE + f"""
, entry_days AS (
  SELECT h.parentId AS locationId, h.confirmedIncr, h.pos, ts, "partition", "offset",
         CASE WHEN regexp_full_match(dateId, '[0-9]{{8}}')
              THEN TRY_CAST(dateId[1:4] || '-' || dateId[5:6] || '-' || dateId[7:8] AS DATE) END AS day
  FROM history h JOIN times USING ("partition", "offset")
), latest AS (
  SELECT locationId, day, confirmedIncr FROM entry_days WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY locationId, day {_LAST}, pos DESC) = 1
), sums AS (
  SELECT a.locationId, a.day, any_value(a.confirmedIncr) AS confirmedIncr,
         avg(b.confirmedIncr) FILTER (b.day > a.day - 7) AS average7,
         sum(b.confirmedIncr) FILTER (b.day > a.day - 7) AS week,
         sum(b.confirmedIncr) FILTER (b.day <= a.day - 7) AS week_before
  FROM latest a JOIN latest b ON a.locationId = b.locationId AND b.day BETWEEN a.day - 13 AND a.day
  GROUP BY a.locationId, a.day
)
SELECT locationId, day, confirmedIncr, average7, CASE WHEN week_before > 0 THEN week / week_before END AS growth FROM sums
"""
CITY_CASE_MAP_SQL = _ARRIVED_CTE + f"""
SELECT datetime, pid, locationId, cityName, provinceShortName, confirmedCount FROM arrived
WHERE statisticsData IS NULL AND datetime IS NOT NULL AND cityName IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY datetime, pid, locationId, cityName {_LAST}) = 1
"""
CITY_TOTAL_CHECK_SQL = _ARRIVED_CTE + f"""
, of_province AS (
  SELECT datetime, locationId AS province_id, confirmedCount FROM arrived
  WHERE statisticsData IS NOT NULL AND datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY datetime, locationId {_LAST}) = 1
), of_city AS (
  SELECT datetime, pid AS province_id, confirmedCount FROM arrived
  WHERE statisticsData IS NULL AND datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY datetime, pid, locationId, cityName {_LAST}) = 1
), of_cities AS (
  SELECT datetime, province_id, count(*) AS cities, CAST(sum(confirmedCount) AS BIGINT) AS city_confirmed
  FROM of_city GROUP BY datetime, province_id
)
SELECT datetime, province_id, confirmedCount AS province_confirmed, coalesce(cities, 0) AS cities, city_confirmed,
       confirmedCount - city_confirmed AS gap
FROM of_province FULL JOIN of_cities USING (datetime, province_id)
"""

_STORED_FLOWS = " + ".join(f"CAST(s.{col} AS BIGINT)" for _, col, _ in KIND_COLUMNS)
STOCK_AUDIT_SQL = SUPPLY_MOVEMENTS_CTE + f"""
SELECT coalesce(s.name, t.name) AS name, s.name IS NOT NULL AS stored, t.name IS NOT NULL AS replayed,
       {", ".join(f"coalesce(t.{c}, 0) - CASE WHEN s.name IS NULL THEN 0 ELSE s.{c} END AS {c}_gap" for c in ["cg", "xb", "jz", "xh", "xq", "kc"])},
       s.kc = {_STORED_FLOWS} AS balanced
FROM (SELECT * FROM stock_board WHERE name IS NOT NULL) s
FULL JOIN (SELECT * FROM totals WHERE name IS NOT NULL) t ON s.name = t.name
"""
STOCK_SHORTAGES_SQL = SUPPLY_MOVEMENTS_CTE + """
, moved AS (
  SELECT name, CAST(f."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, kc
  FROM routed_kc JOIN supply_feed f USING ("partition", "offset") WHERE name IS NOT NULL
), items AS (SELECT name, min(day) AS first_day FROM moved GROUP BY name),
calendar AS (
  SELECT name, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM moved), INTERVAL 1 DAY)) AS DATE) AS day FROM items
), changes AS (SELECT name, day, sum(kc) AS change FROM moved GROUP BY name, day), closing AS (
  SELECT name, day, sum(coalesce(change, 0)) OVER (PARTITION BY name ORDER BY day) AS closing
  FROM calendar LEFT JOIN changes USING (name, day)
), short AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY name ORDER BY day) AS INTEGER) AS run FROM closing WHERE closing < 0
), runs AS (
  SELECT name, min(day) AS start_day, max(day) AS end_day, CAST(min(closing) AS BIGINT) AS lowest FROM short GROUP BY name, run
)
SELECT name, start_day, CASE WHEN end_day < (SELECT max(day) FROM moved) THEN end_day + 1 END AS recovery_day, lowest FROM runs
"""
SUPPLY_SUBSCRIPTION_START_SQL = f"""
SELECT e."partition", CASE WHEN l.topic IS NULL THEN e.until_offset ELSE coalesce(l."offset", 0) END AS start_offset
FROM ({OFFSET_RANGES_SQL}) e LEFT JOIN offset_ledger l
  ON l."partition" = e."partition" AND l.topic = e.topic AND l.groupid = {_GROUP}
WHERE e.topic = {_TOPIC}
"""

_NO_COUNT = "CAST(NULL AS BIGINT)"
LIVE_BOARDS_SQL = REGION_REPORTS_CTE + f"""
, summary AS (SELECT datetime, {_SUMS} FROM provinces GROUP BY datetime),
trend AS (SELECT dateId, {_TREND_SUMS} FROM history GROUP BY dateId),
imported AS (
  SELECT datetime, provinceShortName, pid, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount
  FROM cities WHERE cityName = '{IMPORTED_LABEL}' GROUP BY ALL
)
SELECT 'national_summary' AS board, {_NO_COUNT} AS position, datetime AS date, NULL AS provinceShortName,
       CAST(NULL AS INTEGER) AS pid, {_NO_COUNT} AS confirmedIncr, {", ".join(MEASURES)} FROM summary
UNION ALL
SELECT 'national_trend', NULL, dateId, NULL, NULL, confirmedIncr, NULL, confirmedCount, suspectedCount, curedCount, deadCount
FROM trend
UNION ALL
SELECT 'imported_ranking',
       row_number() OVER (ORDER BY confirmedCount DESC, datetime NULLS FIRST, provinceShortName NULLS FIRST, pid NULLS FIRST),
       datetime, provinceShortName, pid, NULL, NULL, confirmedCount, NULL, NULL, NULL
FROM imported
"""

FEED_ARCHIVE_SQL = """
SELECT topic, CAST(to_timestamp(floor(epoch_us("timestamp") / 1000000)) AT TIME ZONE 'UTC' AS DATE) AS day, "partition",
       count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM (SELECT * FROM region_feed UNION ALL SELECT * FROM supply_feed) GROUP BY ALL
"""

# The days of histories, as in the epidemic curve.
_DAILY_CASES_CTE = EPIDEMIC_CURVE_SQL[:EPIDEMIC_CURVE_SQL.index(", sums AS")]
OUTBREAK_ALERTS_SQL = _DAILY_CASES_CTE + """
, baselines AS (
  SELECT a.locationId, a.day, any_value(a.confirmedIncr) AS confirmedIncr, count(*) AS days,
         sum(CAST(b.confirmedIncr AS BIGINT)) AS total, sum(CAST(b.confirmedIncr AS BIGINT) * b.confirmedIncr) AS squares
  FROM latest a JOIN latest b ON a.locationId = b.locationId AND b.day BETWEEN a.day - 9 AND a.day - 3
  GROUP BY a.locationId, a.day
), judged AS (
  SELECT locationId, day, confirmedIncr, total / 7 AS expected, total / 7 + 3 * sqrt((7 * squares - total * total) / 42) AS threshold
  FROM baselines WHERE days = 7
)
SELECT * FROM judged WHERE confirmedIncr > threshold
"""
_DATED_PROVINCES_CTE = _ARRIVED_CTE + """
, dated_provinces AS (SELECT * FROM dated WHERE statisticsData IS NOT NULL AND day IS NOT NULL)
"""
BULLETIN_REVISIONS_SQL = _DATED_PROVINCES_CTE + f"""
, arrivals AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS known_on FROM dated_provinces),
moments AS (SELECT DISTINCT day, known_on FROM arrivals), known AS (
  SELECT m.day, m.known_on, a.* EXCLUDE (day, known_on) FROM moments m JOIN arrivals a ON a.day = m.day AND a.known_on <= m.known_on
  QUALIFY row_number() OVER (PARTITION BY m.day, m.known_on, locationId {_LAST}) = 1
), totals AS (SELECT day, known_on, count(*) AS provinces, {_SUMS} FROM known GROUP BY day, known_on)
SELECT *, confirmedCount - lag(confirmedCount) OVER (PARTITION BY day ORDER BY known_on) AS confirmedRevision FROM totals
"""
REPORT_CONTRADICTIONS_SQL = _DATED_PROVINCES_CTE + f"""
, last_reports AS (
  SELECT * FROM dated_provinces QUALIFY row_number() OVER (PARTITION BY locationId, day {_LAST}) = 1
), checked AS (
  SELECT *, lag(confirmedCount) OVER w AS c, lag(curedCount) OVER w AS r, lag(deadCount) OVER w AS d
  FROM last_reports WINDOW w AS (PARTITION BY locationId ORDER BY day)
), own_entries AS (
  SELECT l.locationId, l.day, l.confirmedCount AS reported, h.confirmedCount AS expected
  FROM last_reports l JOIN history h USING ("partition", "offset")
  WHERE regexp_full_match(h.dateId, '[0-9]{{8}}') AND strftime(l.day, '%Y%m%d') = h.dateId
  QUALIFY row_number() OVER (PARTITION BY l.locationId, l.day ORDER BY h.pos DESC) = 1
)
SELECT locationId, day, 'active' AS "check", currentConfirmedCount AS reported,
       CAST(confirmedCount AS BIGINT) - curedCount - deadCount AS expected
FROM checked WHERE currentConfirmedCount <> CAST(confirmedCount AS BIGINT) - curedCount - deadCount
UNION ALL SELECT locationId, day, 'confirmed_fell', confirmedCount, c FROM checked WHERE confirmedCount < c
UNION ALL SELECT locationId, day, 'cured_fell', curedCount, r FROM checked WHERE curedCount < r
UNION ALL SELECT locationId, day, 'dead_fell', deadCount, d FROM checked WHERE deadCount < d
UNION ALL SELECT locationId, day, 'history', reported, expected FROM own_entries WHERE reported <> expected
"""
BURN_RATE_SQL = f"""
WITH moved AS ({SUPPLY_MOVEMENTS_CTE}
  SELECT name, kc, xh, CAST(f."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
  FROM routed_kc JOIN supply_feed f USING ("partition", "offset") WHERE name IS NOT NULL
), province_days AS ({_DATED_PROVINCES_CTE} SELECT * FROM dated_provinces), newest AS (
  SELECT * FROM province_days WHERE day <= (SELECT max(day) FROM moved)
  QUALIFY row_number() OVER (PARTITION BY locationId ORDER BY day DESC, ts DESC, "partition" DESC, "offset" DESC) = 1
), items AS (
  SELECT name, CAST(sum(kc) AS BIGINT) AS stock, coalesce(-sum(xh) FILTER (day > (SELECT max(day) FROM moved) - 7), 0) / 7 AS daily_use
  FROM moved GROUP BY name
)
SELECT name, stock, daily_use, CASE WHEN daily_use > 0 THEN greatest(stock / daily_use, 0) END AS days_left,
       CASE WHEN patients > 0 THEN daily_use / patients END AS use_per_patient
FROM items, (SELECT sum(currentConfirmedCount) AS patients FROM newest)
"""
