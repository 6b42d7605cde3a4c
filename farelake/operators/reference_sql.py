"""Reference SQL for the published queries, written independently for DuckDB.

Each constant states in plain SQL what one query returns, over the input
tables registered as views under their own names (``flights``, ``searches``,
``airlines``, ...). The tests run both engines on the same tables and compare
the results, so the Spark plans are checked against a second implementation
that shares no code with them. Parsing is restated here with DuckDB's own
regular expressions and ``strptime``.
"""

from __future__ import annotations

# Horizontal whitespace, as Java's \h: tab, space, no-break and other spaces.
_H = r"[\t \x{00A0}\x{1680}\x{180E}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]"
_PRICE_RE = "^" + _H + r"*\p{Sc}?(\d{1,3}(?:,\d{3})*|\d+)" + _H + "*$"


def _price(c: str) -> str:
    return f"TRY_CAST(replace(regexp_extract({c}, '{_PRICE_RE}', 1), ',', '') AS BIGINT)"


def mixed_date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN CAST(TRY_STRPTIME({c}, '%d/%m/%Y') AS DATE) END"
    )


def _iso_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) END"
    )


def _clock_ok(c: str) -> str:
    return (
        f"(regexp_full_match({c}, '\\d{{1,2}}:\\d{{2}}( \\+\\d+)?') "
        f"AND TRY_CAST(split_part({c}, ':', 1) AS INT) <= 23 "
        f"AND TRY_CAST(substr(split_part({c}, ':', 2), 1, 2) AS INT) <= 59)"
    )


def _pad(c: str) -> str:
    return (
        f"CASE WHEN {_clock_ok(c)} THEN lpad(split_part({c}, ':', 1), 2, '0') || ':' "
        f"|| substr(split_part({c}, ':', 2), 1, 2) END"
    )


def _repair(c: str) -> str:
    hour = f"TRY_CAST(split_part({c}, ':', 1) AS INT)"
    fixed = f"CASE WHEN {hour} = 0 THEN 12 WHEN {hour} = 12 THEN 0 ELSE {hour} END"
    return (
        f"CASE WHEN {_clock_ok(c)} THEN lpad(CAST({fixed} AS VARCHAR), 2, '0') || ':' "
        f"|| substr(split_part({c}, ':', 2), 1, 2) END"
    )


def _offset(c: str) -> str:
    return (
        f"CASE WHEN {_clock_ok(c)} THEN COALESCE(TRY_CAST(regexp_extract({c}, ' \\+(\\d+)$', 1) AS INT), 0) END"
    )


def _minutes(c: str) -> str:
    return f"(CAST(substr({c}, 1, 2) AS INT) * 60 + CAST(substr({c}, 4, 2) AS INT))"


TYPED_FLIGHTS_SQL = f"""
SELECT id, departure, arrival,
       {mixed_date_sql('date_leave')} AS date_leave,
       {mixed_date_sql('date_return')} AS date_return,
       {_pad('depart_time')} AS depart_time,
       {_pad('arrive_time')} AS arrive_time,
       {_offset('arrive_time')} AS arrive_day_offset,
       company,
       {_price('price')} AS price,
       {mixed_date_sql('scraping_date')} AS scraping_date,
       depart_time AS raw_depart_time,
       price AS raw_price
FROM flights
"""

WITH_TYPED_FLIGHTS = f"WITH t AS ({TYPED_FLIGHTS_SQL})\n"

TYPED_OFFERS_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT id, departure, arrival, date_leave, date_return, depart_time, arrive_time,
       arrive_day_offset, company, price, scraping_date FROM t"""
)

DAILY_FARE_REPORT_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT date_leave, date_return, company, scraping_date,
       MIN(price) AS min_price, CAST(AVG(price) AS DOUBLE) AS avg_price,
       '2025' AS year, '09' AS month, '01' AS day
FROM t GROUP BY date_leave, date_return, company, scraping_date"""
)

DAILY_FARE_REPORT_FOR_DAY_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT date_leave, date_return, company, scraping_date,
       MIN(price) AS min_price, CAST(AVG(price) AS DOUBLE) AS avg_price,
       '2025' AS year, '08' AS month, '15' AS day
FROM t WHERE scraping_date = DATE '2025-08-15'
GROUP BY date_leave, date_return, company, scraping_date"""
)

ROUTE_FARE_REPORT_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT departure, arrival, date_leave, date_return, company, scraping_date,
       MIN(price) AS min_price, CAST(AVG(price) AS DOUBLE) AS avg_price,
       '2025' AS year, '09' AS month, '01' AS day
FROM t GROUP BY departure, arrival, date_leave, date_return, company, scraping_date"""
)

REPORT_CHEAPEST_AIRLINE_SQL = (
    WITH_TYPED_FLIGHTS
    + """, r AS (
  SELECT date_leave, date_return, company, scraping_date, MIN(price) AS min_price
  FROM t GROUP BY date_leave, date_return, company, scraping_date),
p AS (
  SELECT *, MIN(min_price) OVER w AS best, COUNT(*) OVER w AS airlines_priced
  FROM r WHERE min_price IS NOT NULL AND scraping_date IS NOT NULL
        AND date_leave IS NOT NULL AND date_return IS NOT NULL
  WINDOW w AS (PARTITION BY scraping_date, date_leave, date_return))
SELECT scraping_date, date_leave, date_return, company, min_price, airlines_priced
FROM p WHERE min_price = best"""
)

CHEAPEST_OFFER_PER_SEARCH_DAY_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT *, MIN(price) OVER w AS m, COUNT(*) OVER w AS offers_in_group FROM t
  WHERE price IS NOT NULL AND date_leave IS NOT NULL AND date_return IS NOT NULL
        AND scraping_date IS NOT NULL
  WINDOW w AS (PARTITION BY departure, arrival, date_leave, date_return, scraping_date))
SELECT id, departure, arrival, date_leave, date_return, scraping_date, company,
       raw_depart_time AS depart_time, price, offers_in_group
FROM p WHERE price = m"""
)

TOP_K_CHEAPEST_OFFERS_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY departure, arrival, scraping_date
                                    ORDER BY price, id) AS INT) AS rank
  FROM t WHERE price IS NOT NULL AND scraping_date IS NOT NULL)
SELECT departure, arrival, scraping_date, rank, id, company, date_leave, date_return,
       raw_depart_time AS depart_time, price
FROM p WHERE rank <= 5"""
)

FARE_TREND_BY_DAYS_AHEAD_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT departure, arrival, CAST(date_leave - scraping_date AS INT) AS days_ahead,
       COUNT(*) AS offers, MIN(price) AS min_price, MAX(price) AS max_price,
       CAST(AVG(price) AS DOUBLE) AS avg_price
FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL AND scraping_date IS NOT NULL
GROUP BY ALL"""
)

DAY_OVER_DAY_FARE_CHANGE_SQL = (
    WITH_TYPED_FLIGHTS
    + """, d AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date, MIN(price) AS min_price
  FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL AND date_return IS NOT NULL
        AND scraping_date IS NOT NULL
  GROUP BY ALL),
l AS (
  SELECT *, LAG(scraping_date) OVER w AS prev_scraping_date, LAG(min_price) OVER w AS prev_min_price
  FROM d WINDOW w AS (PARTITION BY departure, arrival, date_leave, date_return ORDER BY scraping_date))
SELECT *, min_price - prev_min_price AS change,
       CAST(min_price - prev_min_price AS DOUBLE) / prev_min_price * 100.0 AS change_pct
FROM l"""
)

AIRLINE_PRICE_RANK_SQL = (
    WITH_TYPED_FLIGHTS
    + """, g AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date, company, MIN(price) AS min_price
  FROM t WHERE price IS NOT NULL AND company IS NOT NULL AND date_leave IS NOT NULL
        AND date_return IS NOT NULL AND scraping_date IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY departure, arrival, date_leave, date_return, scraping_date
                                  ORDER BY min_price) AS INT) AS price_rank,
       COUNT(*) OVER (PARTITION BY departure, arrival, date_leave, date_return, scraping_date) AS companies
FROM g"""
)

ROUTE_DAILY_SUMMARY_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT departure, arrival, scraping_date, COUNT(*) AS offers, COUNT(price) AS priced,
       MIN(price) AS min_price, MAX(price) AS max_price, CAST(AVG(price) AS DOUBLE) AS avg_price,
       COUNT(DISTINCT company) AS airlines,
       COUNT(DISTINCT CASE WHEN date_leave IS NOT NULL AND date_return IS NOT NULL
                           THEN (date_leave, date_return) END) AS searches
FROM t GROUP BY departure, arrival, scraping_date"""
)

UNPRICED_SHARE_BY_AIRLINE_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT company, scraping_date, COUNT(*) AS offers, COUNT(*) - COUNT(price) AS unpriced,
       CAST(COUNT(*) - COUNT(price) AS DOUBLE) / COUNT(*) AS unpriced_share
FROM t GROUP BY company, scraping_date"""
)

LOWEST_FARE_CALENDAR_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT *, MIN(price) OVER (PARTITION BY departure, arrival, date_leave, date_return) AS best
  FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL AND date_return IS NOT NULL
        AND scraping_date IS NOT NULL)
SELECT departure, arrival, date_leave, date_return, MIN(price) AS best_price,
       MIN(CASE WHEN price = best THEN scraping_date END) AS first_seen,
       list_sort(list_distinct(list(CASE WHEN price = best THEN company END))) AS best_companies,
       COUNT(DISTINCT scraping_date) AS days_observed
FROM p GROUP BY departure, arrival, date_leave, date_return"""
)

WEEKDAY_FARE_PIVOT_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT departure, arrival,
       MIN(price) FILTER (WHERE isodow(date_leave) = 1) AS mon,
       MIN(price) FILTER (WHERE isodow(date_leave) = 2) AS tue,
       MIN(price) FILTER (WHERE isodow(date_leave) = 3) AS wed,
       MIN(price) FILTER (WHERE isodow(date_leave) = 4) AS thu,
       MIN(price) FILTER (WHERE isodow(date_leave) = 5) AS fri,
       MIN(price) FILTER (WHERE isodow(date_leave) = 6) AS sat,
       MIN(price) FILTER (WHERE isodow(date_leave) = 7) AS sun
FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL GROUP BY departure, arrival"""
)

FARE_ROLLUP_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT CASE GROUPING(departure, arrival, company) WHEN 0 THEN 'route_airline'
                                                     WHEN 1 THEN 'route' ELSE 'all' END AS level,
       departure, arrival, company, COUNT(*) AS offers, MIN(price) AS min_price,
       MAX(price) AS max_price, CAST(AVG(price) AS DOUBLE) AS avg_price
FROM t WHERE price IS NOT NULL
GROUP BY GROUPING SETS ((departure, arrival, company), (departure, arrival), ())"""
)

FARE_BY_STAY_LENGTH_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT departure, arrival, CAST(date_return - date_leave AS INT) AS stay_days, COUNT(*) AS offers,
       MIN(price) AS min_price, CAST(AVG(price) AS DOUBLE) AS avg_price
FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL AND date_return IS NOT NULL
GROUP BY ALL"""
)

REPAIR_NOON_MIDNIGHT_SQL = f"""
WITH r AS (
  SELECT id, {_repair('depart_time')} AS depart_time, {_repair('arrive_time')} AS arrive_time,
         {_offset('arrive_time')} AS arrive_day_offset
  FROM flights),
d AS (
  SELECT *, {_minutes('arrive_time')} - {_minutes('depart_time')} + 1440 * arrive_day_offset AS m FROM r)
SELECT id, depart_time, arrive_time, arrive_day_offset,
       CAST(CASE WHEN m < 0 THEN m + 1440 ELSE m END AS INT) AS duration_minutes
FROM d
"""

FLIGHT_DURATION_STATS_SQL = f"""
WITH r AS (
  SELECT departure, arrival, company, {_repair('depart_time')} AS dep, {_repair('arrive_time')} AS arr,
         {_offset('arrive_time')} AS off
  FROM flights),
d AS (
  SELECT *, {_minutes('arr')} - {_minutes('dep')} + 1440 * off AS m FROM r
  WHERE dep IS NOT NULL AND arr IS NOT NULL)
SELECT departure, arrival, company, COUNT(*) AS offers,
       CAST(MIN(CASE WHEN m < 0 THEN m + 1440 ELSE m END) AS INT) AS min_minutes,
       CAST(MAX(CASE WHEN m < 0 THEN m + 1440 ELSE m END) AS INT) AS max_minutes,
       CAST(AVG(CASE WHEN m < 0 THEN m + 1440 ELSE m END) AS DOUBLE) AS avg_minutes,
       COUNT(*) FILTER (WHERE off > 0 OR {_minutes('arr')} < {_minutes('dep')}) AS overnight
FROM d GROUP BY departure, arrival, company
"""

DEPARTURE_HOUR_PROFILE_SQL = f"""
WITH r AS (
  SELECT departure, arrival, TRY_CAST(substr({_repair('depart_time')}, 1, 2) AS INT) AS hour,
         {_price('price')} AS price
  FROM flights)
SELECT departure, arrival, hour, COUNT(*) AS offers, COUNT(price) AS priced,
       MIN(price) AS min_price, CAST(AVG(price) AS DOUBLE) AS avg_price
FROM r WHERE hour IS NOT NULL GROUP BY departure, arrival, hour
"""

SEARCH_FARE_ASOF_SQL = (
    WITH_TYPED_FLIGHTS
    + f""", d AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date,
         MIN(price) AS m, COUNT(*) AS n
  FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL AND date_return IS NOT NULL
        AND scraping_date IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT search_id, observed_on, departure, arrival,
         {_iso_date('date_leave')} AS dl, {_iso_date('date_return')} AS dr
  FROM searches),
j AS (
  SELECT s.search_id, s.observed_on, MAX(d.scraping_date) AS asof_date
  FROM s LEFT JOIN d ON d.departure IS NOT DISTINCT FROM s.departure
                    AND d.arrival IS NOT DISTINCT FROM s.arrival
                    AND d.date_leave = s.dl AND d.date_return = s.dr
                    AND d.scraping_date <= s.observed_on
  GROUP BY s.search_id, s.observed_on)
SELECT j.search_id, j.observed_on, j.asof_date, d.m AS asof_min_price, d.n AS offers_on_day,
       CAST(j.observed_on - j.asof_date AS INT) AS days_stale
FROM j JOIN s USING (search_id)
LEFT JOIN d ON d.departure IS NOT DISTINCT FROM s.departure AND d.arrival IS NOT DISTINCT FROM s.arrival
           AND d.date_leave = s.dl AND d.date_return = s.dr AND d.scraping_date = j.asof_date"""
)

FARE_DROP_ALERTS_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT * FROM t WHERE price IS NOT NULL AND date_leave IS NOT NULL AND date_return IS NOT NULL
                   AND scraping_date IS NOT NULL),
d AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date, MIN(price) AS m FROM p GROUP BY ALL),
x AS (
  SELECT p.*, (SELECT MAX(d.scraping_date) FROM d
               WHERE d.departure IS NOT DISTINCT FROM p.departure AND d.arrival IS NOT DISTINCT FROM p.arrival
                 AND d.date_leave = p.date_leave AND d.date_return = p.date_return
                 AND d.scraping_date < p.scraping_date) AS prev_date
  FROM p)
SELECT x.id, x.departure, x.arrival, x.date_leave, x.date_return, x.scraping_date, x.company, x.price,
       x.prev_date, d.m AS prev_min_price,
       CAST(d.m - x.price AS DOUBLE) / d.m * 100.0 AS drop_pct
FROM x JOIN d ON d.departure IS NOT DISTINCT FROM x.departure AND d.arrival IS NOT DISTINCT FROM x.arrival
             AND d.date_leave = x.date_leave AND d.date_return = x.date_return AND d.scraping_date = x.prev_date
WHERE x.price * 10 <= d.m * 9"""
)

FARE_OUTLIERS_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY departure, arrival, company ORDER BY price) AS rn,
         COUNT(*) OVER (PARTITION BY departure, arrival, company) AS n
  FROM t WHERE price IS NOT NULL),
m AS (SELECT departure, arrival, company, price AS group_median FROM p WHERE rn = (n + 1) // 2)
SELECT p.id, p.departure, p.arrival, p.company, p.price, m.group_median,
       CAST(p.price AS DOUBLE) / m.group_median AS ratio
FROM p JOIN m ON p.departure IS NOT DISTINCT FROM m.departure AND p.arrival IS NOT DISTINCT FROM m.arrival
             AND p.company IS NOT DISTINCT FROM m.company
WHERE p.price > 3 * m.group_median OR p.price * 3 < m.group_median"""
)

AIRLINE_MARKET_SHARE_SQL = (
    WITH_TYPED_FLIGHTS
    + """, g AS (
  SELECT departure, arrival, strftime(scraping_date, '%Y-%m') AS month, company,
         COUNT(*) AS offers, COUNT(price) AS priced_offers
  FROM t WHERE company IS NOT NULL AND scraping_date IS NOT NULL GROUP BY ALL)
SELECT *, CAST(offers AS DOUBLE) / SUM(offers) OVER w AS share,
       CASE WHEN SUM(priced_offers) OVER w = 0 THEN NULL
            ELSE CAST(priced_offers AS DOUBLE) / SUM(priced_offers) OVER w END AS priced_share
FROM g WINDOW w AS (PARTITION BY departure, arrival, month)"""
)

WEEKLY_FARE_INDEX_SQL = (
    WITH_TYPED_FLIGHTS
    + """, d AS (
  SELECT departure, arrival, scraping_date, MIN(price) AS daily_min
  FROM t WHERE price IS NOT NULL AND scraping_date IS NOT NULL GROUP BY ALL)
SELECT departure, arrival, CAST(date_trunc('week', scraping_date) AS DATE) AS week_start,
       COUNT(*) AS days, CAST(AVG(daily_min) AS DOUBLE) AS fare_index,
       MIN(daily_min) AS low, MAX(daily_min) AS high
FROM d GROUP BY ALL"""
)

FARE_PERCENTILES_EXACT_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT departure, arrival, price,
         ROW_NUMBER() OVER (PARTITION BY departure, arrival ORDER BY price) AS rn,
         COUNT(*) OVER (PARTITION BY departure, arrival) AS n
  FROM t WHERE price IS NOT NULL)
SELECT departure, arrival, MAX(n) AS offers,
       MAX(price) FILTER (WHERE rn = (n * 10 + 99) // 100) AS p10,
       MAX(price) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       MAX(price) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90
FROM p GROUP BY departure, arrival"""
)

ROUTE_OBSERVATION_GAPS_SQL = (
    WITH_TYPED_FLIGHTS
    + """, d AS (
  SELECT DISTINCT departure, arrival, scraping_date FROM t
  WHERE departure IS NOT NULL AND arrival IS NOT NULL AND scraping_date IS NOT NULL),
s AS (SELECT *, LEAD(scraping_date) OVER (PARTITION BY departure, arrival ORDER BY scraping_date) AS nxt FROM d)
SELECT departure, arrival, CAST(g.missing AS DATE) AS missing_day, CAST(nxt - scraping_date - 1 AS INT) AS gap_days
FROM s, LATERAL (SELECT unnest(generate_series(scraping_date + 1, nxt - 1, INTERVAL 1 DAY)) AS missing) g
WHERE nxt - scraping_date > 1"""
)

RAW_FORMAT_PROFILE_SQL = """
SELECT scraping_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE regexp_full_match(date_leave, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS iso_dates,
  COUNT(*) FILTER (WHERE regexp_full_match(date_leave, '[0-9]{2}/[0-9]{2}/[0-9]{4}')) AS day_first_dates,
  COUNT(*) FILTER (WHERE date_leave IS NULL OR NOT (regexp_full_match(date_leave, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR regexp_full_match(date_leave, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))) AS other_dates,
  COUNT(*) FILTER (WHERE regexp_full_match(depart_time, '[0-9]{2}:[0-9]{2}')) AS padded_times,
  COUNT(*) FILTER (WHERE regexp_full_match(depart_time, '[0-9]:[0-9]{2}')) AS unpadded_times,
  COUNT(*) FILTER (WHERE regexp_matches(price, '^[^0-9\\s][0-9]')) AS price_symbol,
  COUNT(*) FILTER (WHERE regexp_matches(price, '^[0-9]')) AS price_plain,
  COUNT(*) FILTER (WHERE trim(price, ' ') = 'N/A') AS price_na,
  COUNT(*) FILTER (WHERE price = '') AS price_empty,
  COUNT(*) FILTER (WHERE price IS NULL) AS price_null
FROM flights GROUP BY scraping_date
"""

DUPLICATE_OFFERS_SQL = """
SELECT departure, arrival, date_leave, date_return, depart_time, arrive_time, company, price, scraping_date,
       COUNT(*) AS copies, MIN(id) AS first_id, MAX(id) AS last_id, list_sort(list(id)) AS ids
FROM flights
GROUP BY departure, arrival, date_leave, date_return, depart_time, arrive_time, company, price, scraping_date
HAVING COUNT(*) >= 2
"""

DISTINCT_OFFERS_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT MIN(id) AS id, departure, arrival, date_leave, date_return, depart_time, arrive_time,
       arrive_day_offset, company, price, scraping_date, COUNT(*) AS copies
FROM t GROUP BY departure, arrival, date_leave, date_return, depart_time, arrive_time,
                arrive_day_offset, company, price, scraping_date"""
)

LATE_ARRIVALS_SQL = (
    WITH_TYPED_FLIGHTS
    + """, p AS (
  SELECT id, scraping_date,
         MAX(scraping_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM t WHERE scraping_date IS NOT NULL)
SELECT scraping_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE seen > scraping_date) AS late_rows,
       MIN(id) FILTER (WHERE seen > scraping_date) AS first_late_id,
       CAST(MAX(seen - scraping_date) FILTER (WHERE seen > scraping_date) AS INT) AS max_lag_days
FROM p GROUP BY scraping_date HAVING COUNT(*) FILTER (WHERE seen > scraping_date) > 0"""
)

UNPARSED_PRICE_TEXTS_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT raw_price AS price_text, COUNT(*) AS rows, MIN(id) AS first_id, MAX(id) AS last_id
FROM t WHERE price IS NULL GROUP BY raw_price"""
)

MERGE_OFFERS_LATEST_SQL = (
    WITH_TYPED_FLIGHTS
    + """SELECT departure, arrival, date_leave, date_return, depart_time, company, scraping_date,
       arg_max_null(arrive_time, id) AS arrive_time, arg_max_null(price, id) AS price,
       MIN(id) AS first_id, MAX(id) AS last_id, COUNT(*) AS versions
FROM t GROUP BY departure, arrival, date_leave, date_return, depart_time, company, scraping_date"""
)

VALIDATE_OFFERS_SQL = f"""
WITH v AS (
  SELECT id,
    departure IS NULL OR arrival IS NULL OR date_leave IS NULL OR date_return IS NULL OR depart_time IS NULL
      OR arrive_time IS NULL OR company IS NULL OR price IS NULL OR scraping_date IS NULL AS null_field,
    COALESCE(length(departure) > 5 OR length(arrival) > 5 OR length(date_leave) > 10
      OR length(date_return) > 10 OR length(depart_time) > 10 OR length(arrive_time) > 10
      OR length(company) > 30 OR length(price) > 15 OR length(scraping_date) > 10, FALSE) AS too_long,
    (date_leave IS NOT NULL AND {mixed_date_sql('date_leave')} IS NULL)
      OR (date_return IS NOT NULL AND {mixed_date_sql('date_return')} IS NULL)
      OR (scraping_date IS NOT NULL AND {mixed_date_sql('scraping_date')} IS NULL) AS bad_date,
    (depart_time IS NOT NULL AND ({_pad('depart_time')}) IS NULL)
      OR (arrive_time IS NOT NULL AND ({_pad('arrive_time')}) IS NULL) AS bad_time,
    {_price('price')} IS NULL AS no_price,
    COALESCE({mixed_date_sql('date_return')} < {mixed_date_sql('date_leave')}, FALSE) AS return_before_leave,
    COALESCE({mixed_date_sql('scraping_date')} > {mixed_date_sql('date_leave')}, FALSE) AS observed_after_leave
  FROM flights),
l AS (
  SELECT id, list_sort(list_filter([
    CASE WHEN null_field THEN 'null_field' END, CASE WHEN too_long THEN 'too_long' END,
    CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_time THEN 'bad_time' END,
    CASE WHEN no_price THEN 'no_price' END, CASE WHEN return_before_leave THEN 'return_before_leave' END,
    CASE WHEN observed_after_leave THEN 'observed_after_leave' END], lambda x: x IS NOT NULL)) AS problems
  FROM v)
SELECT id, len(list_filter(problems, lambda x: x <> 'no_price')) = 0 AS valid, problems FROM l
"""

INVALID_SEARCHES_SQL = f"""
WITH s AS (
  SELECT search_id, {_iso_date('date_leave')} AS dl, {_iso_date('date_return')} AS dr, observed_on,
         COUNT(*) OVER (PARTITION BY observed_on, departure, arrival, date_leave, date_return) AS n
  FROM searches),
f AS (
  SELECT search_id, dl IS NULL OR dr IS NULL AS bad_date,
         COALESCE(dr < dl, FALSE) AS return_before_leave,
         COALESCE(dl < observed_on, FALSE) AS leave_in_past, n > 1 AS repeated
  FROM s)
SELECT * FROM f WHERE bad_date OR return_before_leave OR leave_in_past OR repeated
"""

SEARCH_GRID_SQL = """
WITH l AS (SELECT DISTINCT observed_on, departure, arrival, date_leave FROM searches),
r AS (SELECT DISTINCT observed_on, departure, arrival, date_return FROM searches),
c AS (SELECT observed_on, departure, arrival, date_leave, date_return, COUNT(*) AS n FROM searches GROUP BY ALL)
SELECT l.observed_on, l.departure, l.arrival, l.date_leave, r.date_return,
       c.n IS NOT NULL AS requested, COALESCE(c.n, 0) AS requests
FROM l JOIN r ON l.observed_on = r.observed_on AND l.departure = r.departure AND l.arrival = r.arrival
LEFT JOIN c ON c.observed_on = l.observed_on AND c.departure = l.departure AND c.arrival = l.arrival
           AND c.date_leave = l.date_leave AND c.date_return = r.date_return
"""

SEARCH_URLS_SQL = """
SELECT search_id, 'https://fares.example/travel/flights?q=' || replace(replace(url_encode(
         'Flights to ' || arrival || ' from ' || departure || ' on ' || date_leave || ' through ' || date_return),
         '+', '%20'), '%7E', '~') AS url
FROM searches
"""

ROUTE_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT departure AS src, arrival AS dst FROM flights
  WHERE departure IS NOT NULL AND arrival IS NOT NULL AND departure <> arrival),
r(origin, destination, legs) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.origin, e.dst, r.legs + 1 FROM r JOIN e ON r.destination = e.src
  WHERE r.legs < (SELECT COUNT(DISTINCT src) + COUNT(DISTINCT dst) FROM e))
SELECT origin, destination, CAST(MIN(legs) AS INT) AS legs FROM r
WHERE origin <> destination GROUP BY origin, destination
"""

WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text,
        '[\\t\\n\\x{000B}\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'))
        AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

EXPORT_CLEAN_OFFERS_SQL = """
SELECT id, departure, arrival, date_leave, date_return, depart_time, arrive_time, company,
       CASE WHEN price IS NULL OR price = '' OR price = 'N/A' OR regexp_matches(price, '^[0-9]') THEN price
            ELSE substr(price, 2) END AS price,
       scraping_date
FROM flights
"""

SEARCH_OFFER_YIELD_SQL = (
    WITH_TYPED_FLIGHTS
    + f""", d AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date,
         COUNT(*) AS offers, COUNT(price) AS priced, MIN(price) AS min_price
  FROM t WHERE departure IS NOT NULL AND arrival IS NOT NULL AND date_leave IS NOT NULL
        AND date_return IS NOT NULL AND scraping_date IS NOT NULL
  GROUP BY ALL)
SELECT s.search_id, s.observed_on, COALESCE(d.offers, 0) AS offers, COALESCE(d.priced, 0) AS priced, d.min_price
FROM searches s LEFT JOIN d ON d.departure = s.departure AND d.arrival = s.arrival
  AND d.date_leave = {_iso_date('s.date_leave')} AND d.date_return = {_iso_date('s.date_return')}
  AND d.scraping_date = s.observed_on"""
)

# CSV snapshot lines: a field is double-quoted (a doubled quote inside) or plain.
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'

BACKFILL_FROM_SNAPSHOTS_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM snapshot_lines),
f AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')
              THEN list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                   lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
         END AS fields
  FROM l WHERE line_no <> 1 AND text <> '')
SELECT file_name, line_no, fields[1] AS departure, fields[2] AS arrival, fields[3] AS date_leave,
       fields[4] AS date_return, fields[5] AS depart_time, fields[6] AS arrive_time, fields[7] AS company,
       fields[8] AS price, fields[9] AS scraping_date
FROM f WHERE len(fields) = 9
"""

# Dump INSERT lines: tuples, values (quoted with backslash escapes, or bare) and escape tokens.
_DUMP_VALUES_CTE = r"""
WITH i AS (
  SELECT line_no, line, regexp_extract(line, '^INSERT INTO `([^`]+)` VALUES ', 1) AS table_name,
         regexp_extract_all(regexp_replace(line, '^INSERT INTO `[^`]+` VALUES ', ''),
                            '\(((?:''(?:[^''\\]|\\.)*''|[^''()])*)\)', 1) AS tuples
  FROM dump_lines WHERE regexp_matches(line, '^INSERT INTO `[^`]+` VALUES ')),
t AS (
  SELECT line_no, table_name, CAST(generate_subscripts(tuples, 1) AS INT) AS tuple_pos, unnest(tuples) AS tup
  FROM i),
v AS (
  SELECT line_no, table_name, tuple_pos,
         list_transform(regexp_extract_all(',' || tup, ',\s*(''(?:[^''\\]|\\.)*''|[^,'']*)', 1), lambda x:
           CASE WHEN starts_with(x, '''') THEN array_to_string(list_transform(
                  regexp_extract_all(x[2:length(x) - 1], '\\[\s\S]|[^\\]+', 0),
                  lambda k: CASE WHEN starts_with(k, '\') THEN
                       CASE k[2] WHEN 'n' THEN chr(10) WHEN 't' THEN chr(9) WHEN '0' THEN chr(0) ELSE k[2] END
                       ELSE k END), '')
                WHEN trim(x) = 'NULL' THEN NULL ELSE trim(x) END) AS vals
  FROM t)
"""

LOAD_SQL_DUMP_SQL = (
    _DUMP_VALUES_CTE
    + """SELECT line_no, tuple_pos, vals[1] AS departure, vals[2] AS arrival, vals[3] AS date_leave,
       vals[4] AS date_return, vals[5] AS depart_time, vals[6] AS arrive_time, vals[7] AS company,
       vals[8] AS price, vals[9] AS scraping_date
FROM v WHERE table_name = 'flights'"""
)

DUMP_TO_LAKE_SQL = (
    _DUMP_VALUES_CTE
    + """SELECT line_no, tuple_pos, vals[1] AS departure, vals[2] AS arrival, vals[3] AS date_leave,
       vals[4] AS date_return, vals[5] AS depart_time, vals[6] AS arrive_time, vals[7] AS company,
       vals[8] AS price, vals[9] AS scraping_date, '2025' AS year, '09' AS month, '01' AS day
FROM v WHERE table_name = 'flights'"""
)

DUMP_TABLE_COUNTS_SQL = (
    _DUMP_VALUES_CTE
    + """, per_line AS (
  SELECT i.table_name, i.line_no, length(i.line) AS chars, len(i.tuples) AS tuples,
         (SELECT COUNT(*) FROM v, unnest(v.vals) AS u(x)
          WHERE v.line_no = i.line_no AND x IS NULL) AS nulls
  FROM i)
SELECT table_name, COUNT(*) AS insert_lines, CAST(SUM(tuples) AS BIGINT) AS tuples,
       CAST(SUM(nulls) AS BIGINT) AS null_values, CAST(MAX(chars) AS INT) AS max_line_chars,
       MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM per_line GROUP BY table_name"""
)

SNAPSHOT_FILE_CHECKS_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM snapshot_lines),
k AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty'
                 WHEN regexp_full_match(text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')
                      AND len(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1)) = 9 THEN 'record'
                 ELSE 'bad' END AS kind
  FROM l),
p AS (
  SELECT file_name, COUNT(*) AS lines,
         COALESCE(BOOL_OR(line_no = 1 AND regexp_replace(text, '^' || chr(65279), '') =
           'Departure City,Arrival City,Date Leave,Date Return,Departure Time,Arrival Time,Company,Price,Scraping Date'),
           FALSE) AS header_ok,
         COALESCE(BOOL_OR(line_no = 1 AND starts_with(line, chr(65279))), FALSE) AS bom,
         COUNT(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
         COUNT(*) FILTER (WHERE text = '') AS empty_lines,
         COUNT(*) FILTER (WHERE kind = 'bad') AS bad_lines,
         COUNT(*) FILTER (WHERE kind = 'record') AS records,
         string_agg(line, chr(10) ORDER BY line_no) AS seq
  FROM k GROUP BY file_name)
SELECT a.file_name, a.lines, a.header_ok, a.bom, a.crlf_lines, a.empty_lines, a.bad_lines, a.records,
       (SELECT MIN(b.file_name) FROM p b
        WHERE b.file_name <> a.file_name AND b.lines = a.lines AND b.seq = a.seq) AS copy_of
FROM p a
"""

_WITH_TYPED_WATCHED = WITH_TYPED_FLIGHTS.replace("FROM flights", "FROM watched_offers")

FARE_HISTORY_PERIODS_SQL = (
    _WITH_TYPED_WATCHED
    + """, d AS (
  SELECT departure, arrival, date_leave, date_return, company, depart_time, scraping_date AS day, MIN(price) AS price
  FROM t WHERE scraping_date IS NOT NULL GROUP BY ALL),
n AS (
  SELECT *, ROW_NUMBER() OVER w AS place,
         ROW_NUMBER() OVER (PARTITION BY departure, arrival, date_leave, date_return, company, depart_time, price ORDER BY day) AS same
  FROM d WINDOW w AS (PARTITION BY departure, arrival, date_leave, date_return, company, depart_time ORDER BY day)),
p AS (
  SELECT departure, arrival, date_leave, date_return, company, depart_time, price, place - same AS island,
         MIN(day) AS valid_from, MAX(day) AS valid_to, COUNT(*) AS days_seen
  FROM n GROUP BY ALL)
SELECT departure, arrival, date_leave, date_return, company, depart_time, valid_from, valid_to, price, days_seen,
       valid_to = MAX(valid_to) OVER (PARTITION BY departure, arrival, date_leave, date_return, company, depart_time) AS is_current
FROM p"""
)

BOOKING_RULE_BACKTEST_SQL = (
    _WITH_TYPED_WATCHED
    + """, d AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date AS day, MIN(price) AS fare FROM t
  WHERE price IS NOT NULL AND departure IS NOT NULL AND arrival IS NOT NULL AND date_leave IS NOT NULL
    AND date_return IS NOT NULL AND scraping_date <= date_leave GROUP BY ALL),
b AS (
  SELECT *, LAG(fare) OVER (PARTITION BY departure, arrival, date_leave, date_return ORDER BY day) AS before FROM d),
x AS (
  SELECT departure, arrival, ARG_MIN(fare, day) AS f, ARG_MAX(fare, day) AS l, MIN(fare) AS m,
         COALESCE(ARG_MIN(fare, day) FILTER (WHERE fare < before), ARG_MAX(fare, day)) AS c
  FROM b GROUP BY departure, arrival, date_leave, date_return),
r AS (
  SELECT departure, arrival, 'first_day' AS rule, f AS first, f AS paid FROM x
  UNION ALL SELECT departure, arrival, 'first_drop', f, c FROM x
  UNION ALL SELECT departure, arrival, 'last_day', f, l FROM x
  UNION ALL SELECT departure, arrival, 'lowest', f, m FROM x)
SELECT departure, arrival, rule, COUNT(*) AS trips, CAST(AVG(paid) AS DOUBLE) AS avg_fare,
       CAST((AVG(first) - AVG(paid)) / NULLIF(AVG(first), 0) * 100 AS DOUBLE) AS saving_pct
FROM r GROUP BY departure, arrival, rule"""
)

FLEXIBLE_DATE_SAVINGS_SQL = WITH_TYPED_FLIGHTS + """, f AS (
  SELECT departure, arrival, date_leave, date_return, scraping_date, MIN(price) AS fare FROM t
  WHERE price IS NOT NULL AND departure IS NOT NULL AND arrival IS NOT NULL AND date_leave IS NOT NULL
    AND date_return IS NOT NULL AND scraping_date IS NOT NULL GROUP BY ALL),
o AS (
  SELECT a.*, b.fare AS best, b.date_leave AS bl, b.date_return AS br, COUNT(*) OVER w AS options,
         ROW_NUMBER() OVER (w ORDER BY b.fare, abs(b.date_leave - a.date_leave) + abs(b.date_return - a.date_return), b.date_leave, b.date_return) AS rn
  FROM f a JOIN f b ON a.departure = b.departure AND a.arrival = b.arrival AND a.scraping_date = b.scraping_date
    AND abs(b.date_leave - a.date_leave) <= 2 AND abs(b.date_return - a.date_return) <= 2
  WINDOW w AS (PARTITION BY a.departure, a.arrival, a.date_leave, a.date_return, a.scraping_date))
SELECT departure, arrival, date_leave, date_return, scraping_date, fare AS min_price, options,
       best AS best_price, bl AS best_leave, br AS best_return, fare - best AS saving
FROM o WHERE rn = 1"""

AIRLINE_PRICE_FOLLOWERS_SQL = f"""
WITH t AS ({TYPED_FLIGHTS_SQL.replace('FROM flights', 'FROM watched_offers')}),
f AS (
  SELECT departure, arrival, date_leave, date_return, company, scraping_date AS d, MIN(price) AS fare FROM t
  WHERE price IS NOT NULL AND company IS NOT NULL AND departure IS NOT NULL AND arrival IS NOT NULL
    AND date_leave IS NOT NULL AND date_return IS NOT NULL AND scraping_date IS NOT NULL GROUP BY ALL),
m AS (
  SELECT b.*, sign(b.fare - a.fare) AS way FROM f a JOIN f b USING (departure, arrival, date_leave, date_return, company)
  WHERE b.d = a.d + 1)
SELECT l.company AS leader, n.company AS follower, COUNT(*) AS moves, COUNT(*) FILTER (n.way = l.way) AS followed,
       COUNT(*) FILTER (n.way = -l.way) AS opposed, COUNT(*) FILTER (n.way = l.way) / COUNT(*) AS follow_share
FROM m l JOIN m n USING (departure, arrival, date_leave, date_return)
WHERE l.way <> 0 AND n.d = l.d + 1 AND l.company <> n.company
GROUP BY ALL"""
