"""Reference SQL for the queries whose result SQL can state exactly.

Written for DuckDB over the stored tables registered as views under their own
names. Times are compared as UTC instants; ``timezone('UTC', t)`` reads an
instant's UTC wall clock. Tests run these and compare them with the Spark
jobs of the same name.
"""

from __future__ import annotations

_PHYSICAL = """
SELECT scheduled_departure, actual_departure, origin, destination,
       first(flight_number ORDER BY flight_number, id) AS flight_number,
       first(delay_minutes ORDER BY flight_number, id) AS delay_minutes
FROM flights GROUP BY ALL
"""

_COLLAPSED = """
SELECT scheduled_departure, actual_departure, origin, destination,
       string_agg(flight_number, ', ' ORDER BY flight_number) AS flight_numbers,
       count(*) AS num_codeshares,
       first(airline ORDER BY flight_number, id) AS airline_primary,
       first(scheduled_arrival ORDER BY flight_number, id) AS scheduled_arrival,
       first(actual_arrival ORDER BY flight_number, id) AS actual_arrival,
       first(status ORDER BY flight_number, id) AS status,
       first(delay_minutes ORDER BY flight_number, id) AS delay_minutes,
       first(aircraft_registration ORDER BY flight_number, id) AS aircraft_registration,
       first(aircraft_icao24 ORDER BY flight_number, id) AS aircraft_icao24
FROM flights GROUP BY scheduled_departure, actual_departure, origin, destination
"""

_COALESCED = """
SELECT scheduled_departure, actual_departure, origin, destination,
       first(airline ORDER BY flight_number, id) FILTER (WHERE airline IS NOT NULL) AS airline_primary,
       first(scheduled_arrival ORDER BY flight_number, id) FILTER (WHERE scheduled_arrival IS NOT NULL) AS scheduled_arrival,
       first(status ORDER BY flight_number, id) FILTER (WHERE status IS NOT NULL) AS status,
       first(delay_minutes ORDER BY flight_number, id) FILTER (WHERE delay_minutes IS NOT NULL) AS delay_minutes
FROM flights GROUP BY scheduled_departure, actual_departure, origin, destination
"""

DELAY_STATS_SQL = f"""
WITH p AS ({_PHYSICAL}),
s AS (
  SELECT count(*) AS total, count(delay_minutes) AS with_delay,
         count(*) FILTER (WHERE delay_minutes IS NOT NULL AND delay_minutes NOT BETWEEN -60 AND 720) AS anomalous,
         count(*) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS n,
         sum(delay_minutes) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS total_delay,
         min(delay_minutes) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS lo,
         max(delay_minutes) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS hi,
         quantile_cont(delay_minutes, 0.25) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS q1,
         quantile_cont(delay_minutes, 0.5) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS q2,
         quantile_cont(delay_minutes, 0.75) FILTER (WHERE delay_minutes BETWEEN -60 AND 720) AS q3
  FROM p),
r AS (
  SELECT *, (total_delay * 100 - ((total_delay * 100) % n + n) % n) // n AS q,
         ((total_delay * 100) % n + n) % n AS rem FROM s)
SELECT total AS physical_flights_total, with_delay AS physical_flights_with_delay_data,
       anomalous AS physical_flights_excluded_anomalous, n AS count,
       CASE WHEN n > 5 THEN (q + CASE WHEN 2 * rem > n OR (2 * rem = n AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END
         AS mean_minutes,
       CASE WHEN n > 5 THEN lo END AS min_minutes,
       CASE WHEN n > 5 THEN q1 END AS p25_minutes,
       CASE WHEN n > 5 THEN q2 END AS median_minutes,
       CASE WHEN n > 5 THEN q3 END AS p75_minutes,
       CASE WHEN n > 5 THEN hi END AS max_minutes,
       CASE WHEN n > 5 THEN
              CASE WHEN anomalous > 0 THEN anomalous::VARCHAR
                   || ' physical flight(s) excluded as anomalous (delay outside -60 to 720 minutes).' END
            ELSE 'Not enough plausible delay data yet for a meaningful distribution (' || n::VARCHAR
                 || ' physical flights within plausible bounds; need more than 5). Revisit after more ingestion.'
       END AS message
FROM r
"""

DISTINCT_PHYSICAL_SQL = _PHYSICAL

PHYSICAL_FLIGHTS_COALESCED_SQL = _COALESCED

FLAG_IMPLAUSIBLE_DELAYS_SQL = f"""
SELECT scheduled_departure, actual_departure, origin, destination, delay_minutes,
       CASE WHEN delay_minutes IS NULL THEN 'missing'
            WHEN delay_minutes BETWEEN -60 AND 720 THEN 'plausible' ELSE 'anomalous' END AS delay_class
FROM ({_PHYSICAL})
"""

PHYSICAL_FLIGHTS_SQL = f"""
SELECT row_number() OVER (ORDER BY scheduled_departure DESC NULLS LAST, origin NULLS LAST,
                          destination NULLS LAST, actual_departure NULLS LAST)::INTEGER AS position, *
FROM ({_COLLAPSED})
ORDER BY position LIMIT 50
"""

STATUS_MIX_SQL = """
SELECT status, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INTEGER AS position
FROM flights GROUP BY status
"""

STATUS_OPTIONS_SQL = f"""
SELECT status, row_number() OVER (ORDER BY status NULLS LAST)::INTEGER AS position
FROM (SELECT DISTINCT status FROM ({_COLLAPSED}))
"""

HUB_EVENTS_SQL = f"""
WITH e AS (
  SELECT scheduled_departure, actual_departure, origin, destination,
         CASE WHEN origin = 'DOH' THEN 'DEP' WHEN destination = 'DOH' THEN 'ARR' ELSE '—' END AS direction,
         CASE WHEN origin = 'DOH' THEN scheduled_departure WHEN destination = 'DOH' THEN scheduled_arrival
              ELSE scheduled_departure END AS event_time
  FROM ({_COLLAPSED}))
SELECT *, coalesce(strftime(timezone('UTC', event_time) + INTERVAL 3 HOUR, '%m %d %H:%M AST'), '—') AS label FROM e
"""

DELAY_BANDS_SQL = f"""
SELECT scheduled_departure, actual_departure, origin, destination, delay_minutes,
       CASE WHEN delay_minutes IS NULL THEN 'neutral' WHEN delay_minutes <= 15 THEN 'green'
            WHEN delay_minutes <= 60 THEN 'amber' ELSE 'red' END AS band,
       CASE WHEN delay_minutes IS NULL THEN status WHEN delay_minutes <= 15 THEN 'On time'
            ELSE '+' || delay_minutes::VARCHAR || 'm' END AS label
FROM ({_COLLAPSED})
"""

SPLIT_CODESHARES_SQL = f"""
SELECT scheduled_departure, actual_departure, origin, destination,
       trim(string_split(flight_numbers, ',')[1]) AS primary_number,
       list_transform(string_split(flight_numbers, ',')[2:], lambda x: trim(x)) AS partner_numbers,
       (len(string_split(flight_numbers, ',')) - 1)::INTEGER AS extra_count
FROM ({_COLLAPSED})
"""

LIST_FLIGHTS_SQL = """
SELECT row_number() OVER (ORDER BY scheduled_departure DESC NULLS LAST, id)::INTEGER AS position, *
FROM flights ORDER BY position LIMIT 50
"""

GET_FLIGHT_SQL = "SELECT * FROM flights WHERE id = (SELECT min(id) FROM flights)"

RECENT_FLIGHTS_SQL = """
SELECT row_number() OVER (ORDER BY fetched_at DESC NULLS FIRST, id)::INTEGER AS position,
       id, flight_number, origin, destination, status, scheduled_departure, delay_minutes
FROM flights ORDER BY position LIMIT 20
"""

RECENT_WEATHER_SQL = """
SELECT row_number() OVER (ORDER BY recorded_at DESC NULLS FIRST, id)::INTEGER AS position,
       id, airport_code, recorded_at, temperature_c, condition_code
FROM weather_snapshots ORDER BY position LIMIT 10
"""

RECENT_WEATHER_PER_AIRPORT_SQL = """
SELECT airport_code,
       first(id ORDER BY recorded_at DESC NULLS LAST, id) AS id,
       first(recorded_at ORDER BY recorded_at DESC NULLS LAST, id) AS recorded_at,
       first(temperature_c ORDER BY recorded_at DESC NULLS LAST, id) AS temperature_c,
       first(condition_code ORDER BY recorded_at DESC NULLS LAST, id) AS condition_code
FROM weather_snapshots GROUP BY airport_code
"""

LIST_AIRPORTS_SQL = "SELECT *, row_number() OVER (ORDER BY code)::INTEGER AS position FROM airports"

STUB_AIRPORTS_SQL = """
SELECT code, row_number() OVER (ORDER BY code)::INTEGER AS position FROM airports WHERE name IS NULL
"""

AIRPORT_COVERAGE_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE name IS NOT NULL AND name <> '') AS named,
       count(*) - count(*) FILTER (WHERE name IS NOT NULL AND name <> '') AS not_enriched
FROM airports
"""

AIRPORT_DIRECTORY_SQL = """
SELECT *, row_number() OVER (ORDER BY is_hub DESC, code)::INTEGER AS position
FROM airports WHERE name IS NOT NULL AND name <> ''
"""

HUB_ROUTES_SQL = """
WITH named AS (SELECT * FROM airports WHERE name IS NOT NULL AND name <> ''),
hub AS (SELECT code, latitude, longitude FROM named WHERE is_hub ORDER BY code LIMIT 1)
SELECT hub.code AS hub_code, hub.latitude AS hub_latitude, hub.longitude AS hub_longitude,
       n.code, n.latitude, n.longitude
FROM named n, hub WHERE NOT n.is_hub
"""

_WS = r"'^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$'"

READ_AIRPORT_REFERENCE_SQL = f"""
WITH c AS (
  SELECT upper(regexp_replace(iata_code, {_WS}, '', 'g')) AS code, line_no,
         regexp_replace(name, {_WS}, '', 'g') AS name,
         regexp_replace(municipality, {_WS}, '', 'g') AS city,
         regexp_replace(iso_country, {_WS}, '', 'g') AS country,
         latitude_deg, longitude_deg
  FROM airport_reference)
SELECT code, max(line_no) AS line_no, first(name ORDER BY line_no DESC) AS name,
       first(city ORDER BY line_no DESC) AS city, first(country ORDER BY line_no DESC) AS country,
       first(latitude_deg ORDER BY line_no DESC) AS latitude_deg,
       first(longitude_deg ORDER BY line_no DESC) AS longitude_deg
FROM c WHERE code IS NOT NULL AND code <> '' GROUP BY code
"""

_LOOKUP = f"""
SELECT code, first(name ORDER BY line_no DESC) AS name, first(city ORDER BY line_no DESC) AS city,
       first(country ORDER BY line_no DESC) AS country, first(latitude_deg ORDER BY line_no DESC) AS latitude_deg,
       first(longitude_deg ORDER BY line_no DESC) AS longitude_deg
FROM (
  SELECT upper(regexp_replace(iata_code, {_WS}, '', 'g')) AS code, line_no,
         regexp_replace(name, {_WS}, '', 'g') AS name,
         regexp_replace(municipality, {_WS}, '', 'g') AS city,
         regexp_replace(iso_country, {_WS}, '', 'g') AS country,
         latitude_deg, longitude_deg
  FROM airport_reference)
WHERE code IS NOT NULL AND code <> '' GROUP BY code
"""

ENRICHMENT_REPORT_SQL = f"""
WITH stubs AS (SELECT code FROM airports WHERE name IS NULL OR latitude IS NULL),
m AS (SELECT s.code, CASE WHEN l.code IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome
      FROM stubs s LEFT JOIN ({_LOOKUP}) l ON s.code = l.code),
o AS (SELECT * FROM (VALUES ('matched'), ('unmatched')) t(outcome))
SELECT o.outcome, count(m.code) AS count,
       coalesce(list(m.code ORDER BY m.code) FILTER (WHERE m.code IS NOT NULL), []::VARCHAR[]) AS codes
FROM o LEFT JOIN m ON o.outcome = m.outcome GROUP BY o.outcome
"""

ENRICH_AIRPORTS_SQL = f"""
WITH l AS ({_LOOKUP})
SELECT a.code,
       CASE WHEN hit THEN nullif(l.name, '') ELSE a.name END AS name,
       CASE WHEN hit THEN nullif(l.city, '') ELSE a.city END AS city,
       CASE WHEN hit THEN nullif(l.country, '') ELSE a.country END AS country,
       CASE WHEN hit THEN TRY_CAST(trim(l.latitude_deg) AS DOUBLE) ELSE a.latitude END AS latitude,
       CASE WHEN hit THEN TRY_CAST(trim(l.longitude_deg) AS DOUBLE) ELSE a.longitude END AS longitude,
       a.is_hub
FROM (SELECT a.*, l.code AS lcode, (a.name IS NULL OR a.latitude IS NULL) AND l.code IS NOT NULL AS hit
      FROM airports a LEFT JOIN l ON a.code = l.code) a
LEFT JOIN l ON a.lcode = l.code
"""

REGISTER_AIRPORTS_SQL = """
WITH used AS (
  SELECT DISTINCT code FROM (SELECT origin AS code FROM flights UNION ALL SELECT destination FROM flights)
  WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT code FROM airports))
SELECT * FROM airports
UNION ALL
SELECT code, NULL, NULL, NULL, NULL, NULL, code = 'DOH' AND NOT EXISTS (SELECT 1 FROM airports WHERE code = 'DOH')
FROM used
"""

CHECK_KEYS_SQL = """
WITH k AS (
  SELECT 'airports_pk' AS rule, count(*) FILTER (WHERE n > 1 OR nk) AS bad_keys,
         coalesce(sum(n) FILTER (WHERE n > 1 OR nk), 0) AS bad_rows
  FROM (SELECT code, count(*) AS n, bool_or(code IS NULL) AS nk FROM airports GROUP BY code)
  UNION ALL
  SELECT 'flights_pk', count(*) FILTER (WHERE n > 1 OR nk), coalesce(sum(n) FILTER (WHERE n > 1 OR nk), 0)
  FROM (SELECT id, count(*) AS n, bool_or(id IS NULL) AS nk FROM flights GROUP BY id)
  UNION ALL
  SELECT 'weather_pk', count(*) FILTER (WHERE n > 1 OR nk), coalesce(sum(n) FILTER (WHERE n > 1 OR nk), 0)
  FROM (SELECT id, count(*) AS n, bool_or(id IS NULL) AS nk FROM weather_snapshots GROUP BY id)
  UNION ALL
  SELECT 'flights_unique', count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT flight_number, scheduled_departure, count(*) AS n FROM flights
        WHERE flight_number IS NOT NULL AND scheduled_departure IS NOT NULL GROUP BY ALL)
  UNION ALL
  SELECT 'flights_origin_fk', count(*), coalesce(sum(n), 0)
  FROM (SELECT origin, count(*) AS n FROM flights WHERE origin IS NOT NULL GROUP BY origin)
  WHERE origin NOT IN (SELECT code FROM airports WHERE code IS NOT NULL)
  UNION ALL
  SELECT 'flights_destination_fk', count(*), coalesce(sum(n), 0)
  FROM (SELECT destination, count(*) AS n FROM flights WHERE destination IS NOT NULL GROUP BY destination)
  WHERE destination NOT IN (SELECT code FROM airports WHERE code IS NOT NULL)
  UNION ALL
  SELECT 'weather_airport_fk', count(*), coalesce(sum(n), 0)
  FROM (SELECT airport_code, count(*) AS n FROM weather_snapshots WHERE airport_code IS NOT NULL GROUP BY 1)
  WHERE airport_code NOT IN (SELECT code FROM airports WHERE code IS NOT NULL))
SELECT rule, bad_keys::BIGINT AS bad_keys, bad_rows::BIGINT AS bad_rows FROM k
"""

TABLE_COUNTS_SQL = """
SELECT 'airports' AS table_name, count(*) AS row_count FROM airports
UNION ALL SELECT 'flights', count(*) FROM flights
UNION ALL SELECT 'weather_snapshots', count(*) FROM weather_snapshots
UNION ALL SELECT 'predictions', 0
UNION ALL SELECT 'cascade_links', 0
"""

VERIFY_DATA_SQL = f"""
SELECT 'count' AS "check", table_name AS item, row_count AS value FROM ({TABLE_COUNTS_SQL})
UNION ALL SELECT 'status', status, count(*) FROM flights GROUP BY status
UNION ALL SELECT 'stub', code, 1 FROM airports WHERE name IS NULL
"""

AIRCRAFT_COVERAGE_SQL = """
SELECT count(*) AS total_rows, count(aircraft_icao24) AS rows_with_aircraft,
       count(DISTINCT aircraft_icao24) AS distinct_aircraft FROM flights
"""

CASCADE_CANDIDATES_SQL = """
SELECT u.aircraft_icao24, u.id AS upstream_flight_id, u.flight_number AS upstream_flight_number,
       coalesce(u.origin, 'None') || '->' || coalesce(u.destination, 'None') AS upstream_route,
       u.scheduled_arrival AS upstream_scheduled_arrival, u.delay_minutes AS upstream_delay_minutes,
       d.id AS downstream_flight_id, d.flight_number AS downstream_flight_number,
       coalesce(d.origin, 'None') || '->' || coalesce(d.destination, 'None') AS downstream_route,
       d.scheduled_departure AS downstream_scheduled_departure, d.delay_minutes AS downstream_delay_minutes,
       round_even((epoch_us(d.scheduled_departure) - epoch_us(u.scheduled_arrival)) / 60000000.0, 1)
         AS turnaround_minutes
FROM flights u JOIN flights d
  ON u.aircraft_icao24 = d.aircraft_icao24 AND u.destination = d.origin AND u.id <> d.id
 AND epoch_us(d.scheduled_departure) - epoch_us(u.scheduled_arrival) BETWEEN 30 * 60000000::BIGINT AND 360 * 60000000::BIGINT
"""

CASCADE_SUMMARY_SQL = f"""
SELECT count(*) AS links,
       count(*) FILTER (WHERE upstream_delay_minutes IS NOT NULL AND downstream_delay_minutes IS NOT NULL)
         AS with_both_delays,
       count(*) - count(*) FILTER (WHERE upstream_delay_minutes IS NOT NULL AND downstream_delay_minutes IS NOT NULL)
         AS missing_delay
FROM ({CASCADE_CANDIDATES_SQL})
"""

CASCADE_DIAGNOSTIC_SQL = f"""
SELECT (SELECT count(aircraft_icao24) FROM flights) AS flights_with_aircraft,
       (SELECT count(DISTINCT aircraft_icao24) FROM flights) AS distinct_aircraft,
       links, with_both_delays AS links_with_both_delays, missing_delay AS links_missing_delay
FROM ({CASCADE_SUMMARY_SQL})
"""

_NEAREST = """
WITH p AS ({coalesced}),
c AS (
  SELECT p.scheduled_departure, p.actual_departure, p.origin, p.destination,
         w.id AS weather_id, w.temperature_c, w.wind_speed_ms, w.visibility_m, w.precipitation_mm,
         abs(epoch_us(w.recorded_at) - epoch_us(p.scheduled_departure)) AS gap, w.recorded_at
  FROM p JOIN weather_snapshots w ON w.airport_code = p.origin
   AND {window})
SELECT p.scheduled_departure, p.actual_departure, p.origin, p.destination,
       b.weather_id, b.temperature_c, b.wind_speed_ms, b.visibility_m, b.precipitation_mm
FROM p LEFT JOIN (
  SELECT * FROM c QUALIFY row_number() OVER (
    PARTITION BY scheduled_departure, actual_departure, origin, destination ORDER BY {order}) = 1) b
  ON p.scheduled_departure IS NOT DISTINCT FROM b.scheduled_departure
 AND p.actual_departure IS NOT DISTINCT FROM b.actual_departure
 AND p.origin IS NOT DISTINCT FROM b.origin AND p.destination IS NOT DISTINCT FROM b.destination
"""

NEAREST_WEATHER_SQL = _NEAREST.format(
    coalesced=_COALESCED,
    window="abs(epoch_us(w.recorded_at) - epoch_us(p.scheduled_departure)) <= 3 * 3600 * 1000000::BIGINT",
    order="gap, recorded_at, weather_id")

NEAREST_WEATHER_BACKWARD_SQL = _NEAREST.format(
    coalesced=_COALESCED,
    window="w.recorded_at <= p.scheduled_departure "
           "AND epoch_us(p.scheduled_departure) - epoch_us(w.recorded_at) <= 3 * 3600 * 1000000::BIGINT",
    order="recorded_at DESC, weather_id")

DEPARTURE_DELAY_SQL = """
SELECT id, floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0)::INTEGER AS delay_minutes,
       delay_minutes AS stored_delay_minutes,
       floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0)::INTEGER
         IS NOT DISTINCT FROM delay_minutes AS matches
FROM flights
"""

READ_FLIGHT_FEED_SQL = """
WITH p AS (SELECT * FROM flight_polls WHERE error IS NULL QUALIFY row_number() OVER (PARTITION BY poll_id) = 1),
e AS (SELECT poll_id, airport_code, direction, polled_at, landed_at, pagination."offset" AS page_offset,
             unnest(data) AS r, unnest(range(len(data)))::INTEGER AS position FROM p)
SELECT poll_id, position, airport_code, direction, polled_at, landed_at, page_offset,
       r.flight_status, r.departure.iata AS dep_iata, r.departure.timezone AS dep_timezone,
       r.departure.scheduled AS dep_scheduled, r.departure.actual AS dep_actual,
       r.arrival.iata AS arr_iata, r.arrival.timezone AS arr_timezone,
       r.arrival.scheduled AS arr_scheduled, r.arrival.actual AS arr_actual,
       r.flight.iata AS flight_iata, r.flight.icao AS flight_icao, r.airline.name AS airline_name,
       r.aircraft.registration AS aircraft_registration, r.aircraft.icao24 AS aircraft_icao24
FROM e
"""

FLIGHT_POLL_ERRORS_SQL = """
SELECT DISTINCT poll_id, airport_code, direction, polled_at, error.code AS error_code, error.message AS error_message
FROM flight_polls WHERE error IS NOT NULL
"""

WEATHER_POLL_ERRORS_SQL = """
SELECT DISTINCT poll_id, airport_code, polled_at, cod, message FROM weather_polls WHERE cod <> 200
"""

NORMALIZE_WEATHER_SQL = """
SELECT DISTINCT poll_id, airport_code, coalesce(to_timestamp(dt), polled_at) AS recorded_at,
       main."temp" AS temperature_c, wind.speed AS wind_speed_ms, visibility AS visibility_m,
       coalesce(rain."1h", 0.0) AS precipitation_mm, weather[1].main AS condition_code, polled_at AS fetched_at
FROM weather_polls WHERE cod = 200
"""

CALENDAR_FEATURES_SQL = f"""
SELECT scheduled_departure, actual_departure, origin, destination,
       hour(timezone('UTC', scheduled_departure))::INTEGER AS scheduled_hour,
       (isodow(timezone('UTC', scheduled_departure)) - 1)::INTEGER AS day_of_week,
       CASE WHEN scheduled_departure IS NOT NULL THEN
         (isodow(timezone('UTC', scheduled_departure)) IN (6, 7))::INTEGER END AS is_weekend
FROM ({_COALESCED})
"""

LABEL_DELAYS_SQL = f"""
SELECT scheduled_departure, actual_departure, origin, destination, delay_minutes,
       (delay_minutes > 15)::INTEGER AS is_delayed
FROM ({_COALESCED}) WHERE delay_minutes IS NOT NULL
"""

TRAINING_READINESS_SQL = f"""
SELECT count(*) AS labeled, count(*) FILTER (WHERE is_delayed = 1) AS delayed,
       count(*) FILTER (WHERE is_delayed = 0) AS on_time,
       CASE WHEN count(*) < 10 THEN 'refuse' WHEN count(*) < 200 THEN 'warn' ELSE 'ok' END AS verdict
FROM ({LABEL_DELAYS_SQL})
"""

BOARD_FILTER_SQL = f"""
WITH e AS ({HUB_EVENTS_SQL}),
c AS ({_COLLAPSED})
SELECT row_number() OVER (ORDER BY e.event_time NULLS LAST, c.flight_numbers NULLS LAST, c.origin NULLS LAST,
                          c.destination NULLS LAST, c.actual_departure NULLS LAST,
                          c.scheduled_departure NULLS LAST)::INTEGER AS position,
       c.scheduled_departure, c.actual_departure, c.origin, c.destination, c.flight_numbers, c.airline_primary,
       c.status, e.direction, e.event_time, e.label
FROM c JOIN e
  ON c.scheduled_departure IS NOT DISTINCT FROM e.scheduled_departure
 AND c.actual_departure IS NOT DISTINCT FROM e.actual_departure
 AND c.origin IS NOT DISTINCT FROM e.origin AND c.destination IS NOT DISTINCT FROM e.destination
"""

COMBINE_FEEDS_SQL = f"""
SELECT r.poll_id, r.position, r.airport_code, r.direction,
       row_number() OVER (ORDER BY r.polled_at NULLS LAST, t.poll_rank NULLS LAST,
                          CASE r.direction WHEN 'dep' THEN 0 WHEN 'arr' THEN 1 ELSE 2 END,
                          r.page_offset NULLS LAST, r.position, r.poll_id) AS arrival_order
FROM ({READ_FLIGHT_FEED_SQL}) r JOIN tracked_airports t ON r.airport_code = t.code
"""

AIRPORTS_TO_TRACK_SQL = """
WITH legs AS (
  SELECT DISTINCT aircraft_icao24, scheduled_departure, origin, destination FROM flights
  WHERE aircraft_icao24 IS NOT NULL AND scheduled_departure IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL),
n AS (SELECT *, lead(origin) OVER (PARTITION BY aircraft_icao24 ORDER BY scheduled_departure, origin, destination) AS next_origin
      FROM legs),
a AS (SELECT aircraft_icao24, unnest([destination, next_origin]) AS airport FROM n WHERE destination <> next_origin),
c AS (SELECT airport, count(*) AS gaps, count(DISTINCT aircraft_icao24) AS aircraft FROM a
      WHERE airport NOT IN (SELECT code FROM tracked_airports) GROUP BY airport)
SELECT (row_number() OVER (ORDER BY gaps DESC, airport))::INTEGER AS rank, airport, gaps, aircraft FROM c
"""

CODESHARE_PARTNERS_SQL = r"""
WITH e AS (SELECT unnest(data) AS r FROM flight_polls WHERE error IS NULL),
c AS (SELECT r.flight.codeshared IS NOT NULL AS sold,
             nullif(upper(regexp_replace(r.flight.codeshared.airline_iata, '^\s+|\s+$', '', 'g')), '') AS operating_airline,
             nullif(upper(regexp_replace(r.airline.iata, '^\s+|\s+$', '', 'g')), '') AS marketing_airline,
             nullif(upper(regexp_replace(CASE WHEN r.flight.codeshared IS NULL THEN r.flight.iata
                                              ELSE r.flight.codeshared.flight_iata END, '^\s+|\s+$', '', 'g')), '') AS number,
             nullif(trim(r.flight_date), '') AS flight_date FROM e),
f AS (SELECT DISTINCT * FROM c WHERE marketing_airline IS NOT NULL AND number IS NOT NULL AND flight_date IS NOT NULL),
own AS (SELECT marketing_airline, count(*) AS n FROM f WHERE NOT sold GROUP BY ALL)
SELECT operating_airline, f.marketing_airline, count(*) AS shared_flights, coalesce(any_value(own.n), 0) AS marketing_own_flights
FROM f LEFT JOIN own USING (marketing_airline) WHERE sold AND operating_airline IS NOT NULL GROUP BY ALL
"""

REFERENCE_SQL: dict[str, str] = {
    "airports_to_track": AIRPORTS_TO_TRACK_SQL,
    "codeshare_partners": CODESHARE_PARTNERS_SQL,
    "delay_stats": DELAY_STATS_SQL,
    "distinct_physical": DISTINCT_PHYSICAL_SQL,
    "physical_flights_coalesced": PHYSICAL_FLIGHTS_COALESCED_SQL,
    "flag_implausible_delays": FLAG_IMPLAUSIBLE_DELAYS_SQL,
    "physical_flights": PHYSICAL_FLIGHTS_SQL,
    "status_mix": STATUS_MIX_SQL,
    "status_options": STATUS_OPTIONS_SQL,
    "hub_events": HUB_EVENTS_SQL,
    "delay_bands": DELAY_BANDS_SQL,
    "split_codeshares": SPLIT_CODESHARES_SQL,
    "list_flights": LIST_FLIGHTS_SQL,
    "get_flight": GET_FLIGHT_SQL,
    "recent_flights": RECENT_FLIGHTS_SQL,
    "recent_weather": RECENT_WEATHER_SQL,
    "recent_weather_per_airport": RECENT_WEATHER_PER_AIRPORT_SQL,
    "list_airports": LIST_AIRPORTS_SQL,
    "stub_airports": STUB_AIRPORTS_SQL,
    "airport_coverage": AIRPORT_COVERAGE_SQL,
    "airport_directory": AIRPORT_DIRECTORY_SQL,
    "hub_routes": HUB_ROUTES_SQL,
    "read_airport_reference": READ_AIRPORT_REFERENCE_SQL,
    "enrichment_report": ENRICHMENT_REPORT_SQL,
    "enrich_airports": ENRICH_AIRPORTS_SQL,
    "register_airports": REGISTER_AIRPORTS_SQL,
    "check_keys": CHECK_KEYS_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "verify_data": VERIFY_DATA_SQL,
    "aircraft_coverage": AIRCRAFT_COVERAGE_SQL,
    "cascade_candidates": CASCADE_CANDIDATES_SQL,
    "cascade_summary": CASCADE_SUMMARY_SQL,
    "cascade_diagnostic": CASCADE_DIAGNOSTIC_SQL,
    "nearest_weather": NEAREST_WEATHER_SQL,
    "nearest_weather_backward": NEAREST_WEATHER_BACKWARD_SQL,
    "departure_delay": DEPARTURE_DELAY_SQL,
    "read_flight_feed": READ_FLIGHT_FEED_SQL,
    "flight_poll_errors": FLIGHT_POLL_ERRORS_SQL,
    "weather_poll_errors": WEATHER_POLL_ERRORS_SQL,
    "normalize_weather": NORMALIZE_WEATHER_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "label_delays": LABEL_DELAYS_SQL,
    "training_readiness": TRAINING_READINESS_SQL,
    "board_filter": BOARD_FILTER_SQL,
    "combine_feeds": COMBINE_FEEDS_SQL,
}
