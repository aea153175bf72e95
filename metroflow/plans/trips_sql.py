"""Reference SQL (DuckDB dialect) stating what the tap and trip jobs return, over views named after the tables.

Each constant is a complete statement; tests compare the Spark jobs with them.
"""

TYPED_TAPS_CTE = """
typed_taps AS (
  SELECT * FROM (
    SELECT trim(ticket_id, ' ') AS ticket_id, ticket_type,
      CASE WHEN regexp_full_match(txn_date, '[0-9]{8}') AND regexp_full_match(txn_time, '[0-9]{6}')
             THEN try_strptime(txn_date || txn_time, '%Y%m%d%H%M%S')
           WHEN regexp_full_match(txn_date, '[0-9]{8}') AND regexp_full_match(txn_time, '[0-9]{4}')
             THEN try_strptime(txn_date || txn_time || '00', '%Y%m%d%H%M%S') END AS ts,
      TRY_CAST(trans_code AS INTEGER) AS code,
      txn_station_id AS gate_id
    FROM fare_taps)
  WHERE ts IS NOT NULL AND code IS NOT NULL)
"""

TRIPS_CTE = """
trips AS (
  SELECT ticket_id, ticket_type, in_gate, in_time, out_gate, out_time FROM (
    SELECT e.ticket_id, e.ticket_type, e.gate_id AS in_gate, e.ts AS in_time, x.gate_id AS out_gate, x.ts AS out_time,
      ROW_NUMBER() OVER (PARTITION BY e.ticket_id, e.ticket_type, e.gate_id, e.ts
                         ORDER BY x.ts, x.gate_id NULLS LAST) AS rn
    FROM (SELECT DISTINCT ticket_id, ticket_type, gate_id, ts FROM typed_taps WHERE code = 21) e
    JOIN (SELECT ticket_id, gate_id, ts FROM typed_taps WHERE code = 22) x
      ON x.ticket_id = e.ticket_id AND x.ts > e.ts AND CAST(x.ts AS DATE) = CAST(e.ts AS DATE))
  WHERE rn = 1)
"""

WITH_TRIPS = "WITH " + TYPED_TAPS_CTE + ", " + TRIPS_CTE

TYPED_TAPS_SQL = "WITH " + TYPED_TAPS_CTE + """
SELECT ticket_id, ticket_type, ts, code, gate_id FROM typed_taps
WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-31'
"""

LEGACY_TAPS_SQL = """
SELECT * FROM (
  SELECT trim(id, ' ') AS ticket_id, kind AS ticket_type,
    try_strptime(recivetime, '%Y/%-m/%-d %H:%M:%S') AS ts,
    CASE action WHEN '进站' THEN 21 WHEN '出站' THEN 22 END AS code,
    CAST(stations AS VARCHAR) AS gate_id
  FROM legacy_taps)
WHERE code IS NOT NULL AND ts IS NOT NULL AND year(ts) = 2018 AND month(ts) = 9
"""

LABELLED_TAPS_SQL = "WITH " + TYPED_TAPS_CTE + """
SELECT ticket_id, ticket_type, ts, gate_id, CASE code WHEN 21 THEN 'entry' ELSE 'exit' END AS event
FROM typed_taps WHERE code IN (21, 22)
"""

TRIPS_SQL = WITH_TRIPS + " SELECT * FROM trips"

SEQUENCE_TRIPS_SQL = "WITH " + TYPED_TAPS_CTE + """,
numbered AS (
  SELECT *, CAST(ts AS DATE) AS day,
    ROW_NUMBER() OVER (PARTITION BY ticket_id, CAST(ts AS DATE), code
                       ORDER BY ts, gate_id NULLS LAST, ticket_type NULLS LAST) AS seq
  FROM typed_taps WHERE code IN (21, 22))
SELECT i.ticket_id, i.ticket_type, i.gate_id AS in_gate, i.ts AS in_time, o.gate_id AS out_gate, o.ts AS out_time,
  CAST(i.seq AS INTEGER) AS seq
FROM numbered i JOIN numbered o ON i.ticket_id = o.ticket_id AND i.day = o.day AND i.seq = o.seq
WHERE i.code = 21 AND o.code = 22
"""

NAMED_TRIPS_SQL = WITH_TRIPS + """
SELECT t.ticket_id, t.ticket_type, t.in_gate, gi.station_name AS in_name, t.in_time,
  t.out_gate, go.station_name AS out_name, t.out_time
FROM trips t JOIN gates gi ON gi.gate_id = t.in_gate JOIN gates go ON go.gate_id = t.out_gate
"""

TRIPS_OF_DAY_SQL = WITH_TRIPS + " SELECT * FROM trips WHERE CAST(in_time AS DATE) = DATE '2024-03-11'"

OD_MATRIX_SQL = WITH_TRIPS + """
SELECT in_gate AS origin, out_gate AS dest, time_bucket(INTERVAL 15 MINUTE, in_time) AS bucket_start,
  time_bucket(INTERVAL 15 MINUTE, in_time) + INTERVAL 15 MINUTE AS bucket_end, COUNT(*) AS trips
FROM trips GROUP BY ALL
"""

OD_BOTH_ENDS_SQL = WITH_TRIPS + """
SELECT in_gate AS origin, time_bucket(INTERVAL 15 MINUTE, in_time) AS in_bucket,
  out_gate AS dest, time_bucket(INTERVAL 15 MINUTE, out_time) AS out_bucket, COUNT(*) AS passengers
FROM trips GROUP BY ALL
"""

OD_NEAREST_SQL = WITH_TRIPS + """
SELECT in_gate AS origin, to_timestamp(floor((epoch(in_time) + 450) / 900) * 900)::TIMESTAMP AS in_bucket,
  out_gate AS dest, to_timestamp(floor((epoch(out_time) + 450) / 900) * 900)::TIMESTAMP AS out_bucket,
  COUNT(*) AS passengers
FROM trips GROUP BY ALL
"""

SNAPSHOT_SQL = WITH_TRIPS + """,
crosswalk AS (SELECT DISTINCT gate_id, station_id FROM gates JOIN stations USING (station_name, line_name))
SELECT o.station_id AS origin, d.station_id AS dest, TIMESTAMP '2024-03-11 08:00:00' AS in_bucket,
  to_timestamp(floor((epoch(out_time) + 450) / 900) * 900)::TIMESTAMP AS out_bucket, COUNT(*) AS passengers
FROM trips JOIN crosswalk o ON o.gate_id = in_gate JOIN crosswalk d ON d.gate_id = out_gate
WHERE o.station_id <> d.station_id AND in_time >= TIMESTAMP '2024-03-11 07:52:30' AND in_time < TIMESTAMP '2024-03-11 08:07:30'
GROUP BY ALL
"""

OD_TABLE_SQL = WITH_TRIPS + """
SELECT in_gate AS origin, time_bucket(INTERVAL 15 MINUTE, in_time) AS in_bucket,
  out_gate AS dest, time_bucket(INTERVAL 15 MINUTE, out_time) AS out_bucket, COUNT(*) AS passengers,
  concat_ws('_', year(in_bucket) - 2000, month(in_bucket), dayofmonth(in_bucket) // 7) AS period
FROM trips GROUP BY ALL
"""

ORIGINS_SQL = "SELECT DISTINCT in_number AS origin FROM od_demand WHERE in_number IS NOT NULL ORDER BY origin"

RECONCILE_DAYS_SQL = WITH_TRIPS + """
SELECT COALESCE(a.day, b.day) AS day, COALESCE(a.taps, 0) AS taps, COALESCE(b.trips, 0) AS trips
FROM (SELECT CAST(try_strptime(txn_date, '%Y%m%d') AS DATE) AS day, COUNT(*) AS taps FROM fare_taps
      WHERE regexp_full_match(txn_date, '[0-9]{8}') AND try_strptime(txn_date, '%Y%m%d') IS NOT NULL GROUP BY 1) a
FULL OUTER JOIN (SELECT CAST(in_time AS DATE) AS day, COUNT(*) AS trips FROM trips GROUP BY 1) b ON a.day = b.day
"""

RECONCILE_WINDOW_SQL = WITH_TRIPS + """
SELECT
  (SELECT COUNT(*) FROM typed_taps WHERE code = 21
     AND ts BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-11 06:00:00') AS entries,
  (SELECT COUNT(*) FROM typed_taps WHERE code = 22
     AND ts BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-11 06:00:00') AS exits,
  (SELECT COUNT(*) FROM trips
     WHERE in_time BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-11 06:00:00') AS trips
"""

TRIPS_BY_DAY_SQL = WITH_TRIPS + " SELECT *, CAST(in_time AS DATE) AS day FROM trips"

DAILY_TRIPS_SQL = TRIPS_BY_DAY_SQL + " WHERE CAST(in_time AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-31'"

UNPAIRED_TAPS_SQL = WITH_TRIPS + """,
taps AS (
  SELECT trim(ticket_id, ' ') AS ticket_id, ticket_type, txn_date, txn_time, txn_station_id AS gate_id,
    TRY_CAST(trans_code AS INTEGER) AS code,
    CASE WHEN regexp_full_match(txn_date, '[0-9]{8}') AND regexp_full_match(txn_time, '[0-9]{6}')
           THEN try_strptime(txn_date || txn_time, '%Y%m%d%H%M%S')
         WHEN regexp_full_match(txn_date, '[0-9]{8}') AND regexp_full_match(txn_time, '[0-9]{4}')
           THEN try_strptime(txn_date || txn_time || '00', '%Y%m%d%H%M%S') END AS ts
  FROM fare_taps)
SELECT ticket_id, ticket_type, txn_date, txn_time, gate_id, code,
  CASE WHEN ts IS NULL THEN 'bad_time' WHEN code = 21 THEN 'no_exit' ELSE 'no_entry' END AS reason
FROM taps a
WHERE code IN (21, 22)
  AND NOT EXISTS (SELECT 1 FROM trips t WHERE a.code = 21 AND t.ticket_id = a.ticket_id AND t.in_time = a.ts
    AND t.in_gate IS NOT DISTINCT FROM a.gate_id AND t.ticket_type IS NOT DISTINCT FROM a.ticket_type)
  AND NOT EXISTS (SELECT 1 FROM trips t WHERE a.code = 22 AND t.ticket_id = a.ticket_id AND t.out_time = a.ts
    AND t.out_gate IS NOT DISTINCT FROM a.gate_id)
"""

LEGACY_TRIPS_SQL = (
    "WITH typed_taps AS (" + LEGACY_TAPS_SQL + "), " + TRIPS_CTE
    + " SELECT *, CAST(in_time AS DATE) AS day FROM trips"
)

DEMAND_PERIOD_SQL = """
SELECT * FROM od_demand
WHERE regexp_full_match(in_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(in_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND concat_ws('_', year(try_strptime(in_time, '%Y-%m-%d %H:%M:%S')) - 2000,
                month(try_strptime(in_time, '%Y-%m-%d %H:%M:%S')),
                dayofmonth(try_strptime(in_time, '%Y-%m-%d %H:%M:%S')) // 7) = '24_3_1'
"""
