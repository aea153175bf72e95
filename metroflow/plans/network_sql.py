"""Reference SQL (DuckDB dialect) stating what the network jobs and the file readers return, over views named
after the tables. Tests compare the Spark jobs with them."""

PASSENGER_SECTIONS_CTE = """
passenger AS (
  SELECT * FROM track_sections
  WHERE from_station_name IS NOT NULL AND to_station_name IS NOT NULL
    AND NOT contains(from_station_name, '车辆') AND NOT contains(to_station_name, '车辆段')
    AND NOT contains(from_station_name, '停车场') AND NOT contains(to_station_name, '停车场')
    AND NOT contains(from_station_name, '线路所') AND NOT contains(to_station_name, '线路所')
    AND line_name <> '成都')
"""

PASSENGER_SECTIONS_SQL = "WITH " + PASSENGER_SECTIONS_CTE + " SELECT * FROM passenger"

TRANSFER_LINKS_CTE = """
links AS (
  SELECT DISTINCT a.station_id AS from_station_id, b.station_id AS to_station_id,
    a.line_name AS from_line, b.line_name AS to_line
  FROM stations a JOIN stations b ON a.station_name = b.station_name AND a.station_id <> b.station_id)
"""

TRANSFER_LINKS_SQL = "WITH " + TRANSFER_LINKS_CTE + " SELECT * FROM links"

CROSSWALK_CTE = """
crosswalk AS (
  SELECT DISTINCT g.gate_id, s.station_id
  FROM gates g JOIN stations s ON g.station_name = s.station_name AND g.line_name = s.line_name)
"""

GATE_CROSSWALK_SQL = "WITH " + CROSSWALK_CTE + " SELECT * FROM crosswalk"

MAPPED_DEMAND_SQL = "WITH " + CROSSWALK_CTE + r""",
mapped AS (
  SELECT d.id, o.station_id AS origin, e.station_id AS dest,
    CASE WHEN regexp_full_match(d.in_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(d.in_time, '%Y-%m-%d %H:%M:%S') END AS in_time,
    d.passengers
  FROM od_demand d
  JOIN crosswalk o ON o.gate_id = CAST(d.in_number AS VARCHAR)
  JOIN crosswalk e ON e.gate_id = CAST(d.out_number AS VARCHAR))
SELECT * FROM mapped
WHERE origin <> dest AND passengers IS NOT NULL AND NOT isnan(passengers) AND passengers > 0 AND in_time IS NOT NULL
"""

RUNS_CTE = r"""
stops AS (SELECT DISTINCT train_id, stop_seq, station_id, arr_time, dep_time FROM timetable),
clock AS (
  SELECT train_id, stop_seq, station_id,
    CASE WHEN regexp_full_match(dep_time, '[0-9]+\.[0-9]+\.[0-9]+')
         THEN TRY_CAST(split_part(dep_time, '.', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(dep_time, '.', 2) AS INTEGER) * 60
              + TRY_CAST(split_part(dep_time, '.', 3) AS INTEGER) END AS dep_s,
    CASE WHEN regexp_full_match(arr_time, '[0-9]+\.[0-9]+\.[0-9]+')
         THEN TRY_CAST(split_part(arr_time, '.', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(arr_time, '.', 2) AS INTEGER) * 60
              + TRY_CAST(split_part(arr_time, '.', 3) AS INTEGER) END AS arr_s
  FROM stops),
runs AS (
  SELECT DISTINCT a.train_id, a.stop_seq AS seq, a.station_id AS src, b.station_id AS dst, a.dep_s, b.arr_s,
    CASE WHEN b.arr_s - a.dep_s < 0 THEN b.arr_s - a.dep_s + 86400 ELSE b.arr_s - a.dep_s END AS run_s
  FROM clock a JOIN clock b ON a.train_id = b.train_id AND b.stop_seq = a.stop_seq + 1
  WHERE a.dep_s IS NOT NULL AND b.arr_s IS NOT NULL),
run_times AS (
  SELECT src, dst, run_s, 1.0 AS rate FROM (
    SELECT src, dst, run_s, ROW_NUMBER() OVER (PARTITION BY src, dst ORDER BY run_s) - 1 AS pos,
      COUNT(*) OVER (PARTITION BY src, dst) AS n
    FROM runs)
  WHERE pos = n // 2)
"""

TRAIN_RUNS_SQL = "WITH " + RUNS_CTE + " SELECT * FROM runs"

SECTION_RUN_TIMES_SQL = "WITH " + RUNS_CTE + " SELECT * FROM run_times"

SECTION_CAPACITY_SQL = "WITH " + PASSENGER_SECTIONS_CTE + """
SELECT p.section_id, p.from_station_id AS src, p.to_station_id AS dst, p.line_name, r.seats, r.max_capacity
FROM passenger p JOIN rolling_stock r ON p.line_name = r.line_name
"""

TRAIN_FREQUENCY_SQL = "WITH " + RUNS_CTE + """
SELECT src, dst, CAST(floor(arr_s / 900) AS INTEGER) AS bucket, COUNT(*) AS trains FROM runs GROUP BY ALL
"""

NETWORK_EDGES_SQL = "WITH " + RUNS_CTE + ", " + PASSENGER_SECTIONS_CTE + ", " + TRANSFER_LINKS_CTE + """,
candidates AS (
  SELECT p.from_station_id AS src, p.to_station_id AS dst, p.section_id, p.line_name AS line, p.direction,
    false AS is_transfer, COALESCE(t.run_s, 60) AS run_s, COALESCE(t.run_s, 60) AS cost_s
  FROM passenger p LEFT JOIN run_times t ON t.src = p.from_station_id AND t.dst = p.to_station_id
  UNION ALL
  SELECT from_station_id, to_station_id, 0, to_line, 0, true, 300, 1440 FROM links)
SELECT src, dst, section_id, line, direction, is_transfer, run_s, cost_s FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY src, dst ORDER BY is_transfer, section_id) AS pick FROM candidates)
WHERE pick = 1
"""

CORRIDOR_SECTIONS_SQL = """
SELECT c.corridor_id, c.section_id, t.from_station_id AS src, t.to_station_id AS dst,
  COUNT(*) OVER (PARTITION BY c.corridor_id) AS n_sections
FROM (SELECT DISTINCT corridor_id, section_id FROM corridors) c JOIN track_sections t ON t.section_id = c.section_id
"""

DEMAND_ROWS_SQL = "SELECT id, in_number, out_number, NULLIF(in_time, '') AS in_time, passengers FROM od_demand"

OVERLOAD_ROWS_SQL = """
SELECT NULLIF(line_name, '') AS line_name, section_id, section_capacity, station_id1,
  NULLIF(station_name1, '') AS station_name1, station_id2, NULLIF(station_name2, '') AS station_name2,
  section_flow, section_over_flow, NULLIF(full_load_rate, '') AS full_load_rate
FROM overload_list
"""

LEGACY_ROWS_SQL = """
SELECT NULLIF(id, '') AS id, days, shijian, NULLIF(kind, '') AS kind, NULLIF(action, '') AS action, stations,
  beforebanlance, money, afterbanlance, NULLIF(liancheng, '') AS liancheng, counter, trainid,
  NULLIF(recivetime, '') AS recivetime
FROM legacy_taps
"""

TAP_COLUMNS_SQL = """
SELECT NULLIF(ticket_id, '') AS ticket_id, NULLIF(txn_date, '') AS txn_date, NULLIF(txn_time, '') AS txn_time,
  NULLIF(ticket_type, '') AS ticket_type, NULLIF(trans_code, '') AS trans_code,
  NULLIF(txn_station_id, '') AS txn_station_id
FROM fare_taps
"""
