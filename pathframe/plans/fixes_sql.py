"""Reference SQL (DuckDB dialect) stating what some fix-table jobs return.

The tables are registered as views under their own names.  The ellipsoidal
step distance has no SQL form here, so jobs that depend on it are checked
against NumPy instead.
"""

# Clean fixes: data files only, complete rows, real positions, parsable times.
CLEAN_CTE = r"""
raw AS (SELECT * FROM taxi_fixes WHERE file_name LIKE '%.csv'),
trimmed AS (
  SELECT *, regexp_replace(regexp_replace(time, '^[ \t]+', ''), '[ \t]+$', '') AS t_text FROM raw),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(t_text, '%Y-%m-%d %H:%M:%S') END AS t_parsed
  FROM trimmed),
clean AS (
  SELECT plate, longitude, latitude, CAST(t_parsed AS TIMESTAMP) AS time, CAST(t_parsed AS DATE) AS date,
         CAST(status AS INTEGER) AS status, file_name, received_at
  FROM parsed
  WHERE plate IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND status IS NOT NULL
    AND NOT isnan(longitude) AND NOT isnan(latitude) AND latitude <> 0 AND t_parsed IS NOT NULL),
zeroed AS (
  SELECT plate, CASE WHEN abs(longitude) > 180 THEN 0.0 ELSE longitude END AS longitude,
         CASE WHEN abs(latitude) > 90 THEN 0.0 ELSE latitude END AS latitude,
         time, date, status, file_name FROM clean)
"""

RUNS_CTE = CLEAN_CTE + r""",
chg AS (
  SELECT *, CASE WHEN status <> lag(status) OVER w THEN 1 ELSE 0 END AS c
  FROM zeroed WINDOW w AS (PARTITION BY plate, date ORDER BY time, longitude, latitude, status)),
runs AS (
  SELECT *, CAST(1 + sum(c) OVER (PARTITION BY plate, date ORDER BY time, longitude, latitude, status
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run
  FROM chg),
stepped AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY plate, date, run
                                    ORDER BY time, longitude, latitude, status) AS INTEGER) AS step
  FROM runs),
lengths AS (SELECT plate, date, run, count(*) AS length FROM runs GROUP BY ALL)
"""

CLEAN_FIXES_SQL = "WITH " + CLEAN_CTE + "SELECT plate, longitude, latitude, time, date, status, file_name FROM clean"

ZERO_OUT_OF_RANGE_SQL = "WITH " + CLEAN_CTE + "SELECT * FROM zeroed"

DROP_INCOMPLETE_SQL = """
SELECT * FROM taxi_fixes
WHERE file_name LIKE '%.csv' AND plate IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND time IS NOT NULL AND status IS NOT NULL AND received_at IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude)
"""

DROP_ZERO_LATITUDE_SQL = """
SELECT * FROM taxi_fixes
WHERE file_name LIKE '%.csv' AND (latitude IS NULL OR isnan(latitude) OR latitude <> 0)
"""

PARSE_FIX_TIMES_SQL = "WITH " + CLEAN_CTE + """
SELECT DISTINCT time, CAST(t_parsed AS TIMESTAMP) AS parsed, CAST(t_parsed AS DATE) AS date FROM parsed
"""

LOAD_AUDIT_SQL = "WITH " + CLEAN_CTE + """,
counts AS (
  SELECT file_name AS path, count(*) AS rows_read,
         count(*) FILTER (WHERE plate IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
                          AND status IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
                          AND latitude <> 0 AND t_parsed IS NOT NULL) AS rows_kept,
         count(*) FILTER (WHERE time IS NOT NULL AND t_parsed IS NULL) AS bad_time
  FROM parsed GROUP BY 1)
SELECT l.path, CAST(coalesce(rows_read, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(rows_kept, 0) AS BIGINT) AS rows_kept,
       CAST(coalesce(rows_read, 0) - coalesce(rows_kept, 0) AS BIGINT) AS rows_dropped,
       CAST(coalesce(bad_time, 0) AS BIGINT) AS bad_time
FROM landing_files l LEFT JOIN counts USING (path)
WHERE l.path LIKE '%.csv'
"""

CLEANING_BREAKDOWN_SQL = "WITH " + CLEAN_CTE + """
SELECT file_name,
       CASE WHEN plate IS NULL OR longitude IS NULL OR latitude IS NULL OR time IS NULL OR status IS NULL
                 THEN 'null_field'
            WHEN isnan(longitude) OR isnan(latitude) THEN 'nan_coordinate'
            WHEN latitude = 0 THEN 'zero_latitude'
            WHEN t_parsed IS NULL THEN 'bad_time'
            ELSE 'kept' END AS reason,
       count(*) AS n_rows
FROM parsed GROUP BY ALL
"""

REPEATED_FIX_KEYS_SQL = "WITH " + CLEAN_CTE + """
SELECT plate, time, count(*) AS n_rows, count(DISTINCT (longitude, latitude, status)) AS n_versions,
       count(DISTINCT file_name) AS n_files
FROM clean GROUP BY plate, time HAVING count(*) > 1
"""

ARRIVAL_LAG_BY_FILE_SQL = "WITH " + CLEAN_CTE + """,
lagged AS (
  SELECT file_name, t_parsed, (epoch_us(received_at) - epoch_us(t_parsed)) / 1e6 AS lag,
         strptime(regexp_extract(file_name, '([0-9]{4}_[0-9]{2}_[0-9]{2})\\.csv$', 1), '%Y_%m_%d')::DATE AS file_day
  FROM parsed WHERE t_parsed IS NOT NULL)
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600) AS n_late,
       count(*) FILTER (WHERE CAST(t_parsed AS DATE) < file_day) AS n_earlier_day,
       max(lag) AS max_lag, quantile_cont(lag, 0.5) AS median_lag
FROM lagged GROUP BY file_name
"""

OCCUPANCY_BY_HOUR_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS n_fixes,
       count(*) FILTER (WHERE status = 1) AS occupied,
       (count(*) FILTER (WHERE status = 1)) / count(*) AS occupied_share,
       count(DISTINCT plate) AS n_taxis
FROM clean GROUP BY 1
"""

BUSIEST_TAXIS_PER_DAY_SQL = "WITH " + CLEAN_CTE + """,
per AS (SELECT date, plate, count(*) AS n_fixes FROM clean GROUP BY ALL),
ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY n_fixes DESC, plate) AS INTEGER) AS rank,
         plate, n_fixes, n_fixes / sum(n_fixes) OVER (PARTITION BY date) AS share
  FROM per)
SELECT * FROM ranked WHERE rank <= 3
"""

TIME_OF_DAY_FEATURES_SQL = "WITH " + CLEAN_CTE + """,
t AS (SELECT DISTINCT time FROM clean)
SELECT time, CAST(hour(time) * 3600 + minute(time) * 60 + second(time) AS INTEGER) AS seconds_since_midnight,
       (hour(time) * 3600 + minute(time) * 60 + second(time)) / 86400.0 AS day_fraction,
       sin(2 * pi() * (hour(time) * 3600 + minute(time) * 60 + second(time)) / 86400.0) AS sin_time,
       cos(2 * pi() * (hour(time) * 3600 + minute(time) * 60 + second(time)) / 86400.0) AS cos_time
FROM t
"""

SEGMENT_STATUS_RUNS_SQL = "WITH " + RUNS_CTE + """
SELECT plate, date, run, time, longitude, latitude, status FROM runs
"""

ORDER_POINTS_SQL = "WITH " + RUNS_CTE + """
SELECT plate, date, run, step, time, longitude, latitude, status FROM stepped
"""

STITCHED_CTE = CLEAN_CTE + r""",
g AS (
  SELECT *, CASE WHEN status <> lag(status) OVER w THEN 1 ELSE 0 END AS c
  FROM zeroed WINDOW w AS (ORDER BY plate, date, time, longitude, latitude, status)),
stitched AS (
  SELECT *, CAST(1 + sum(c) OVER (ORDER BY plate, date, time, longitude, latitude, status
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trajectory_id
  FROM g)
"""

STITCHED_TRAJECTORY_IDS_SQL = "WITH " + STITCHED_CTE + """
SELECT plate, date, time, longitude, latitude, status, trajectory_id FROM stitched
"""

TRAJECTORY_LABELS_SQL = "WITH " + STITCHED_CTE + """
SELECT trajectory_id, arg_min(plate, (plate, date, time, longitude, latitude, status)) AS label,
       count(*) AS n_points, count(DISTINCT plate) AS n_plates, min(time) AS first_time, max(time) AS last_time
FROM stitched GROUP BY trajectory_id
"""

TRAJECTORY_EXTENT_SQL = "WITH " + RUNS_CTE + """
SELECT plate, date, run, min(time) AS start_time, max(time) AS end_time,
       CAST(epoch(max(time)) - epoch(min(time)) AS BIGINT) AS duration_seconds,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude
FROM runs GROUP BY ALL
"""

LENGTH_CAP_SQL = "WITH " + RUNS_CTE + """,
p AS (SELECT count(*) AS n_trajectories, quantile_cont(length, 0.95) AS p95 FROM lengths)
SELECT n_trajectories, p95, CAST(floor(round(p95, 6)) AS INTEGER) AS cap,
       (SELECT count(*) FROM lengths WHERE length > floor(round(p95, 6))) AS n_truncated
FROM p
"""

LENGTH_PROFILE_SQL = "WITH " + RUNS_CTE + """
SELECT count(*) AS n, avg(length) AS mean, stddev_samp(length) AS std, min(length) AS min,
       quantile_cont(length, 0.25) AS q1, quantile_cont(length, 0.5) AS median,
       quantile_cont(length, 0.75) AS q3, max(length) AS max
FROM lengths
"""

LENGTH_HISTOGRAM_SQL = "WITH " + RUNS_CTE + """
SELECT length, count(*) AS n_trajectories FROM lengths GROUP BY length
"""

TRAIN_TEST_SPLIT_SQL = "WITH " + RUNS_CTE + """
SELECT plate, date, run,
       CASE WHEN ('0x' || substr(md5('42:' || plate || ':' || strftime(date, '%Y-%m-%d') || ':' || run), 1, 8))::UBIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM lengths
"""

ROW_TRAIN_TEST_SPLIT_SQL = "WITH " + RUNS_CTE + """
SELECT plate, date, run, step,
       CASE WHEN ('0x' || substr(md5('42:' || plate || ':' || strftime(date, '%Y-%m-%d') || ':' || run || ':' || step), 1, 8))::UBIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM stepped
"""

TRAJECTORY_POINT_COUNTS_SQL = "WITH " + RUNS_CTE + """
SELECT plate, date, run, min(status) AS status, count(*) AS n_points FROM runs GROUP BY ALL
"""

# Silences of more than ten minutes between consecutive fixes of a taxi and day.
TRAJECTORY_GAPS_SQL = "WITH " + RUNS_CTE + """,
pairs AS (
  SELECT plate, date, lag(time) OVER w AS gap_start, time AS gap_end, lag(run) OVER w AS before_run, run
  FROM runs WINDOW w AS (PARTITION BY plate, date ORDER BY time, longitude, latitude, status))
SELECT plate, date, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds,
       before_run AS run, before_run = run AS same_run
FROM pairs WHERE epoch(gap_end) - epoch(gap_start) > 600
"""

DEDUPLICATE_FIXES_SQL = "WITH " + CLEAN_CTE + """
SELECT plate, time, longitude + 0.0 AS longitude, latitude, status, count(*) AS n_received,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min({'at': received_at, 'file': file_name}).file AS file_name
FROM clean GROUP BY ALL
"""
