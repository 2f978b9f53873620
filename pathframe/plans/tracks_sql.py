"""Reference SQL (DuckDB dialect) for the track-request jobs without distances."""

EXPLODE_TRACK_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) request_id, points FROM track_requests),
e AS (SELECT request_id, unnest(generate_series(1, len(points))) AS pos, points FROM d
      WHERE points IS NOT NULL AND len(points) > 0)
SELECT request_id, CAST(pos AS INTEGER) AS pos, points[pos].longitude AS longitude,
       points[pos].latitude AS latitude, points[pos].time AS time, points[pos].status AS status
FROM e
"""
