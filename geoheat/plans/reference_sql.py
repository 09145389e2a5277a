"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is one SELECT over views named like the tables (``taxi_trips``,
``zone_rects``, ``trip_files``, ``study_windows``).  They are written the
plain way, with range joins and band self-joins instead of tiles and offset
scatters, so that comparing them with the Spark plans checks those
formulations.  They are used by the tests; nothing in the library runs them.
"""

from __future__ import annotations

from geoheat.functions.parsing import POINT_PATTERN, RECTANGLE_PATTERN, TIMESTAMP_PATTERN

_N = 102951
_WINDOW = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31"


def _point(col: str, group: int) -> str:
    return (f"TRY_CAST(regexp_extract(replace(replace({col}, '(', ''), ')', ''), "
            f"'{POINT_PATTERN}', {group}) AS DOUBLE)")


def _time(col: str) -> str:
    return f"try_strptime(regexp_extract({col}, '{TIMESTAMP_PATTERN}', 1), '%Y-%m-%d %H:%M:%S')"


def _trips(source: str = "taxi_trips", point: str = "pickup_point", time: str = "pickup_datetime") -> str:
    """CTEs t0/tp: every trip line with lon, lat (valid point) and pickup_ts (valid time)."""
    return f"""t0 AS (
    SELECT *, {_point(point, 1)} AS _a, {_point(point, 2)} AS _b, {_time(time)} AS pickup_ts FROM {source}
),
tp AS (
    SELECT *,
           CASE WHEN coalesce(isfinite(_a) AND isfinite(_b), false) THEN _a END AS lon,
           CASE WHEN coalesce(isfinite(_a) AND isfinite(_b), false) THEN _b END AS lat
    FROM t0
)"""


_ZONES = f"""z0 AS (
    SELECT zone_line, rectangle,
           TRY_CAST(regexp_extract(rectangle, '{RECTANGLE_PATTERN}', 1) AS DOUBLE) AS _1,
           TRY_CAST(regexp_extract(rectangle, '{RECTANGLE_PATTERN}', 2) AS DOUBLE) AS _2,
           TRY_CAST(regexp_extract(rectangle, '{RECTANGLE_PATTERN}', 3) AS DOUBLE) AS _3,
           TRY_CAST(regexp_extract(rectangle, '{RECTANGLE_PATTERN}', 4) AS DOUBLE) AS _4
    FROM zone_rects
),
z1 AS (
    SELECT *, coalesce(isfinite(_1) AND isfinite(_2) AND isfinite(_3) AND isfinite(_4), false) AS _ok FROM z0
),
zb AS (
    SELECT zone_line, rectangle,
           CASE WHEN _ok THEN _1 END AS min_lon, CASE WHEN _ok THEN _2 END AS min_lat,
           CASE WHEN _ok THEN _3 END AS max_lon, CASE WHEN _ok THEN _4 END AS max_lat,
           CASE WHEN rectangle IS NULL OR regexp_replace(rectangle, '\\s', '', 'g') = '' THEN 'missing'
                WHEN NOT _ok THEN 'malformed'
                WHEN _1 > _3 OR _2 > _4 THEN 'inverted'
                ELSE 'ok' END AS status
    FROM z1
),
zok AS (SELECT * FROM zb WHERE status = 'ok')"""


def _cube(keys: str = "", source: str = "tp", time_expr: str = "dayofmonth(pickup_ts)",
          window: str = _WINDOW) -> str:
    """CTE cube: valid points per default-window cell (plus optional grouping keys)."""
    k = f"{keys}, " if keys else ""
    return f"""cells AS (
    SELECT {k}floor(lon / 0.01) AS x, floor(lat / 0.01) AS y, {time_expr} AS z
    FROM {source} WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL
),
cube AS (
    SELECT {k}CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z,
           count(*) AS point_count
    FROM cells WHERE {window}
    GROUP BY ALL
)"""


def _scored(keys: str = "", n: int = _N, max_z: int = 31, min_z: int = 1) -> str:
    """CTEs moments, ns, scored: Gi* of occupied cells by a band self-join, per key."""
    k = f"{keys}, " if keys else ""
    ka = ", ".join(f"a.{c.strip()}" for c in keys.split(",")) + ", " if keys else ""
    join_keys = " AND ".join(f"a.{c.strip()} = b.{c.strip()}" for c in keys.split(",")) + " AND " if keys else ""
    mjoin = " AND ".join(f"m.{c.strip()} = ns.{c.strip()}" for c in keys.split(",")) if keys else "true"
    return f"""moments AS (
    SELECT {k}CAST({n} AS BIGINT) AS n,
           CAST(sum(point_count) AS DOUBLE) / {n}.0 AS mean,
           sqrt(greatest(CAST(sum(point_count * point_count) AS DOUBLE) / {n}.0
                - (CAST(sum(point_count) AS DOUBLE) / {n}.0) * (CAST(sum(point_count) AS DOUBLE) / {n}.0), 0.0)) AS sd
    FROM cube {"GROUP BY " + keys if keys else ""}
),
ns AS (
    SELECT {ka}a.x, a.y, a.z, a.point_count, CAST(sum(b.point_count) AS BIGINT) AS neighbour_sum,
           CAST((least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1)
              * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
              * (least(a.z + 1, {max_z}) - greatest(a.z - 1, {min_z}) + 1) AS INTEGER) AS neighbour_cells
    FROM cube a JOIN cube b
      ON {join_keys}b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
     AND b.z BETWEEN a.z - 1 AND a.z + 1
    GROUP BY ALL
),
scored AS (
    SELECT ns.*,
           CASE WHEN m.sd * CASE WHEN m.n > 1
                                 THEN sqrt((CAST(m.n AS DOUBLE) * neighbour_cells
                                            - CAST(neighbour_cells AS DOUBLE) * neighbour_cells)
                                           / (CAST(m.n AS DOUBLE) - 1.0)) ELSE 0.0 END = 0.0 THEN 0.0
                ELSE (CAST(neighbour_sum AS DOUBLE) - m.mean * neighbour_cells)
                     / (m.sd * sqrt((CAST(m.n AS DOUBLE) * neighbour_cells
                                     - CAST(neighbour_cells AS DOUBLE) * neighbour_cells)
                                    / (CAST(m.n AS DOUBLE) - 1.0))) END AS z_score,
           m.mean, m.sd, m.n
    FROM ns JOIN moments m ON {mjoin}
)"""


_HOT_ORDER = "z_score DESC, x DESC, y ASC, z DESC"


def _top(order: str = _HOT_ORDER, k: int = 50, score: str = "z_score", source: str = "scored") -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, x, y, z, {score}
FROM {source} ORDER BY {order} LIMIT {k}"""


TRIP_POINTS = f"""WITH {_trips()}
SELECT trip_id, file_id, line_no, pickup_ts, lon, lat, (lon IS NOT NULL AND pickup_ts IS NOT NULL) AS valid
FROM tp"""

TRIP_VALIDATION_QUARANTINE = f"""WITH {_trips()},
r AS (
    SELECT trip_id, file_id, line_no, pickup_datetime, pickup_point,
           CASE WHEN pickup_datetime IS NULL OR pickup_point IS NULL THEN 'missing_field'
                WHEN lon IS NULL THEN 'bad_point'
                WHEN pickup_ts IS NULL THEN 'bad_time' END AS reason
    FROM tp
)
SELECT * FROM r WHERE reason IS NOT NULL"""

ZONE_BOUNDS = f"""WITH {_ZONES}
SELECT zone_line, rectangle, min_lon, min_lat, max_lon, max_lat, status FROM zb"""

ZONE_VALIDATION_QUARANTINE = f"""WITH {_ZONES}
SELECT zone_line, rectangle, status AS reason FROM zb WHERE status <> 'ok'"""

POINT_GRID_CELLS = f"""WITH {_trips()}
SELECT trip_id, file_id, line_no,
       TRY_CAST(floor(lon / 0.01) AS INTEGER) AS x, TRY_CAST(floor(lat / 0.01) AS INTEGER) AS y,
       CAST(dayofmonth(pickup_ts) AS INTEGER) AS z,
       (floor(lon / 0.01) BETWEEN -7450 AND -7370 AND floor(lat / 0.01) BETWEEN 4050 AND 4090) AS in_window
FROM tp WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL"""

POINT_DAY_OF_YEAR_CELLS = POINT_GRID_CELLS.replace("dayofmonth(pickup_ts)", "dayofyear(pickup_ts)")

SPACE_TIME_CUBE = f"""WITH {_trips()}, {_cube()}
SELECT x, y, z, CAST(point_count AS BIGINT) AS point_count FROM cube"""

GRID_MOMENTS = f"""WITH {_trips()}, {_cube()}
SELECT CAST({_N} AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS occupied,
       CAST(coalesce(sum(point_count), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(point_count * point_count), 0) AS BIGINT) AS sum_sq,
       CAST(coalesce(sum(point_count), 0) AS DOUBLE) / {_N}.0 AS mean,
       sqrt(greatest(CAST(coalesce(sum(point_count * point_count), 0) AS DOUBLE) / {_N}.0
            - (CAST(coalesce(sum(point_count), 0) AS DOUBLE) / {_N}.0)
            * (CAST(coalesce(sum(point_count), 0) AS DOUBLE) / {_N}.0), 0.0)) AS sd
FROM cube"""

NEIGHBOURHOOD_STATS = f"""WITH {_trips()}, {_cube()}, {_scored()}
SELECT x, y, z, CAST(point_count AS BIGINT) AS point_count, neighbour_sum, neighbour_cells FROM ns"""

CELL_NEIGHBOUR_PAIRS = f"""WITH {_trips()}, {_cube()}
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, CAST(b.point_count AS BIGINT) AS neighbour_count
FROM cube a JOIN cube b
  ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1"""

HOT_CELL_ANALYSIS = f"""WITH {_trips()}, {_cube()}, {_scored()}
{_top()}"""

HOT_CELLS_RANKED_ALL = f"""WITH {_trips()}, {_cube()}, {_scored()}
SELECT CAST(row_number() OVER (ORDER BY {_HOT_ORDER}) AS INTEGER) AS rank, x, y, z,
       CAST(point_count AS BIGINT) AS point_count, neighbour_sum, neighbour_cells, z_score
FROM scored"""

COLD_CELLS = f"""WITH {_trips()}, {_cube()}, {_scored()}
{_top("z_score ASC, x DESC, y ASC, z DESC")}"""

SIGNIFICANT_HOT_CELLS = f"""WITH {_trips()}, {_cube()}, {_scored()}
SELECT CAST(row_number() OVER (ORDER BY {_HOT_ORDER}) AS INTEGER) AS rank, x, y, z, z_score
FROM scored WHERE z_score >= 1.96"""

SIMPLE_Z_SCORES = f"""WITH {_trips()}, {_cube()}, {_scored()},
simple AS (
    SELECT x, y, z, CASE WHEN sd = 0 THEN 0.0 ELSE (CAST(neighbour_sum AS DOUBLE) - mean) / sd END AS score
    FROM scored
)
{_top("score DESC, x DESC, y ASC, z DESC", score="score", source="simple")}"""

GI_STAR_UNCORRECTED = f"""WITH {_trips()}, {_cube()}, {_scored()},
uncorrected AS (
    SELECT x, y, z,
           CASE WHEN sd * CASE WHEN n > 1 THEN sqrt((CAST(n AS DOUBLE) * 27 - 27.0 * 27) / (CAST(n AS DOUBLE) - 1.0))
                               ELSE 0.0 END = 0.0 THEN 0.0
                ELSE (CAST(neighbour_sum AS DOUBLE) - mean * 27)
                     / (sd * sqrt((CAST(n AS DOUBLE) * 27 - 27.0 * 27) / (CAST(n AS DOUBLE) - 1.0))) END AS score
    FROM scored
)
{_top("score DESC, x DESC, y ASC, z DESC", score="score", source="uncorrected")}"""

HOT_CELLS_DAY_OF_YEAR = f"""WITH {_trips()},
{_cube(time_expr="dayofyear(pickup_ts)", window=_WINDOW.replace("BETWEEN 1 AND 31", "BETWEEN 1 AND 366"))},
{_scored(n=81 * 41 * 366, max_z=366)}
{_top()}"""

HOT_CELLS_BY_HOUR = f"""WITH {_trips()},
{_cube(time_expr="hour(pickup_ts)", window=_WINDOW.replace("BETWEEN 1 AND 31", "BETWEEN 0 AND 23"))},
{_scored(n=81 * 41 * 24, max_z=23, min_z=0)}
{_top()}"""

HOT_CELLS_PER_MONTH = f"""WITH {_trips()}, tm AS (SELECT *, CAST(date_trunc('month', pickup_ts) AS DATE) AS month FROM tp),
{_cube("month", "tm")}, {_scored("month")}
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY {_HOT_ORDER}) AS INTEGER) AS rank,
       x, y, z, z_score
FROM scored QUALIFY rank <= 50"""

HOT_CELL_PERSISTENCE = f"""WITH monthly AS ({HOT_CELLS_PER_MONTH})
SELECT x, y, z, CAST(count(*) AS BIGINT) AS months_in_top, min(month) AS first_month,
       max(month) AS last_month, CAST(min(rank) AS INTEGER) AS best_rank
FROM monthly GROUP BY x, y, z"""

DROPOFF_HOT_CELLS = f"""WITH {_trips(point="dropoff_point", time="dropoff_datetime")}, {_cube()}, {_scored()}
{_top()}"""

HOT_CELLS_CURRENT_TRIPS = f"""WITH cur AS (
    SELECT * FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
{_trips("cur")}, {_cube()}, {_scored()}
{_top()}"""

FULL_GRID_SCORES = f"""WITH {_trips()}, {_cube()},
grid AS (
    SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z
    FROM range(-7450, -7369) AS gx(x), range(4050, 4091) AS gy(y), range(1, 32) AS gz(z)
),
m AS (
    SELECT CAST(sum(point_count) AS DOUBLE) / {_N}.0 AS mean,
           sqrt(greatest(CAST(sum(point_count * point_count) AS DOUBLE) / {_N}.0
                - (CAST(sum(point_count) AS DOUBLE) / {_N}.0) * (CAST(sum(point_count) AS DOUBLE) / {_N}.0), 0.0)) AS sd,
           count(*) AS occupied
    FROM cube
),
s AS (
    SELECT g.x, g.y, g.z, coalesce(sum(c.point_count), 0) AS neighbour_sum
    FROM grid g LEFT JOIN cube c
      ON c.x BETWEEN g.x - 1 AND g.x + 1 AND c.y BETWEEN g.y - 1 AND g.y + 1 AND c.z BETWEEN g.z - 1 AND g.z + 1
    GROUP BY g.x, g.y, g.z
),
w AS (
    SELECT s.*, CAST((least(x + 1, -7370) - greatest(x - 1, -7450) + 1)
                   * (least(y + 1, 4090) - greatest(y - 1, 4050) + 1)
                   * (least(z + 1, 31) - greatest(z - 1, 1) + 1) AS INTEGER) AS wc
    FROM s
)
SELECT w.x, w.y, w.z, CAST(coalesce(c.point_count, 0) AS BIGINT) AS point_count,
       CASE WHEN m.sd * sqrt(({_N}.0 * wc - CAST(wc AS DOUBLE) * wc) / ({_N}.0 - 1.0)) = 0.0 THEN 0.0
            ELSE (CAST(w.neighbour_sum AS DOUBLE) - m.mean * wc)
                 / (m.sd * sqrt(({_N}.0 * wc - CAST(wc AS DOUBLE) * wc) / ({_N}.0 - 1.0))) END AS z_score
FROM w JOIN m ON m.occupied > 0 LEFT JOIN cube c ON c.x = w.x AND c.y = w.y AND c.z = w.z"""

_DAILY = ", ".join(f"CAST(coalesce(sum(point_count) FILTER (WHERE z = {d}), 0) AS BIGINT)" for d in range(1, 32))

CELL_DAILY_SERIES = f"""WITH {_trips()}, {_cube()}
SELECT x, y, [{_DAILY}] AS daily, CAST(sum(point_count) AS BIGINT) AS total
FROM cube GROUP BY x, y"""

CUBE_ROLLUP = f"""WITH {_trips()}, {_cube()},
levels AS (SELECT unnest([1, 2, 4, 8]) AS level)
SELECT CAST(level AS INTEGER) AS level, CAST(floor(x / level) AS INTEGER) AS gx,
       CAST(floor(y / level) AS INTEGER) AS gy, z, CAST(sum(point_count) AS BIGINT) AS point_count
FROM cube JOIN levels ON true
GROUP BY ALL"""

CELL_OD_FLOWS = f"""WITH {_trips()},
od AS (
    SELECT floor(lon / 0.01) AS ox, floor(lat / 0.01) AS oy,
           floor(dlon / 0.01) AS dx, floor(dlat / 0.01) AS dy
    FROM (SELECT lon, lat,
                 CASE WHEN coalesce(isfinite(_c) AND isfinite(_d), false) THEN _c END AS dlon,
                 CASE WHEN coalesce(isfinite(_c) AND isfinite(_d), false) THEN _d END AS dlat
          FROM (SELECT *, {_point("dropoff_point", 1)} AS _c, {_point("dropoff_point", 2)} AS _d FROM tp))
    WHERE lon IS NOT NULL AND dlon IS NOT NULL
)
SELECT CAST(ox AS INTEGER) AS ox, CAST(oy AS INTEGER) AS oy, CAST(dx AS INTEGER) AS dx, CAST(dy AS INTEGER) AS dy,
       CAST(count(*) AS BIGINT) AS trips
FROM od
WHERE ox BETWEEN -7450 AND -7370 AND oy BETWEEN 4050 AND 4090
  AND dx BETWEEN -7450 AND -7370 AND dy BETWEEN 4050 AND 4090
GROUP BY ALL"""

def _zone_counts(keys: str = "", source: str = "tp", where: str = "lon IS NOT NULL") -> str:
    k = f"{keys}, " if keys else ""
    return f"""pts AS (SELECT {k}lon, lat FROM {source} WHERE {where}),
counts AS (
    SELECT {k}z.rectangle, CAST(count(*) AS BIGINT) AS no_of_points
    FROM zok z JOIN pts p
      ON p.lon >= z.min_lon AND p.lon <= z.max_lon AND p.lat >= z.min_lat AND p.lat <= z.max_lat
    GROUP BY ALL
)"""


_POSITIONED = """SELECT CAST(row_number() OVER (ORDER BY rectangle) AS INTEGER) AS pos, rectangle, no_of_points
FROM counts"""

HOT_ZONE_ANALYSIS = f"""WITH {_trips()}, {_ZONES}, {_zone_counts()}
{_POSITIONED}"""

HOT_ZONE_ANALYSIS_ALL_ZONES = f"""WITH {_trips()}, {_ZONES}, {_zone_counts()},
texts AS (SELECT DISTINCT rectangle FROM zb WHERE status IN ('ok', 'inverted')),
every AS (
    SELECT t.rectangle, CAST(coalesce(c.no_of_points, 0) AS BIGINT) AS no_of_points
    FROM texts t LEFT JOIN counts c ON c.rectangle = t.rectangle
)
SELECT CAST(row_number() OVER (ORDER BY rectangle) AS INTEGER) AS pos, rectangle, no_of_points FROM every"""

DROPOFF_HOT_ZONES = f"""WITH {_trips(point="dropoff_point")}, {_ZONES}, {_zone_counts()}
{_POSITIONED}"""

HOT_ZONES_CURRENT_TRIPS = f"""WITH cur AS (
    SELECT * FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
{_trips("cur")}, {_ZONES}, {_zone_counts()}
{_POSITIONED}"""

HOT_ZONES_PER_MONTH = f"""WITH {_trips()}, {_ZONES},
tm AS (SELECT *, CAST(date_trunc('month', pickup_ts) AS DATE) AS month FROM tp),
{_zone_counts("month", "tm", "lon IS NOT NULL AND pickup_ts IS NOT NULL")}
SELECT month, rectangle, no_of_points FROM counts"""

ZONE_DAILY_COUNTS = f"""WITH {_trips()}, {_ZONES},
td AS (SELECT *, CAST(dayofmonth(pickup_ts) AS INTEGER) AS z FROM tp),
{_zone_counts("z", "td", "lon IS NOT NULL AND pickup_ts IS NOT NULL")}
SELECT rectangle, z, no_of_points FROM counts"""

ZONE_HOUR_OF_DAY_COUNTS = f"""WITH {_trips()}, {_ZONES},
th AS (SELECT *, CAST(hour(pickup_ts) AS INTEGER) AS hour FROM tp),
{_zone_counts("hour", "th", "lon IS NOT NULL AND pickup_ts IS NOT NULL")}
SELECT rectangle, hour, no_of_points FROM counts"""

TOP_ZONES = f"""WITH {_trips()}, {_ZONES}, {_zone_counts()}
SELECT CAST(row_number() OVER (ORDER BY no_of_points DESC, rectangle ASC) AS INTEGER) AS rank,
       rectangle, no_of_points
FROM counts ORDER BY no_of_points DESC, rectangle ASC LIMIT 10"""

ZONE_POINT_PAIRS = f"""WITH {_trips()}, {_ZONES}
SELECT z.zone_line, z.rectangle, p.trip_id, p.file_id, p.line_no, p.lon, p.lat
FROM zok z JOIN tp p
  ON p.lon >= z.min_lon AND p.lon <= z.max_lon AND p.lat >= z.min_lat AND p.lat <= z.max_lat"""

ZONE_OD_FLOWS = f"""WITH {_trips()}, {_ZONES},
od AS (
    SELECT row_number() OVER () AS rid, lon, lat, dlon, dlat
    FROM (SELECT lon, lat,
                 CASE WHEN coalesce(isfinite(_c) AND isfinite(_d), false) THEN _c END AS dlon,
                 CASE WHEN coalesce(isfinite(_c) AND isfinite(_d), false) THEN _d END AS dlat
          FROM (SELECT *, {_point("dropoff_point", 1)} AS _c, {_point("dropoff_point", 2)} AS _d FROM tp))
    WHERE lon IS NOT NULL AND dlon IS NOT NULL
),
o AS (
    SELECT od.rid, z.rectangle AS origin FROM od JOIN zok z
      ON od.lon >= z.min_lon AND od.lon <= z.max_lon AND od.lat >= z.min_lat AND od.lat <= z.max_lat
),
d AS (
    SELECT od.rid, z.rectangle AS destination FROM od JOIN zok z
      ON od.dlon >= z.min_lon AND od.dlon <= z.max_lon AND od.dlat >= z.min_lat AND od.dlat <= z.max_lat
)
SELECT origin, destination, CAST(count(*) AS BIGINT) AS trips FROM o JOIN d USING (rid) GROUP BY ALL"""

INTERSECTING_ZONE_PAIRS = f"""WITH {_ZONES},
t AS (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM zok)
SELECT a.rectangle AS rect_a, b.rectangle AS rect_b
FROM t a JOIN t b
  ON a.rectangle < b.rectangle AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
 AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat"""

DUPLICATE_ZONE_REPORT = f"""WITH {_ZONES}
SELECT min_lon, min_lat, max_lon, max_lat, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT rectangle) AS BIGINT) AS texts, min(zone_line) AS first_line
FROM zb WHERE status IN ('ok', 'inverted')
GROUP BY min_lon, min_lat, max_lon, max_lat HAVING count(*) > 1"""

MONTHLY_ZONE_RANK_CHANGES = f"""WITH monthly AS ({HOT_ZONES_PER_MONTH}),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY no_of_points DESC) AS INTEGER) AS rank FROM monthly
)
SELECT r.month, r.rectangle, r.no_of_points, r.rank, p.rank AS prev_rank, CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM ranked r LEFT JOIN ranked p
  ON p.rectangle = r.rectangle AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)"""

ZONES_AROUND_HOT_CELLS = f"""WITH hot AS ({HOT_CELL_ANALYSIS}), {_ZONES},
t AS (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM zok)
SELECT h.rank, h.x, h.y, h.z, t.rectangle
FROM hot h JOIN t
  ON t.min_lon <= h.x * 0.01 AND (h.x + 1) * 0.01 <= t.max_lon
 AND t.min_lat <= h.y * 0.01 AND (h.y + 1) * 0.01 <= t.max_lat"""

TRIP_FILE_AUDIT = f"""WITH {_trips()},
per_file AS (
    SELECT tp.file_id, count(*) AS row_count, count(DISTINCT line_no) AS distinct_lines,
           sum(CASE WHEN pickup_datetime IS NULL OR pickup_point IS NULL OR lon IS NULL OR pickup_ts IS NULL
                    THEN 1 ELSE 0 END) AS rejected,
           sum(CASE WHEN pickup_ts IS NOT NULL AND f.period_start IS NOT NULL AND f.period_end IS NOT NULL
                     AND (pickup_ts < f.period_start OR pickup_ts >= f.period_end) THEN 1 ELSE 0 END) AS out_of_period,
           min(pickup_ts) AS min_pickup, max(pickup_ts) AS max_pickup
    FROM tp LEFT JOIN trip_files f ON f.file_id = tp.file_id
    GROUP BY tp.file_id
)
SELECT f.file_id, f.file_name, f.file_kind,
       CAST(coalesce(p.row_count, 0) AS BIGINT) AS row_count,
       CAST(coalesce(p.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(p.rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(p.out_of_period, 0) AS BIGINT) AS out_of_period,
       p.min_pickup, p.max_pickup
FROM trip_files f LEFT JOIN per_file p ON p.file_id = f.file_id"""

TRIP_REPEAT_REPORT = """SELECT trip_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (file_id, line_no)) AS BIGINT) AS lines,
       CAST(count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
                            pickup_point, dropoff_point, fare_amount)) AS BIGINT) AS versions,
       CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM taxi_trips GROUP BY trip_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT = f"""WITH {_trips()},
l AS (
    SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS month,
           CAST(trunc((epoch_us(received_at) - epoch_us(pickup_ts)) / 1000000.0) AS BIGINT) AS lateness
    FROM tp WHERE pickup_ts IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN lateness > 604800 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(max(lateness) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY month"""

TRIP_UPSERT_LATEST = """SELECT trip_id, file_id, line_no, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, pickup_point, dropoff_point, fare_amount, received_at
FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1"""

TRIP_INGEST_INCREMENTAL = f"""WITH {_trips("(SELECT DISTINCT * FROM taxi_trips WHERE file_id IN (SELECT file_id FROM trip_files))")}
SELECT DISTINCT ON (file_id, line_no) trip_id, file_id, line_no, pickup_ts, lon, lat, received_at FROM tp"""

CUBE_INCREMENTAL_MERGE = f"""WITH {_trips("(SELECT * FROM taxi_trips WHERE file_id IN (SELECT file_id FROM trip_files))")},
{_cube()}
SELECT x, y, z, CAST(point_count AS BIGINT) AS point_count FROM cube"""

ZONE_COUNTS_INCREMENTAL_MERGE = f"""WITH {_trips("(SELECT * FROM taxi_trips WHERE file_id IN (SELECT file_id FROM trip_files))")},
{_ZONES}, {_zone_counts()}
SELECT rectangle, no_of_points FROM counts"""

_WINDOW_CUBE = f"""{_trips()},
pw AS (
    SELECT w.window_id, w.top_k, w.min_x, w.max_x, w.min_y, w.max_y, w.min_z, w.max_z,
           CAST(w.max_x - w.min_x + 1 AS BIGINT) * (w.max_y - w.min_y + 1) * (w.max_z - w.min_z + 1) AS n,
           floor(p.lon / w.cell_deg) AS x, floor(p.lat / w.cell_deg) AS y,
           CASE WHEN w.time_axis = 'day_of_year' THEN dayofyear(p.pickup_ts) ELSE dayofmonth(p.pickup_ts) END AS z
    FROM tp p JOIN study_windows w ON true
    WHERE p.lon IS NOT NULL AND p.pickup_ts IS NOT NULL
),
cube AS (
    SELECT window_id, top_k, min_x, max_x, min_y, max_y, min_z, max_z, n,
           CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z, count(*) AS point_count
    FROM pw WHERE x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y AND z BETWEEN min_z AND max_z
    GROUP BY ALL
),
moments AS (
    SELECT window_id, any_value(n) AS n, count(*) AS occupied, sum(point_count) AS total,
           CAST(sum(point_count) AS DOUBLE) / CAST(any_value(n) AS DOUBLE) AS mean,
           sqrt(greatest(CAST(sum(point_count * point_count) AS DOUBLE) / CAST(any_value(n) AS DOUBLE)
                - (CAST(sum(point_count) AS DOUBLE) / CAST(any_value(n) AS DOUBLE))
                * (CAST(sum(point_count) AS DOUBLE) / CAST(any_value(n) AS DOUBLE)), 0.0)) AS sd
    FROM cube GROUP BY window_id
)"""

HOT_CELLS_PER_STUDY_WINDOW = f"""WITH {_WINDOW_CUBE},
ns AS (
    SELECT a.window_id, a.top_k, a.x, a.y, a.z, sum(b.point_count) AS s,
           (least(a.x + 1, a.max_x) - greatest(a.x - 1, a.min_x) + 1)
         * (least(a.y + 1, a.max_y) - greatest(a.y - 1, a.min_y) + 1)
         * (least(a.z + 1, a.max_z) - greatest(a.z - 1, a.min_z) + 1) AS wc
    FROM cube a JOIN cube b
      ON a.window_id = b.window_id AND b.x BETWEEN a.x - 1 AND a.x + 1
     AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
    GROUP BY ALL
),
scored AS (
    SELECT ns.window_id, ns.top_k, x, y, z,
           CASE WHEN m.sd * CASE WHEN m.n > 1 THEN sqrt((CAST(m.n AS DOUBLE) * wc - CAST(wc AS DOUBLE) * wc)
                                                       / (CAST(m.n AS DOUBLE) - 1.0)) ELSE 0.0 END = 0.0 THEN 0.0
                ELSE (CAST(s AS DOUBLE) - m.mean * wc)
                     / (m.sd * sqrt((CAST(m.n AS DOUBLE) * wc - CAST(wc AS DOUBLE) * wc) / (CAST(m.n AS DOUBLE) - 1.0)))
           END AS z_score
    FROM ns JOIN moments m ON m.window_id = ns.window_id
)
SELECT window_id, rank, x, y, z, z_score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_id ORDER BY {_HOT_ORDER}) AS INTEGER) AS rank FROM scored
) WHERE rank <= top_k"""

WINDOW_POINT_COVERAGE = f"""WITH {_WINDOW_CUBE}
SELECT w.window_id,
       CAST(w.max_x - w.min_x + 1 AS BIGINT) * (w.max_y - w.min_y + 1) * (w.max_z - w.min_z + 1) AS n,
       CAST(coalesce(m.total, 0) AS BIGINT) AS points, CAST(coalesce(m.occupied, 0) AS BIGINT) AS occupied,
       coalesce(m.mean, 0.0) AS mean, coalesce(m.sd, 0.0) AS sd
FROM study_windows w LEFT JOIN moments m ON m.window_id = w.window_id"""

_IN_SQUARES = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090"

SQUARE_HOURLY_BALANCE = f"""WITH p AS (
    WITH {_trips()} SELECT lon, lat, pickup_ts AS ts, 1 AS p, 0 AS d FROM tp
),
d AS (
    WITH {_trips(point="dropoff_point", time="dropoff_datetime")} SELECT lon, lat, pickup_ts AS ts, 0 AS p, 1 AS d FROM tp
),
e AS (
    SELECT floor(lon / 0.01) AS x, floor(lat / 0.01) AS y, CAST(hour(ts) AS INTEGER) AS hour, p, d
    FROM (SELECT * FROM p UNION ALL SELECT * FROM d) WHERE lon IS NOT NULL AND ts IS NOT NULL
)
SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, hour, CAST(sum(p) AS BIGINT) AS pickups,
       CAST(sum(d) AS BIGINT) AS dropoffs, CAST(sum(d) - sum(p) AS BIGINT) AS net
FROM e WHERE {_IN_SQUARES} GROUP BY x, y, hour"""

PICKUP_SURGE_DAYS = f"""WITH {_trips()},
days AS (
    SELECT TRY_CAST(floor(lon / 0.01) AS INTEGER) AS x, TRY_CAST(floor(lat / 0.01) AS INTEGER) AS y,
           CAST(pickup_ts AS DATE) AS pickup_date
    FROM tp WHERE pickup_ts IS NOT NULL
),
c AS (SELECT x, y, pickup_date, count(*) AS pickups FROM days WHERE {_IN_SQUARES} GROUP BY x, y, pickup_date),
e AS (
    SELECT c.x, c.y, c.pickup_date, c.pickups, coalesce(sum(b.pickups), 0) / 8.0 AS expected
    FROM c LEFT JOIN c b ON b.x = c.x AND b.y = c.y AND c.pickup_date - b.pickup_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
),
s AS (SELECT *, (pickups - expected) / sqrt(greatest(expected, 1.0)) AS excess FROM e)
SELECT x, y, pickup_date, pickups, CAST(expected AS DOUBLE) AS expected, excess FROM s
WHERE excess > 4 AND pickup_date >= (SELECT min(pickup_date) FROM c) + 56"""

_FIRST_LINES = f"""WITH f0 AS (SELECT *, {_time("pickup_datetime")} AS _t FROM taxi_trips),
f1 AS (SELECT * EXCLUDE (_t) FROM f0 WHERE received_at < date_trunc('month', _t) + INTERVAL 2 MONTH)"""

HOT_CELL_REVISION_REPORT = f"""WITH final AS ({HOT_CELLS_PER_MONTH}),
first AS ({_FIRST_LINES}, {HOT_CELLS_PER_MONTH.replace("FROM taxi_trips", "FROM f1").removeprefix("WITH ")}),
n AS (
    SELECT l.month, CAST(count(*) AS INTEGER) AS final_cells, CAST(count(f.x) AS INTEGER) AS kept_cells,
           CAST((SELECT count(*) FROM first WHERE first.month = l.month) AS INTEGER) AS first_cells
    FROM final l LEFT JOIN first f ON f.month = l.month AND f.x = l.x AND f.y = l.y AND f.z = l.z
    GROUP BY l.month
)
SELECT month, first_cells, final_cells, kept_cells,
       CAST(kept_cells AS DOUBLE) / (first_cells + final_cells - kept_cells) AS jaccard FROM n"""

EMERGING_HOT_SQUARES = f"""WITH {_trips()}, tm AS (SELECT *, CAST(date_trunc('month', pickup_ts) AS DATE) AS month FROM tp),
squares AS (SELECT month, floor(lon / 0.01) AS x, floor(lat / 0.01) AS y FROM tm WHERE month IS NOT NULL),
occupied AS (SELECT month, x, y, count(*) AS c FROM squares WHERE {_IN_SQUARES} GROUP BY month, x, y),
mo AS (
    SELECT month, sum(c) / 3321.0 AS mean, sqrt(sum(c * c) / 3321.0 - (sum(c) / 3321.0) * (sum(c) / 3321.0)) AS sd
    FROM occupied GROUP BY month
),
grid AS (
    SELECT month, mean, sd, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y,
           (least(x + 1, -7370) - greatest(x - 1, -7450) + 1) * (least(y + 1, 4090) - greatest(y - 1, 4050) + 1) AS w
    FROM mo, range(-7450, -7369) AS gx(x), range(4050, 4091) AS gy(y)
),
s AS (
    SELECT g.month, g.x, g.y, mean, sd, w, coalesce(sum(c), 0) AS s
    FROM grid g LEFT JOIN occupied o
      ON o.month = g.month AND o.x BETWEEN g.x - 1 AND g.x + 1 AND o.y BETWEEN g.y - 1 AND g.y + 1
    GROUP BY ALL
),
z AS (
    SELECT month, x, y, CASE WHEN sd = 0 THEN 0.0 ELSE (s - mean * w) / (sd * sqrt((3321.0 * w - w * w) / 3320.0)) END AS z
    FROM s
),
r AS (SELECT *, round(z, 9) AS r FROM z),
pairs AS (
    SELECT a.x, a.y, sum(sign(b.r - a.r)) AS trend_s
    FROM r a JOIN r b ON a.x = b.x AND a.y = b.y AND a.month < b.month GROUP BY a.x, a.y
),
ties AS (
    SELECT x, y, sum(t * (t - 1) * (2 * t + 5)) AS t, sum(t) AS m
    FROM (SELECT x, y, r, count(*) AS t FROM r GROUP BY x, y, r) GROUP BY x, y
),
v AS (
    SELECT ties.x, ties.y, m, coalesce(trend_s, 0) AS trend_s, (m * (m - 1) * (2 * m + 5) - t) / 18.0 AS v
    FROM ties LEFT JOIN pairs ON pairs.x = ties.x AND pairs.y = ties.y
)
SELECT v.x, v.y, CAST(m AS INTEGER) AS months, CAST(trend_s AS BIGINT) AS trend_s,
       CASE WHEN v = 0 OR trend_s = 0 THEN 0.0 ELSE (trend_s - sign(trend_s)) / sqrt(v) END AS trend_z,
       z.z AS latest_score
FROM v JOIN z ON z.x = v.x AND z.y = v.y AND z.month = (SELECT max(month) FROM mo)"""

# Query name -> reference SQL.
_CURRENT = """(SELECT * FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)"""
_SQUARES = "floor(lon / 0.01) BETWEEN -7450 AND -7370 AND floor(lat / 0.01) BETWEEN 4050 AND 4090"

NEAREST_ZONE_FOR_UNZONED_PICKUPS = f"""WITH {_trips()}, {_ZONES},
places AS (SELECT DISTINCT lon, lat FROM tp WHERE lon IS NOT NULL),
texts AS (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM zok),
gaps AS (
    SELECT lon, lat, rectangle, greatest(min_lon - lon, 0, lon - max_lon) AS dx,
           greatest(min_lat - lat, 0, lat - max_lat) AS dy
    FROM places LEFT JOIN texts ON true
),
nearest AS (
    SELECT lon, lat, min({{'distance': sqrt(dx * dx + dy * dy), 'rectangle': rectangle}}) AS n FROM gaps GROUP BY lon, lat
)
SELECT trip_id, file_id, line_no, lon, lat, n.rectangle, CASE WHEN n.rectangle IS NOT NULL THEN n.distance END AS distance
FROM tp JOIN nearest USING (lon, lat) WHERE n.rectangle IS NULL OR n.distance > 0"""

_BOTH_ENDS = f"""current AS (
    SELECT *, {_point("dropoff_point", 1)} AS to_lon, {_point("dropoff_point", 2)} AS to_lat,
           {_time("dropoff_datetime")} AS dropoff_ts
    FROM tp WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL AND {_SQUARES}
)"""

SHAREABLE_TRIP_PAIRS = f"""WITH {_trips(_CURRENT)}, {_BOTH_ENDS},
pairs AS (
    SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, abs(date_diff('second', a.pickup_ts, b.pickup_ts)) AS seconds_apart,
           round(sqrt(power(a.lon - b.lon, 2) + power(a.lat - b.lat, 2)), 9) AS pickup_distance,
           round(sqrt(power(a.to_lon - b.to_lon, 2) + power(a.to_lat - b.to_lat, 2)), 9) AS dropoff_distance
    FROM current a JOIN current b
      ON a.pickup_ts BETWEEN b.pickup_ts - INTERVAL 600 SECOND AND b.pickup_ts + INTERVAL 600 SECOND
     AND a.trip_id < b.trip_id
    WHERE isfinite(a.to_lon) AND isfinite(a.to_lat) AND isfinite(b.to_lon) AND isfinite(b.to_lat)
)
SELECT * FROM pairs WHERE pickup_distance <= 0.005 AND dropoff_distance <= 0.01"""

SQUARE_PEAK_LOAD = f"""WITH {_trips(_CURRENT)}, {_BOTH_ENDS},
rides AS (
    SELECT CAST(floor(lon / 0.01) AS INTEGER) AS x, CAST(floor(lat / 0.01) AS INTEGER) AS y, pickup_ts, dropoff_ts
    FROM current WHERE pickup_ts < dropoff_ts
),
-- The load peaks at some pickup: count the trips under way at each.
loads AS (
    SELECT a.x, a.y, a.pickup_ts AS moment, count(*) AS load
    FROM (SELECT DISTINCT x, y, pickup_ts FROM rides) a
    JOIN rides b ON a.x = b.x AND a.y = b.y AND b.pickup_ts <= a.pickup_ts AND b.dropoff_ts > a.pickup_ts
    GROUP BY ALL
),
peaks AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY load DESC, moment) = 1)
SELECT x, y, (SELECT count(*) FROM rides r WHERE r.x = p.x AND r.y = p.y) AS trips, load AS peak_trips, moment AS peak_from
FROM peaks p"""

EQUAL_DEMAND_SQUARES = f"""WITH RECURSIVE {_trips()},
window_points AS (
    SELECT lon / 0.01 + 7450 AS u, lat / 0.01 - 4050 AS v FROM tp
    WHERE lon / 0.01 + 7450 >= 0 AND lon / 0.01 + 7450 < 81 AND lat / 0.01 - 4050 >= 0 AND lat / 0.01 - 4050 < 41
),
counts AS (
    SELECT CAST(level AS INTEGER) AS level, CAST(floor(u * power(2, level) / 128) AS INTEGER) AS col,
           CAST(floor(v * power(2, level) / 128) AS INTEGER) AS line, count(*) AS pickups
    FROM window_points, range(15) AS levels(level) GROUP BY ALL
),
squares AS (
    SELECT 0 AS level, 0 AS col, 0 AS line
    UNION ALL
    SELECT level + 1, CAST(2 * col + a AS INTEGER), CAST(2 * line + b AS INTEGER)
    FROM squares JOIN counts USING (level, col, line), range(2) AS x(a), range(2) AS y(b)
    WHERE pickups > 1000 AND level < 14
)
SELECT level, col, line, coalesce(pickups, 0) AS pickups
FROM squares LEFT JOIN counts USING (level, col, line)
WHERE (coalesce(pickups, 0) <= 1000 OR level = 14) AND col * 128 / power(2, level) < 81 AND line * 128 / power(2, level) < 41"""

CLUSTERING_BY_DISTANCE = f"""WITH {_trips()},
counts AS (
    SELECT floor(lon / 0.01) AS x, floor(lat / 0.01) AS y, count(*) AS c
    FROM tp WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL GROUP BY ALL
),
squares AS (
    SELECT x, y, coalesce(c, 0) - avg(coalesce(c, 0)) OVER () AS d
    FROM (SELECT gx AS x, gy AS y FROM range(-7450, -7369) AS a(gx), range(4050, 4091) AS b(gy)) LEFT JOIN counts USING (x, y)
),
neighbours AS (
    SELECT r AS radius, a.x, a.y, count(*) AS k, sum(a.d * b.d) AS products
    FROM range(1, 21) AS radii(r), squares a JOIN squares b
      ON abs(a.x - b.x) <= r AND abs(a.y - b.y) <= r AND (a.x != b.x OR a.y != b.y)
    GROUP BY ALL
),
sums AS (
    SELECT radius, 3321.0::DOUBLE AS n, sum(k)::DOUBLE AS w, sum(k * k)::DOUBLE AS k, sum(products) AS products,
           (SELECT sum(d * d) FROM squares) AS spread
    FROM neighbours GROUP BY radius
),
scored AS (
    SELECT radius, n / w * products / spread AS moran_i,
           (n / w * products / spread + 1 / (n - 1))
           / sqrt((2 * n * n * w - 4 * n * k + 3 * w * w) / ((n * n - 1) * w * w) - 1 / ((n - 1) * (n - 1))) AS z_score
    FROM sums WHERE spread > 0
)
SELECT CAST(radius AS INTEGER) AS radius, moran_i, z_score,
       row_number() OVER (ORDER BY z_score DESC, radius) = 1 AS strongest
FROM scored"""

MONTHLY_HOTSPOT_RELEASE = f"""WITH {_trips(_CURRENT)}, {_ZONES},
tm AS (
    SELECT *, CAST(date_trunc('month', pickup_ts) AS DATE) AS month FROM tp WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL
),
{_cube("month", "tm")}, {_scored("month")},
{_zone_counts("month", "tm", "lon IS NOT NULL AND pickup_ts IS NOT NULL")},
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY month ORDER BY {_HOT_ORDER}) = 1),
by_zone AS (
    SELECT month, count(*) AS zones, CAST(sum(no_of_points) AS BIGINT) AS zone_points,
           first(rectangle ORDER BY no_of_points DESC, rectangle) AS hottest_zone
    FROM counts GROUP BY month
)
SELECT month, count(*) AS trips, coalesce(any_value(zones), 0) AS zones, coalesce(any_value(zone_points), 0) AS zone_points,
       any_value(hottest_zone) AS hottest_zone,
       CAST(least(50, (SELECT count(*) FROM cube c WHERE c.month = tm.month)) AS INTEGER) AS hot_cells,
       any_value(b.x) AS top_x, any_value(b.y) AS top_y, any_value(b.z) AS top_z
FROM tm LEFT JOIN by_zone USING (month) LEFT JOIN best b USING (month) GROUP BY month"""

REFERENCE_SQL = {
    "trip_points": TRIP_POINTS,
    "trip_validation_quarantine": TRIP_VALIDATION_QUARANTINE,
    "zone_bounds": ZONE_BOUNDS,
    "zone_validation_quarantine": ZONE_VALIDATION_QUARANTINE,
    "point_grid_cells": POINT_GRID_CELLS,
    "point_day_of_year_cells": POINT_DAY_OF_YEAR_CELLS,
    "space_time_cube": SPACE_TIME_CUBE,
    "grid_moments": GRID_MOMENTS,
    "neighbourhood_stats": NEIGHBOURHOOD_STATS,
    "cell_neighbour_pairs": CELL_NEIGHBOUR_PAIRS,
    "hot_cell_analysis": HOT_CELL_ANALYSIS,
    "sql_hot_cells": HOT_CELL_ANALYSIS,
    "hot_cells_ranked_all": HOT_CELLS_RANKED_ALL,
    "cold_cells": COLD_CELLS,
    "significant_hot_cells": SIGNIFICANT_HOT_CELLS,
    "simple_z_scores": SIMPLE_Z_SCORES,
    "gi_star_uncorrected": GI_STAR_UNCORRECTED,
    "hot_cells_day_of_year": HOT_CELLS_DAY_OF_YEAR,
    "hot_cells_per_month": HOT_CELLS_PER_MONTH,
    "hot_cells_by_hour": HOT_CELLS_BY_HOUR,
    "hot_cell_persistence": HOT_CELL_PERSISTENCE,
    "hot_cells_per_study_window": HOT_CELLS_PER_STUDY_WINDOW,
    "window_point_coverage": WINDOW_POINT_COVERAGE,
    "dropoff_hot_cells": DROPOFF_HOT_CELLS,
    "hot_cells_current_trips": HOT_CELLS_CURRENT_TRIPS,
    "full_grid_scores": FULL_GRID_SCORES,
    "cell_daily_series": CELL_DAILY_SERIES,
    "cube_rollup": CUBE_ROLLUP,
    "cell_od_flows": CELL_OD_FLOWS,
    "hot_zone_analysis": HOT_ZONE_ANALYSIS,
    "sql_hot_zones": HOT_ZONE_ANALYSIS,
    "hot_zone_analysis_all_zones": HOT_ZONE_ANALYSIS_ALL_ZONES,
    "dropoff_hot_zones": DROPOFF_HOT_ZONES,
    "hot_zones_current_trips": HOT_ZONES_CURRENT_TRIPS,
    "hot_zones_per_month": HOT_ZONES_PER_MONTH,
    "zone_daily_counts": ZONE_DAILY_COUNTS,
    "top_zones": TOP_ZONES,
    "zone_hour_of_day_counts": ZONE_HOUR_OF_DAY_COUNTS,
    "zone_point_pairs": ZONE_POINT_PAIRS,
    "zone_od_flows": ZONE_OD_FLOWS,
    "intersecting_zone_pairs": INTERSECTING_ZONE_PAIRS,
    "duplicate_zone_report": DUPLICATE_ZONE_REPORT,
    "monthly_zone_rank_changes": MONTHLY_ZONE_RANK_CHANGES,
    "zones_around_hot_cells": ZONES_AROUND_HOT_CELLS,
    "trip_file_audit": TRIP_FILE_AUDIT,
    "trip_repeat_report": TRIP_REPEAT_REPORT,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "trip_upsert_latest": TRIP_UPSERT_LATEST,
    "trip_ingest_incremental": TRIP_INGEST_INCREMENTAL,
    "cube_incremental_merge": CUBE_INCREMENTAL_MERGE,
    "zone_counts_incremental_merge": ZONE_COUNTS_INCREMENTAL_MERGE,
    "square_hourly_balance": SQUARE_HOURLY_BALANCE,
    "pickup_surge_days": PICKUP_SURGE_DAYS,
    "hot_cell_revision_report": HOT_CELL_REVISION_REPORT,
    "emerging_hot_squares": EMERGING_HOT_SQUARES,
    "nearest_zone_for_unzoned_pickups": NEAREST_ZONE_FOR_UNZONED_PICKUPS,
    "shareable_trip_pairs": SHAREABLE_TRIP_PAIRS,
    "square_peak_load": SQUARE_PEAK_LOAD,
    "equal_demand_squares": EQUAL_DEMAND_SQUARES,
    "clustering_by_distance": CLUSTERING_BY_DISTANCE,
    "monthly_hotspot_release": MONTHLY_HOTSPOT_RELEASE,
}
