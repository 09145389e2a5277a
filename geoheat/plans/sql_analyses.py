"""Both analyses written as SQL over named views, with registered SQL functions.

The functions are SQL-bodied temporary functions: Spark inlines their bodies
into the plan, so they run as native expressions with no Python worker.  The
same parsing rules, tiling and statistics as the DataFrame plans apply; the
SQL text is for users who prefer to write or adapt the analyses in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.functions.grid import DEFAULT_GRID, Grid
from geoheat.functions.parsing import POINT_PATTERN, RECTANGLE_PATTERN, TIMESTAMP_PATTERN
from geoheat.operators.cube import BLOCK_OFFSETS
from geoheat.operators.range_join import LEVEL_FACTOR, LEVELS, MAX_TILES_PER_ZONE, TILE_CLAMP_DEG, TILE_DEG
from geoheat.session import scratch_path

TRIPS_VIEW = "geo_trips"
ZONES_VIEW = "geo_zones"

_LEVEL_SIZES = ", ".join(f"{TILE_DEG * LEVEL_FACTOR ** lvl!r}D" for lvl in range(LEVELS))

# Temporary SQL functions, in the order they must be created (later ones call earlier ones).
SQL_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION geo_finite(v DOUBLE)
        RETURNS BOOLEAN
        RETURN coalesce(abs(v) < double('inf'), false)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_point(p STRING)
        RETURNS STRUCT<lon: DOUBLE, lat: DOUBLE>
        RETURN named_struct(
            'lon', try_cast(regexp_extract(translate(p, '()', ''), r'{POINT_PATTERN}', 1) AS DOUBLE),
            'lat', try_cast(regexp_extract(translate(p, '()', ''), r'{POINT_PATTERN}', 2) AS DOUBLE))""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_time(t STRING)
        RETURNS TIMESTAMP_NTZ
        RETURN try_cast(regexp_extract(t, r'{TIMESTAMP_PATTERN}', 1) AS TIMESTAMP_NTZ)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_rect(r STRING)
        RETURNS STRUCT<min_lon: DOUBLE, min_lat: DOUBLE, max_lon: DOUBLE, max_lat: DOUBLE>
        RETURN named_struct(
            'min_lon', try_cast(regexp_extract(r, r'{RECTANGLE_PATTERN}', 1) AS DOUBLE),
            'min_lat', try_cast(regexp_extract(r, r'{RECTANGLE_PATTERN}', 2) AS DOUBLE),
            'max_lon', try_cast(regexp_extract(r, r'{RECTANGLE_PATTERN}', 3) AS DOUBLE),
            'max_lat', try_cast(regexp_extract(r, r'{RECTANGLE_PATTERN}', 4) AS DOUBLE))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION geo_usable_rect(a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE)
        RETURNS BOOLEAN
        RETURN geo_finite(a) AND geo_finite(b) AND geo_finite(c) AND geo_finite(d) AND a <= c AND b <= d""",
    """CREATE OR REPLACE TEMPORARY FUNCTION geo_contains(
            min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE, lon DOUBLE, lat DOUBLE)
        RETURNS BOOLEAN
        RETURN lon >= min_lon AND lon <= max_lon AND lat >= min_lat AND lat <= max_lat""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_level_size(lvl INT)
        RETURNS DOUBLE
        RETURN element_at(array({_LEVEL_SIZES}), lvl + 1)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_tile(v DOUBLE, size DOUBLE)
        RETURNS BIGINT
        RETURN floor(least(greatest(v, -{TILE_CLAMP_DEG}D), {TILE_CLAMP_DEG}D) / size)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_tile_count(
            min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE, lvl INT)
        RETURNS BIGINT
        RETURN (geo_tile(max_lon, geo_level_size(lvl)) - geo_tile(min_lon, geo_level_size(lvl)) + 1)
             * (geo_tile(max_lat, geo_level_size(lvl)) - geo_tile(min_lat, geo_level_size(lvl)) + 1)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION geo_zone_level(
            min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE)
        RETURNS INT
        RETURN coalesce({", ".join(
            f"CASE WHEN geo_tile_count(min_lon, min_lat, max_lon, max_lat, {lvl}) <= {MAX_TILES_PER_ZONE}"
            f" THEN {lvl} END" for lvl in range(LEVELS))}, {LEVELS - 1})""",
    """CREATE OR REPLACE TEMPORARY FUNCTION geo_cell(v DOUBLE, step DOUBLE)
        RETURNS BIGINT
        RETURN floor(v / step)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION geo_block_size(
            x INT, y INT, z INT, min_x INT, max_x INT, min_y INT, max_y INT, min_z INT, max_z INT)
        RETURNS INT
        RETURN CAST((least(x + 1, max_x) - greatest(x - 1, min_x) + 1)
                  * (least(y + 1, max_y) - greatest(y - 1, min_y) + 1)
                  * (least(z + 1, max_z) - greatest(z - 1, min_z) + 1) AS INT)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION geo_gi_star(s BIGINT, w INT, mean DOUBLE, sd DOUBLE, n BIGINT)
        RETURNS DOUBLE
        RETURN CASE WHEN sd * CASE WHEN n > 1 THEN sqrt((CAST(n AS DOUBLE) * w - CAST(w AS DOUBLE) * w) / (n - 1.0))
                                   ELSE 0D END = 0D
                    THEN 0D
                    ELSE (CAST(s AS DOUBLE) - mean * w)
                         / (sd * sqrt((CAST(n AS DOUBLE) * w - CAST(w AS DOUBLE) * w) / (n - 1.0))) END""",
]


def register_functions(spark: SparkSession) -> None:
    """Create the temporary SQL functions in the session."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)


# Characters of a rectangle text by which positions are counted: a degree and three decimals.
BEGINNING = 7

HOT_ZONES_SQL = f"""
WITH pts AS (
    SELECT p.lon, p.lat, count(*) AS lines
    FROM (SELECT geo_point(pickup_point) AS pt FROM {TRIPS_VIEW})
    LATERAL VIEW inline(array(pt)) p AS lon, lat
    WHERE geo_finite(p.lon) AND geo_finite(p.lat)
    GROUP BY p.lon, p.lat
),
zones AS (
    SELECT rectangle, b.min_lon, b.min_lat, b.max_lon, b.max_lat, count(*) AS mult
    FROM (SELECT rectangle, geo_rect(rectangle) AS r FROM {ZONES_VIEW})
    LATERAL VIEW inline(array(r)) b AS min_lon, min_lat, max_lon, max_lat
    WHERE geo_usable_rect(b.min_lon, b.min_lat, b.max_lon, b.max_lat)
    GROUP BY rectangle, b.min_lon, b.min_lat, b.max_lon, b.max_lat
),
leveled AS (
    SELECT *, geo_zone_level(min_lon, min_lat, max_lon, max_lat) AS lvl FROM zones
),
ranged AS (
    SELECT *,
           sequence(geo_tile(min_lon, geo_level_size(lvl)), geo_tile(max_lon, geo_level_size(lvl))) AS xs,
           sequence(geo_tile(min_lat, geo_level_size(lvl)), geo_tile(max_lat, geo_level_size(lvl))) AS ys
    FROM leveled
),
tiles AS (
    SELECT r.rectangle, r.min_lon, r.min_lat, r.max_lon, r.max_lat, r.mult, r.lvl, tx, ty
    FROM ranged r LATERAL VIEW explode(xs) a AS tx LATERAL VIEW explode(ys) b AS ty
),
point_tiles AS (
    SELECT lon, lat, lines, lvl, geo_tile(lon, geo_level_size(lvl)) AS tx, geo_tile(lat, geo_level_size(lvl)) AS ty
    FROM pts LATERAL VIEW explode(sequence(0, {LEVELS - 1})) v AS lvl
    WHERE lvl IN (SELECT lvl FROM leveled)
), counts AS (
    SELECT t.rectangle, CAST(sum(p.lines * t.mult) AS BIGINT) AS no_of_points
    FROM point_tiles p JOIN tiles t
      ON p.lvl = t.lvl AND p.tx = t.tx AND p.ty = t.ty
     AND geo_contains(t.min_lon, t.min_lat, t.max_lon, t.max_lat, p.lon, p.lat)
    GROUP BY t.rectangle
    HAVING no_of_points > 0
),
-- A text's position: the texts with smaller beginnings, plus its place among those that begin alike.
beginnings AS (
    SELECT beginning, sum(texts) OVER (ORDER BY beginning) - texts AS before
    FROM (SELECT left(rectangle, {BEGINNING}) AS beginning, count(*) AS texts FROM counts GROUP BY 1)
)
SELECT CAST(b.before + row_number() OVER (PARTITION BY c.beginning ORDER BY c.rectangle) AS INT) AS pos,
       c.rectangle, c.no_of_points
FROM (SELECT *, left(rectangle, {BEGINNING}) AS beginning FROM counts) c JOIN beginnings b ON b.beginning = c.beginning
"""


def _offsets_sql() -> str:
    return ", ".join(f"named_struct('dx', {dx}, 'dy', {dy}, 'dz', {dz})" for dx, dy, dz in BLOCK_OFFSETS)


def cube_sql(grid: Grid = DEFAULT_GRID) -> str:
    """The space-time cube of valid pickups as one SQL query over the trip view."""
    g = grid
    step = f"{float(g.cell_deg)!r}D"
    day = {"day_of_year": "dayofyear(ts)", "hour_of_day": "hour(ts)"}.get(g.time_axis, "dayofmonth(ts)")
    return f"""
WITH pts AS (
    SELECT p.lon, p.lat, p.ts
    FROM (SELECT geo_point(pickup_point) AS pt, geo_time(pickup_datetime) AS t FROM {TRIPS_VIEW})
    LATERAL VIEW inline(array(named_struct('lon', pt.lon, 'lat', pt.lat, 'ts', t))) p AS lon, lat, ts
),
cells AS (
    SELECT geo_cell(lon, {step}) AS x, geo_cell(lat, {step}) AS y, {day} AS z
    FROM pts WHERE geo_finite(lon) AND geo_finite(lat) AND ts IS NOT NULL
)
SELECT CAST(x AS INT) AS x, CAST(y AS INT) AS y, CAST(z AS INT) AS z, count(*) AS c
FROM cells
WHERE x BETWEEN {g.min_x} AND {g.max_x} AND y BETWEEN {g.min_y} AND {g.max_y}
  AND z BETWEEN {g.min_z} AND {g.max_z}
GROUP BY x, y, z
"""


def hot_cells_sql(cube_table: str, grid: Grid = DEFAULT_GRID, k: int = 50) -> str:
    """Gi* ranking as one SQL query over a written cube table (``x, y, z, c``)."""
    g = grid
    bounds = f"{g.min_x}, {g.max_x}, {g.min_y}, {g.max_y}, {g.min_z}, {g.max_z}"
    return f"""
WITH moments AS (
    SELECT CAST({g.n_cells} AS BIGINT) AS n,
           CAST(coalesce(sum(c), 0) AS DOUBLE) / {g.n_cells}D AS mean,
           sqrt(greatest(CAST(coalesce(sum(CAST(c AS DOUBLE) * c), 0) AS DOUBLE) / {g.n_cells}D
                         - (CAST(coalesce(sum(c), 0) AS DOUBLE) / {g.n_cells}D)
                         * (CAST(coalesce(sum(c), 0) AS DOUBLE) / {g.n_cells}D), 0D)) AS sd
    FROM {cube_table}
),
spread AS (
    SELECT x + o.dx AS tx, y + o.dy AS ty, z + o.dz AS tz, c, (o.dx = 0 AND o.dy = 0 AND o.dz = 0) AS is_self
    FROM {cube_table} LATERAL VIEW inline(array({_offsets_sql()})) o
),
sums AS (
    SELECT tx AS x, ty AS y, tz AS z, sum(c) AS s, max(CASE WHEN is_self THEN c END) AS own
    FROM spread
    WHERE tx BETWEEN {g.min_x} AND {g.max_x} AND ty BETWEEN {g.min_y} AND {g.max_y}
      AND tz BETWEEN {g.min_z} AND {g.max_z}
    GROUP BY tx, ty, tz
),
with_moments AS (
    SELECT x, y, z, s, (SELECT mean FROM moments) AS mean, (SELECT sd FROM moments) AS sd,
           (SELECT n FROM moments) AS n
    FROM sums WHERE own IS NOT NULL
),
scored AS (
    SELECT x, y, z, geo_gi_star(s, geo_block_size(x, y, z, {bounds}), mean, sd, n) AS z_score
    FROM with_moments
),
best AS (
    SELECT * FROM scored ORDER BY z_score DESC, x DESC, y ASC, z DESC LIMIT {int(k)}
)
SELECT CAST(row_number() OVER (ORDER BY z_score DESC, x DESC, y ASC, z DESC) AS INT) AS rank,
       x, y, z, z_score
FROM best
"""


def sql_hot_zones(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Hot zones counted by one SQL statement over the views ``geo_trips`` and ``geo_zones``.

    The views and the functions stay registered, so the statement ``HOT_ZONES_SQL`` can be run again
    or adapted.  Repeated points are matched once, and no task numbers all zones.
    """
    register_functions(spark)
    trips.createOrReplaceTempView(TRIPS_VIEW)
    zones.createOrReplaceTempView(ZONES_VIEW)
    return spark.sql(HOT_ZONES_SQL)


def sql_hot_cells(spark: SparkSession, trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """Hot cells answered by SQL statements over the view ``geo_trips``.

    The first statement writes the cube (at most one row per window cell) as a
    Parquet file in the shared folder, so the trips are scanned once; the
    second ranks the cells from that table.
    """
    register_functions(spark)
    trips.createOrReplaceTempView(TRIPS_VIEW)
    location = scratch_path(spark, "sql_cube")
    name = "geo_cube_" + location.rsplit("-", 1)[-1]
    spark.sql(cube_sql(grid)).write.parquet(location)
    spark.read.parquet(location).createOrReplaceTempView(name)
    return spark.sql(hot_cells_sql(name, grid, k))
