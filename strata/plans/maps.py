"""District map jobs: attach survey measures to outlines, classify and place labels.

Outlines arrive as a vertex table (district, polygon part, ring, vertex order,
lon, lat, hole flag).  Attribute joins, class breaks and colour scales work on
one row per district; centroids come from shoelace sums over each ring, with
the next vertex taken by a window over that ring only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import strip_space
from strata.operators.distributions import exact_quantiles
from strata.plans.common import default_store
from strata.plans.quakes import QUAKE_UPSERT_BY_ID_SQL, quake_upsert_by_id_job
from strata.sources.collections import publish_reports, read_collection
from strata.sources.tables import read_table
from strata.operators.scalars import with_scalars

VERTEX_COLUMNS = ["district_id", "dist_name", "polygon", "ring", "seq", "lon", "lat", "is_hole"]
RING = ["district_id", "polygon", "ring"]
CLASS_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def name_key(c: str):
    """District names compared without surrounding white space and without case."""
    return F.lower(strip_space(c))


def choropleth_table(vertices: DataFrame, measures: DataFrame) -> DataFrame:
    """Each outline vertex with its district's poverty; districts without a value are dropped.

    Measures are reduced to one value per normalised name first (the largest
    when copies disagree), so the join is one-to-one per vertex.
    """
    m = (measures.where(F.col("poverty").isNotNull())
         .groupBy(name_key("dist_name").alias("__key")).agg(F.max("poverty").alias("poverty")))
    v = vertices.withColumn("__key", name_key("dist_name"))
    return v.join(m, "__key").select(*VERTEX_COLUMNS, "poverty")


def district_values(choropleth: DataFrame) -> DataFrame:
    return choropleth.select("district_id", "poverty").distinct()


def poverty_quantile_classes(districts: DataFrame) -> DataFrame:
    """Five classes at quantile breaks: class i is the smallest with poverty <= b_i."""
    names = [f"b{i}" for i in range(len(CLASS_PROBS))]
    breaks = exact_quantiles(districts.withColumn("__all", F.lit(1)), ["__all"], "poverty",
                             CLASS_PROBS, names).drop("__all", "n")
    # One row of breaks.
    j = with_scalars(districts, breaks)
    cls = None
    for i in range(len(CLASS_PROBS) - 1, 0, -1):
        cls = F.when(F.col("poverty") <= F.col(f"b{i}"), F.lit(i)) if cls is None else \
            F.when(F.col("poverty") <= F.col(f"b{i}"), F.lit(i)).otherwise(cls)
    j = j.withColumn("class", cls.cast("int"))
    lower = F.element_at(F.array(*[F.col(n) for n in names]), F.col("class"))
    upper = F.element_at(F.array(*[F.col(n) for n in names]), F.col("class") + 1)
    return j.select("district_id", "poverty", "class", lower.alias("lower"), upper.alias("upper"))


def poverty_colour_scale(districts: DataFrame) -> DataFrame:
    """Position on a square-root scale from 0 (least poverty) to 1 (most)."""
    lim = districts.agg(F.min("poverty").alias("__min"), F.max("poverty").alias("__max"))
    # One row of limits.
    j = with_scalars(districts, lim)
    span = F.sqrt("__max") - F.sqrt("__min")
    pos = F.when(F.col("__max") == F.col("__min"), F.lit(0.0)).otherwise(
        (F.sqrt("poverty") - F.sqrt("__min")) / span)
    return j.select("district_id", "poverty", pos.alias("position"))


def ring_edges(vertices: DataFrame) -> DataFrame:
    """Each vertex of the closed rings with the next one (``__nlon``, ``__nlat``); a closing vertex equal to the first is dropped.

    Each vertex is paired with its successor by an equi-join on ``seq + 1``
    (vertices are numbered 1..n within a ring; a gap fails the job), so a ring
    of any size is spread over many tasks; only one summary row per ring is
    needed for the closing edge.
    """
    v = vertices.select(*RING, "seq", "lon", "lat", "is_hole")
    ends = v.groupBy(*RING).agg(
        F.min_by(F.struct("lon", "lat"), "seq").alias("__first"),
        F.max_by(F.struct("lon", "lat"), "seq").alias("__lastv"),
        F.max("seq").alias("__last"), F.min("seq").alias("__min"), F.count(F.lit(1)).alias("__n"))
    numbered = (F.col("__min") == 1) & (F.col("__last") == F.col("__n"))
    closes = (F.col("__n") > 1) & (F.col("__lastv.lon") == F.col("__first.lon")) & (F.col("__lastv.lat") == F.col("__first.lat"))
    ends = ends.select(*RING, F.col("__first.lon").alias("__lon0"), F.col("__first.lat").alias("__lat0"),
                       F.when(numbered, F.when(closes, F.col("__last") - 1).otherwise(F.col("__last")))
                       .otherwise(F.raise_error(F.lit("ring vertices must be numbered 1..n"))).alias("__kept"))
    v = v.join(ends, RING).where(F.col("seq") <= F.col("__kept"))
    succ = v.select(*RING, (F.col("seq") - 1).alias("seq"), F.col("lon").alias("__slon"), F.col("lat").alias("__slat"))
    v = v.join(succ, RING + ["seq"], "left")
    nxt_lon = F.when(F.col("seq") == F.col("__kept"), F.col("__lon0")).otherwise(F.col("__slon"))
    nxt_lat = F.when(F.col("seq") == F.col("__kept"), F.col("__lat0")).otherwise(F.col("__slat"))
    return v.select(*RING, "lon", "lat", "is_hole", nxt_lon.alias("__nlon"), nxt_lat.alias("__nlat"))


def district_centroids(vertices: DataFrame) -> DataFrame:
    """Area-weighted planar centroid and area of each district.

    Per closed ring the shoelace area and centroid.  Holes weigh negatively.  A
    district of zero area falls back to the mean of its vertices.
    """
    v = ring_edges(vertices)
    cross = F.col("lon") * F.col("__nlat") - F.col("__nlon") * F.col("lat")
    rings = v.groupBy(*RING).agg(
        (F.sum(cross) / 2).alias("a"),
        F.sum((F.col("lon") + F.col("__nlon")) * cross).alias("sx"),
        F.sum((F.col("lat") + F.col("__nlat")) * cross).alias("sy"),
        F.max(F.col("is_hole").cast("int")).alias("hole"),
        F.sum("lon").alias("vx"), F.sum("lat").alias("vy"), F.count(F.lit(1)).alias("vn"))
    # Ring centroid C = (sx, sy) / (6A); weight w = |A|, negative for holes, so w*C = sign * (sx, sy) / 6 * |A|/A.
    w = F.when(F.col("hole") == 1, -F.abs("a")).otherwise(F.abs("a"))
    cx = F.when(F.col("a") != 0, F.col("sx") / (6 * F.col("a")))
    cy = F.when(F.col("a") != 0, F.col("sy") / (6 * F.col("a")))
    d = rings.groupBy("district_id").agg(
        F.sum(w).alias("area"), F.sum(F.when(F.col("a") != 0, w * cx).otherwise(0.0)).alias("wx"),
        F.sum(F.when(F.col("a") != 0, w * cy).otherwise(0.0)).alias("wy"),
        (F.sum("vx") / F.sum("vn")).alias("mx"), (F.sum("vy") / F.sum("vn")).alias("my"))
    zero = F.col("area") == 0
    return d.select("district_id", "area",
                    F.when(zero, F.col("mx")).otherwise(F.col("wx") / F.col("area")).alias("lon"),
                    F.when(zero, F.col("my")).otherwise(F.col("wy") / F.col("area")).alias("lat"))


def points_in_districts(points: DataFrame, vertices: DataFrame, cell: float = 0.5) -> DataFrame:
    """``points`` (``lon``, ``lat`` and more columns, all rows different) with the ``district_id`` of each district that holds them.

    A point is inside a ring when a ray eastwards crosses it an odd number of times, and in a district when it is inside a
    ring that is no hole and in no hole of the same polygon.  Outlines are cut into bands of ``cell`` degrees; a district's edges in a band are one row.  A
    point meets only districts that reach both sides of it within its band, found by an equality join on grid cells, and is located there and then.
    """
    a, b = F.struct("lat", "lon"), F.struct(F.col("__nlat").alias("lat"), F.col("__nlon").alias("lon"))
    low, high = F.least(a, b), F.greatest(a, b)
    edges = (ring_edges(vertices).where("lat <> __nlat").select(*RING, "is_hole", low.alias("__low"), high.alias("__high"))
             .withColumn("__band", F.explode(F.sequence(F.floor(F.col("__low.lat") / cell), F.floor(F.col("__high.lat") / cell)))))
    slope = (F.col("__high.lon") - F.col("__low.lon")) / (F.col("__high.lat") - F.col("__low.lat"))
    edge = F.struct(F.col("__low.lat").alias("south"), F.col("__high.lat").alias("north"), F.col("__low.lon").alias("lon"), slope.alias("slope"))
    west, east = F.min("__west").alias("__west"), F.max("__east").alias("__east")
    ends = edges.withColumns({"__edge": edge, "__west": F.least("__low.lon", "__high.lon"), "__east": F.greatest("__low.lon", "__high.lon")})
    rings = ends.groupBy(*RING, "__band").agg(F.collect_list("__edge").alias("edges"), F.bool_or("is_hole").alias("__hole"), west, east)
    ring = F.struct("polygon", "edges")
    strips = rings.groupBy("district_id", "__band").agg(F.collect_list(F.when(~F.col("__hole"), ring)).alias("__outer"),
                                                        F.collect_list(F.when(F.col("__hole"), ring)).alias("__holes"), west, east)
    strips = strips.withColumn("__column", F.explode(F.sequence(F.floor(F.col("__west") / cell), F.floor(F.col("__east") / cell))))

    def crossed(e: Column) -> Column:
        return (e["south"] <= F.col("lat")) & (F.col("lat") < e["north"]) & (F.col("lon") < e["lon"] + (F.col("lat") - e["south"]) * e["slope"])

    def polygons(rings: str) -> Column:
        """Polygons with a ring that holds the point."""
        return F.transform(F.filter(rings, lambda r: F.size(F.filter(r["edges"], crossed)) % 2 == 1), lambda r: r["polygon"])

    placed = points.withColumns({"__band": F.floor(F.col("lat") / cell), "__column": F.floor(F.col("lon") / cell)})
    near = placed.join(strips, ["__band", "__column"]).where(F.col("lon").between(F.col("__west"), F.col("__east")))
    return near.where(F.size(F.array_except(polygons("__outer"), polygons("__holes"))) > 0).select(*points.columns, "district_id")


def district_quake_exposure(quakes: DataFrame, vertices: DataFrame, measures: DataFrame) -> DataFrame:
    """Number and greatest magnitude of the quakes inside each district, beside its population; districts without quakes stay.

    Quakes at one place are summed up before they are located, so a swarm at one spot is a single row.
    """
    places = (quakes.where("longitude IS NOT NULL AND latitude IS NOT NULL").groupBy(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
              .agg(F.count(F.lit(1)).alias("quakes"), F.max("magnitude").alias("strongest")))
    hit = points_in_districts(places, vertices).groupBy("district_id").agg(F.sum("quakes").alias("quakes"), F.max("strongest").alias("strongest"))
    people = measures.groupBy(name_key("dist_name").alias("__key")).agg(F.max("population").alias("population"))
    districts = vertices.groupBy("district_id").agg(F.min("dist_name").alias("dist_name")).withColumn("__key", name_key("dist_name"))
    return (districts.join(hit, "district_id", "left").join(people, "__key", "left")
            .select("district_id", "dist_name", F.coalesce("quakes", F.lit(0)).cast("bigint").alias("quakes"), "strongest", F.col("population").cast("bigint")))


def district_poverty_map(vertices: DataFrame, measures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vertex layer with poverty, and one row per district with class, scale position and label point."""
    layer = choropleth_table(vertices, measures)
    districts = district_values(layer)
    names = layer.select("district_id", "dist_name").distinct()
    table = (names.join(poverty_quantile_classes(districts).select("district_id", "poverty", "class"), "district_id")
             .join(poverty_colour_scale(districts).select("district_id", "position"), "district_id")
             .join(district_centroids(vertices).select("district_id", F.col("lon").alias("label_lon"),
                                                       F.col("lat").alias("label_lat")), "district_id"))
    return layer, table.select("district_id", "dist_name", "poverty", "class", "position", "label_lon", "label_lat")


def run_district_map(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole map job: publish the vertex layer and the district table; returns the district table."""
    store = store or default_store(spark, data_dir)
    layer, table = district_poverty_map(read_table(spark, data_dir, "district_vertices"),
                                        read_table(spark, data_dir, "district_measures"))
    publish_reports([("district_vertex_layer", layer), ("district_map_table", table)], store)
    return read_collection(spark, store, "district_map_table")


# ---------------------------------------------------------------- entry points over a data folder

def load_layer(spark, data_dir):
    return choropleth_table(read_table(spark, data_dir, "district_vertices"),
                            read_table(spark, data_dir, "district_measures"))


def choropleth_table_job(spark, data_dir):
    return load_layer(spark, data_dir)


def poverty_quantile_classes_job(spark, data_dir):
    return poverty_quantile_classes(district_values(load_layer(spark, data_dir)))


def poverty_colour_scale_job(spark, data_dir):
    return poverty_colour_scale(district_values(load_layer(spark, data_dir)))


def district_centroids_job(spark, data_dir):
    return district_centroids(read_table(spark, data_dir, "district_vertices"))


def district_poverty_map_job(spark, data_dir):
    return run_district_map(spark, data_dir)


def district_quake_exposure_job(spark, data_dir):
    return district_quake_exposure(quake_upsert_by_id_job(spark, data_dir), read_table(spark, data_dir, "district_vertices"),
                                   read_table(spark, data_dir, "district_measures"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHOROPLETH_TABLE_SQL = """
SELECT v.district_id, v.dist_name, v.polygon, v.ring, v.seq, v.lon, v.lat, v.is_hole, m.poverty
FROM district_vertices v JOIN (
  SELECT lower(regexp_replace(dist_name, '^\\s+|\\s+$', '', 'g')) AS k, max(poverty) AS poverty
  FROM district_measures WHERE poverty IS NOT NULL GROUP BY 1) m
ON lower(regexp_replace(v.dist_name, '^\\s+|\\s+$', '', 'g')) = m.k
"""

_DISTRICTS = f"SELECT DISTINCT district_id, poverty FROM ({CHOROPLETH_TABLE_SQL})"

POVERTY_QUANTILE_CLASSES_SQL = f"""
WITH d AS ({_DISTRICTS}),
     b AS (SELECT quantile_cont(poverty, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM d),
     c AS (SELECT d.*, q, CASE WHEN poverty <= q[2] THEN 1 WHEN poverty <= q[3] THEN 2 WHEN poverty <= q[4] THEN 3
                              WHEN poverty <= q[5] THEN 4 ELSE 5 END AS class FROM d, b)
SELECT district_id, poverty, CAST(class AS INTEGER) AS class, q[class] AS lower, q[class + 1] AS upper FROM c
"""

POVERTY_COLOUR_SCALE_SQL = f"""
WITH d AS ({_DISTRICTS}), l AS (SELECT min(poverty) AS lo, max(poverty) AS hi FROM d)
SELECT district_id, poverty,
       CASE WHEN hi = lo THEN 0.0 ELSE (sqrt(poverty) - sqrt(lo)) / (sqrt(hi) - sqrt(lo)) END AS position
FROM d, l
"""

DISTRICT_CENTROIDS_SQL = """
WITH v AS (SELECT *, first_value(lon) OVER r AS lon0, first_value(lat) OVER r AS lat0,
                  max(seq) OVER r AS last_seq, count(*) OVER r AS n
           FROM district_vertices WINDOW r AS (PARTITION BY district_id, polygon, ring ORDER BY seq
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
     k AS (SELECT * FROM v WHERE NOT (seq = last_seq AND n > 1 AND lon = lon0 AND lat = lat0)),
     e AS (SELECT *, coalesce(lead(lon) OVER o, lon0) AS nlon, coalesce(lead(lat) OVER o, lat0) AS nlat
           FROM k WINDOW o AS (PARTITION BY district_id, polygon, ring ORDER BY seq)),
     g AS (SELECT district_id, polygon, ring, sum(lon * nlat - nlon * lat) / 2 AS a,
                  sum((lon + nlon) * (lon * nlat - nlon * lat)) AS sx, sum((lat + nlat) * (lon * nlat - nlon * lat)) AS sy,
                  max(CAST(is_hole AS INTEGER)) AS hole, sum(lon) AS vx, sum(lat) AS vy, count(*) AS vn
           FROM e GROUP BY ALL),
     w AS (SELECT *, CASE WHEN hole = 1 THEN -abs(a) ELSE abs(a) END AS wt FROM g),
     d AS (SELECT district_id, sum(wt) AS area,
                  sum(CASE WHEN a <> 0 THEN wt * sx / (6 * a) ELSE 0 END) AS wx,
                  sum(CASE WHEN a <> 0 THEN wt * sy / (6 * a) ELSE 0 END) AS wy,
                  sum(vx) / sum(vn) AS mx, sum(vy) / sum(vn) AS my FROM w GROUP BY district_id)
SELECT district_id, area, CASE WHEN area = 0 THEN mx ELSE wx / area END AS lon,
       CASE WHEN area = 0 THEN my ELSE wy / area END AS lat FROM d
"""

DISTRICT_POVERTY_MAP_SQL = f"""
SELECT c.district_id, n.dist_name, c.poverty, c.class, s.position, g.lon AS label_lon, g.lat AS label_lat
FROM ({POVERTY_QUANTILE_CLASSES_SQL}) c JOIN ({POVERTY_COLOUR_SCALE_SQL}) s ON c.district_id = s.district_id
JOIN ({DISTRICT_CENTROIDS_SQL}) g ON g.district_id = c.district_id
JOIN (SELECT DISTINCT district_id, dist_name FROM ({CHOROPLETH_TABLE_SQL})) n ON n.district_id = c.district_id
"""

DISTRICT_QUAKE_EXPOSURE_SQL = f"""
WITH k AS (SELECT *, lead(lon) OVER r AS nlon, lead(lat) OVER r AS nlat, first_value(lon) OVER r AS lon0, first_value(lat) OVER r AS lat0
           FROM district_vertices WINDOW r AS (PARTITION BY district_id, polygon, ring ORDER BY seq)),
     e AS (SELECT district_id, polygon, ring, is_hole, lon, lat, coalesce(nlon, lon0) AS nlon, coalesce(nlat, lat0) AS nlat FROM k),
     q AS (SELECT id, longitude AS x, latitude AS y, magnitude FROM ({QUAKE_UPSERT_BY_ID_SQL}) u WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
     r AS (SELECT id, magnitude, district_id, polygon, ring, max(CAST(is_hole AS INTEGER)) AS hole
           FROM q JOIN e ON (lat > y) <> (nlat > y) AND x < lon + (y - lat) * (nlon - lon) / (nlat - lat)
           GROUP BY ALL HAVING count(*) % 2 = 1),
     p AS (SELECT id, magnitude, district_id FROM r GROUP BY id, magnitude, district_id, polygon HAVING max(hole) = 0),
     h AS (SELECT district_id, count(*) AS quakes, max(magnitude) AS strongest FROM (SELECT DISTINCT * FROM p) GROUP BY 1),
     m AS (SELECT lower(regexp_replace(dist_name, '^\\s+|\\s+$', '', 'g')) AS name, max(population) AS population FROM district_measures GROUP BY 1),
     d AS (SELECT district_id, min(dist_name) AS dist_name FROM district_vertices GROUP BY 1)
SELECT d.district_id, d.dist_name, coalesce(quakes, 0) AS quakes, strongest, population
FROM d LEFT JOIN h USING (district_id) LEFT JOIN m ON m.name = lower(regexp_replace(d.dist_name, '^\\s+|\\s+$', '', 'g'))
"""
