"""Geography: the area dimension, geohash cells and place enrichment.

The area tree is flattened into one row per street and keyed by its
five-character geohash cell.  Events are named by exact cell equality with
that dimension, then by stored geocoder replies for the exact rounded point,
and otherwise as unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.functions.columns import geohash5, round6, valid_point
from mobilog.operators.joins import measured
from mobilog.schemas import GEO_DIMENSION_COLUMNS, UNKNOWN_PLACE
from mobilog.session import checkpoint_root



def flatten_areas(areas: DataFrame, root_parent: int = 0) -> DataFrame:
    """One row per street reached by a complete province-city-district-street chain.

    Provinces have ``parentid == root_parent``.  Joins are inner, so nodes on
    shorter or broken chains give no row.  Coordinates are the street's,
    unrounded.
    """
    a = areas.select("id", "parentid", "areaname", "bd09_lng", "bd09_lat")
    prov = a.where(F.col("parentid") == root_parent).select(F.col("id").alias("p_id"), F.col("areaname").alias("province"))
    city = a.select(F.col("id").alias("c_id"), F.col("parentid").alias("p_id"), F.col("areaname").alias("city"))
    dist = a.select(F.col("id").alias("d_id"), F.col("parentid").alias("c_id"), F.col("areaname").alias("region"))
    street = a.select(F.col("parentid").alias("d_id"), F.col("areaname").alias("street"),
                      F.col("bd09_lng").alias("longitude"), F.col("bd09_lat").alias("latitude"))
    return (prov.join(city, "p_id").join(dist, "c_id").join(street, "d_id")
            .select("province", "city", "region", "street", "longitude", "latitude"))


def assign_geo_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                     out: str = "geohash5") -> DataFrame:
    """Add the five-character geohash cell of each row's point (null when unusable)."""
    return df.withColumn(out, geohash5(lat, lon))


def build_geo_dimension(areas: DataFrame) -> DataFrame:
    """The geo dimension: flattened streets keyed by geohash cell."""
    return assign_geo_cells(flatten_areas(areas)).select(*GEO_DIMENSION_COLUMNS)


def distinct_point_cells(events: DataFrame) -> DataFrame:
    """Every distinct (latitude, longitude) pair with both values present, with its cell."""
    pts = (events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("latitude", "longitude").distinct())
    return assign_geo_cells(pts)


def cell_names(dim: DataFrame) -> DataFrame:
    """One row per dimension cell with its smallest (province, city, region) triple."""
    return (dim.where(F.col("geohash5").isNotNull())
            .groupBy("geohash5")
            .agg(F.min(F.struct("province", "city", "region")).alias("_n"))
            .select("geohash5", F.col("_n.province").alias("d_province"),
                    F.col("_n.city").alias("d_city"), F.col("_n.region").alias("d_district")))


def reply_names(replies: DataFrame) -> DataFrame:
    """One row per replied point with a province: its smallest (province, city, district)."""
    return (replies.where(F.col("province").isNotNull())
            .groupBy(F.col("latitude").alias("_r_lat"), F.col("longitude").alias("_r_lon"))
            .agg(F.min(F.struct("province", "city", "district")).alias("_n"))
            .select("_r_lat", "_r_lon", F.col("_n.province").alias("r_province"),
                    F.col("_n.city").alias("r_city"), F.col("_n.district").alias("r_district")))


def cell_conflicts(dim: DataFrame) -> DataFrame:
    """Cells whose streets disagree on (province, city, region), with the triple enrichment uses."""
    return (dim.where(F.col("geohash5").isNotNull())
            .groupBy("geohash5")
            .agg(F.count(F.lit(1)).alias("street_count"),
                 F.count_distinct(F.struct("province", "city", "region")).alias("name_variants"),
                 F.min(F.struct("province", "city", "region")).alias("_n"))
            .where(F.col("name_variants") >= 2)
            .select("geohash5", "street_count", "name_variants",
                    F.col("_n.province").alias("province"), F.col("_n.city").alias("city"),
                    F.col("_n.region").alias("region")))


def enrich_geo_classified(events: DataFrame, dim: DataFrame | None, replies: DataFrame,
                          unknown: str = UNKNOWN_PLACE) -> DataFrame:
    """Add province, city, district and ``geo_source`` to every event.

    ``geo_source`` is 'dimension', 'reply', 'unknown' or 'no_point'.  The row
    count never changes.  The cell lookup is a broadcast join when the
    dimension's cells take little space (it is checked), and only the rows that
    miss the dimension are shuffled to meet the stored replies on their exact
    rounded point.
    """
    cols = events.columns
    ev = (events.withColumn("_ok", valid_point())
          .withColumn("_lat", F.when(F.col("_ok"), round6("latitude")))
          .withColumn("_lon", F.when(F.col("_ok"), round6("longitude")))
          .withColumn("_cell", geohash5()))
    if dim is not None:
        cells, _ = measured(cell_names(dim).withColumn("_hit", F.lit(True)))
        ev = ev.join(cells, ev["_cell"] == cells["geohash5"], "left")
    else:
        ev = (ev.withColumn("_hit", F.lit(None).cast("boolean"))
              .withColumn("d_province", F.lit(None).cast("string"))
              .withColumn("d_city", F.lit(None).cast("string"))
              .withColumn("d_district", F.lit(None).cast("string")))
    answers, few = measured(reply_names(replies))
    if few:
        # One pass with both lookups broadcast.
        joined = ev.join(answers, (F.col("_lat") == F.col("_r_lat")) & (F.col("_lon") == F.col("_r_lon"))
                         & F.col("_hit").isNull(), "left")
        src = (F.when(~F.col("_ok"), F.lit("no_point")).when(F.col("_hit").isNotNull(), F.lit("dimension"))
               .when(F.col("r_province").isNotNull(), F.lit("reply")).otherwise(F.lit("unknown")))

        def pick(dim_col, reply_col):
            return (F.when(F.col("geo_source") == "dimension", F.col(dim_col))
                    .when(F.col("geo_source") == "reply", F.col(reply_col))
                    .when(F.col("geo_source") == "unknown", F.lit(unknown)))

        return (joined.withColumn("geo_source", src)
                .select(*cols, pick("d_province", "r_province").alias("province"),
                        pick("d_city", "r_city").alias("city"), pick("d_district", "r_district").alias("district"),
                        "geo_source"))
    named = (ev.where(~F.col("_ok") | F.col("_hit").isNotNull())
             .select(*cols,
                     F.col("d_province").alias("province"), F.col("d_city").alias("city"),
                     F.col("d_district").alias("district"),
                     F.when(F.col("_ok"), F.lit("dimension")).otherwise(F.lit("no_point")).alias("geo_source")))
    misses = ev.where(F.col("_ok") & F.col("_hit").isNull()).select(*cols, "_lat", "_lon")
    resolved = misses.join(answers.withColumnRenamed("_r_lat", "_lat").withColumnRenamed("_r_lon", "_lon"),
                           ["_lat", "_lon"], "left")
    hit = F.col("r_province").isNotNull()
    resolved = resolved.select(
        *cols,
        F.when(hit, F.col("r_province")).otherwise(F.lit(unknown)).alias("province"),
        F.when(hit, F.col("r_city")).otherwise(F.lit(unknown)).alias("city"),
        F.when(hit, F.col("r_district")).otherwise(F.lit(unknown)).alias("district"),
        F.when(hit, F.lit("reply")).otherwise(F.lit("unknown")).alias("geo_source"))
    return named.unionByName(resolved)


def enrich_geo(events: DataFrame, dim: DataFrame | None, replies: DataFrame,
               unknown: str = UNKNOWN_PLACE) -> DataFrame:
    """Add province, city and district to each event (see ``enrich_geo_classified``).

    With ``dim=None`` this is the backup enrichment that names every point
    from the stored replies alone.
    """
    return enrich_geo_classified(events, dim, replies, unknown).drop("geo_source")


def resolve_geo_misses(events: DataFrame, dim: DataFrame, replies: DataFrame,
                       unknown: str = UNKNOWN_PLACE, resolved_only: bool = False) -> DataFrame:
    """Distinct usable rounded points whose cell is not in the dimension, named from replies.

    With ``resolved_only`` points without a reply are left out before any other step, so
    only the few that can join the dimension are compared and get a cell.
    """
    answers = reply_names(replies)
    pts = (events.where(valid_point())
           .select(round6("latitude").alias("latitude"), round6("longitude").alias("longitude")))
    if resolved_only:
        replied = measured(answers.select("_r_lat", "_r_lon"))[0]
        pts = pts.join(replied, (F.col("latitude") == F.col("_r_lat")) & (F.col("longitude") == F.col("_r_lon")), "left_semi")
    pts = assign_geo_cells(pts.distinct(), out="_cell")
    cells = dim.where(F.col("geohash5").isNotNull()).select(F.col("geohash5").alias("_cell")).distinct()
    # Spark moves an anti join below the step that computes the cells and then
    # computes shared parts of them over and over; an outer join stays above it.
    miss = pts.join(measured(cells.withColumn("_held", F.lit(True)))[0], "_cell", "left").where(F.col("_held").isNull())
    out = miss.join(answers, (miss["latitude"] == answers["_r_lat"]) & (miss["longitude"] == answers["_r_lon"]), "left")
    hit = F.col("r_province").isNotNull()
    return out.select(
        "latitude", "longitude",
        F.when(hit, F.col("r_province")).otherwise(F.lit(unknown)).alias("province"),
        F.when(hit, F.col("r_city")).otherwise(F.lit(unknown)).alias("city"),
        F.when(hit, F.col("r_district")).otherwise(F.lit(unknown)).alias("district"),
        hit.alias("resolved"))


def grow_geo_dimension(dim: DataFrame, misses: DataFrame) -> DataFrame:
    """The dimension plus one row per successfully resolved miss point (see ``new_dimension_rows``)."""
    return dim.select(*GEO_DIMENSION_COLUMNS).unionByName(new_dimension_rows(dim, misses))


def new_dimension_rows(dim: DataFrame, misses: DataFrame) -> DataFrame:
    """One row per successfully resolved miss point that the dimension does not hold yet.

    Added rows carry a null street and the rounded point; failed lookups are
    never stored.  An added row equal in all seven columns to a stored row, or
    to another added row, appears once, so merging again adds nothing.
    """
    added = (misses.where(F.col("resolved"))
             .select(F.col("province"), F.col("city"), F.col("district").alias("region"),
                     F.lit(None).cast("string").alias("street"),
                     F.col("longitude"), F.col("latitude"))
             .withColumn("geohash5", geohash5("latitude", "longitude")))
    return added.subtract(dim.select(*GEO_DIMENSION_COLUMNS))


def area_tree_issues(areas: DataFrame, root_parent: int = 0, max_depth: int = 4) -> DataFrame:
    """Nodes that cannot yield a complete path or lack a street point.

    Reasons: 'orphan' (parent id missing), 'too_deep' (level above
    ``max_depth``), 'no_street' (level 1 to max_depth-1 without a leaf-level
    descendant) and 'missing_point' (leaf-level node without coordinates).
    Levels are found breadth-first, one join per level, and each level is
    stored before the next one reads it; nodes whose chain never reaches the
    root (including cycles) get no level.
    """
    nodes = areas.select("id", "parentid", "bd09_lng", "bd09_lat")
    ids = nodes.select(F.col("id").alias("parentid")).distinct()
    orphan = (nodes.where(F.col("parentid") != root_parent)
              .join(ids, "parentid", "left_anti")
              .select("id", F.lit("orphan").alias("reason")))
    # Each level row carries the ids of its ancestors up to level max_depth - 1.
    checkpoint_root(areas.sparkSession)
    below = nodes.where(F.col("parentid") != root_parent).select("id", "parentid")
    frontier = nodes.where(F.col("parentid") == root_parent).select(
        "id", F.lit(1).alias("level"), F.array("id").alias("path")).checkpoint()
    levels = []
    # Every node has one parent, so without the root's own children each is met once and the walk ends.
    while not frontier.isEmpty():
        levels.append(frontier)
        path = F.when(F.col("level") < max_depth, F.concat("path", F.array("id"))).otherwise(F.col("path"))
        frontier = (below.join(frontier.select(F.col("id").alias("parentid"), "path", "level"), "parentid")
                    .select("id", (F.col("level") + 1).alias("level"), path.alias("path")).checkpoint())
    if not levels:
        levels = [frontier]
    leveled = levels[0]
    for lv in levels[1:]:
        leveled = leveled.unionByName(lv)
    too_deep = leveled.where(F.col("level") > max_depth).select("id", F.lit("too_deep").alias("reason"))
    leaves = leveled.where(F.col("level") == max_depth)
    with_leaf = leaves.select(F.explode(F.slice("path", 1, max_depth - 1)).alias("id")).distinct()
    no_street = (leveled.where(F.col("level") < max_depth).select("id").distinct()
                 .join(with_leaf, "id", "left_anti").select("id", F.lit("no_street").alias("reason")))
    missing = (leaves.join(nodes.select("id", "bd09_lng", "bd09_lat"), "id")
               .where(F.col("bd09_lng").isNull() | F.col("bd09_lat").isNull())
               .select("id", F.lit("missing_point").alias("reason")))
    return orphan.unionByName(too_deep).unionByName(no_street).unionByName(missing).distinct()
