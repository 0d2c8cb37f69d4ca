"""Spellings of place names, and the sellers nearest to each customer area."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.frames import small_lookup, write_and_read
from marketmart.plans.analytics import EARTH_RADIUS_KM, haversine_km
from marketmart.sources.raw import _union

# Cell edges of the search for near places, as parts of the earth's radius: 0.1 km, then 4 times as far
# in every step.  The last one spans the earth.
CELL_EDGES = [0.004 * 4 ** step for step in range(-4, 6)]
# The search begins with the largest cells that a site shares with at most so many of its category.
SITES_PER_CELL = 4


def plain_name(name: str) -> str:
    """Lower case, without accents, and with single spaces only.

    Accents are the combining marks of the decomposed text; letters that don't decompose, such as
    ø and ß, stay what they are.
    """
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())


def city_spelling_map(buyers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every spelling of a city within a state, with the most frequent spelling of the same city.

    Each export line counts once.  Lines are counted per spelling first, so only distinct spellings
    reach the Python step that makes them comparable; Spark has no function that decomposes text.
    """
    @F.pandas_udf("string")
    def plain(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in names:
            yield part.map(plain_name)

    lines = _union([df.dropDuplicates(["src_line"]).select(F.col(f"{c}_state").alias("state"),
                                                           F.col(f"{c}_city").alias("spelling"))
                    for df, c in ((buyers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))])
    counted = (lines.where("state is not null and spelling is not null").groupBy("state", "spelling")
               .agg(F.count("*").alias("line_count")).withColumn("name", plain("spelling")).where("name != ''"))
    same = Window.partitionBy("state", "name").orderBy(F.desc("line_count"), "spelling")
    return counted.select("state", "spelling", F.first("spelling").over(same).alias("standard_name"), "line_count")


def _with_position(places: DataFrame) -> DataFrame:
    """Adds x, y and z on a sphere of radius 1, where near places are near in all three."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return places.select("*", (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"),
                         F.sin(lat).alias("z"))


def _cell(edge: float | F.Column) -> list[F.Column]:
    return [F.floor(F.col(c) / edge) for c in "xyz"]


def _first_edge(sites: DataFrame) -> int:
    """The place in ``CELL_EDGES`` of the cells to begin with, which are smaller where sites stand closer."""
    crowds = (sites.select("category", "x", "y", "z", F.posexplode(F.lit(CELL_EDGES)).alias("step", "edge"))
              .groupBy("step", "category", *_cell(F.col("edge"))).agg(F.count("*").alias("n"))
              .groupBy("step").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")))
    return max((r.step for r in crowds.collect() if r.crowd <= SITES_PER_CELL), default=0)


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """For each place (place, category, lat, lng) the nearest site (site, category, lat, lng) of its
    category: place, category, site, distance_km.  Of equally near sites the smallest is taken.

    Space is cut into cells.  A place meets the sites of its own and the 26 cells around it; a site found
    within one cell edge is the nearest of all.  Only places without one go on to larger cells, so no place
    is compared with all sites.  The least distance is found first and its site after that, since Spark
    would sort all pairs to keep a site's text beside a distance.  Places of a category without sites are left out.
    """
    sites = write_and_read(_with_position(sites), "sites")
    pending = write_and_read(_with_position(places.join(sites.select("category").distinct(), "category", "left_semi")),
                             "places")
    found = []
    for edge in CELL_EDGES[_first_edge(sites):]:
        cell = _cell(edge)
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in cell]
        held = sites.select("category", "site", F.col("lat").alias("site_lat"), F.col("lng").alias("site_lng"),
                            *[c.alias(f"c{axis}") for c, axis in zip(cell, "xyz")])
        # the few positions look around once for all their categories
        near = pending.select("place", "x", "y", "z").distinct()
        for c, axis in zip(around, "xyz"):
            near = near.select("*", c.alias(f"c{axis}"))
        occupied = held.select("cx", "cy", "cz").distinct()
        near = near.join(occupied, ["cx", "cy", "cz"]).select("place", "cx", "cy", "cz")
        km = haversine_km(F.col("lat"), F.col("lng"), F.col("site_lat"), F.col("site_lng"))
        pairs = lambda some: some.join(near, "place").join(held, ["category", "cx", "cy", "cz"])
        least = write_and_read(pairs(pending).groupBy("place", "category").agg(F.min(km).alias("least")), "least_distances")
        best = (pairs(pending.join(least, ["place", "category"])).where(km <= F.col("least") * (1 + 1e-12))
                .groupBy("place", "category").agg(F.min(F.struct(km.alias("distance_km"), "site")).alias("best")))
        # slightly less than an edge, for rounding
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, edge / 2)) * (1 - 1e-9) if edge < 2 else math.inf
        step = write_and_read(pending.join(best.where(F.col("best.distance_km") <= reach), ["place", "category"], "left"),
                              "nearest_sites")
        found.append(step.where("best is not null").select("place", "category", "best.site", "best.distance_km"))
        pending = step.where("best is null").drop("best")
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, found)


def nearest_seller_by_category(dim_customer: DataFrame, dim_seller: DataFrame, dim_geolocation: DataFrame,
                               order_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The nearest seller of every category sold, for each customer zip prefix with a known point.

    Sellers of one prefix stand at the same point, so the smallest id stands for them.  Both sides are
    therefore bounded by the number of zip prefixes times the number of categories.
    """
    points = small_lookup(write_and_read(dim_geolocation.select(
        "zip_code_prefix", F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
        .where("lat is not null and lng is not null"), "zip_points"))
    offers = (order_lines.select("seller_id", "product_id").distinct()
              .join(dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
                    .where("category is not null"), "product_id")
              .select("seller_id", "category").distinct())
    sites = (offers.join(dim_seller.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")), "seller_id")
             .groupBy("zip_code_prefix", "category").agg(F.min("seller_id").alias("site"))
             .join(points, "zip_code_prefix").select("site", "category", "lat", "lng"))
    sites = write_and_read(sites, "seller_sites")
    areas = write_and_read(dim_customer.groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
                           .agg(F.count("*").alias("customer_count")).join(points, "zip_code_prefix"), "customer_areas")
    # at most as many categories as the translation lists
    categories = [r.category for r in sites.select("category").distinct().collect()]
    places = areas.select(F.col("zip_code_prefix").alias("place"), "lat", "lng",
                          F.explode(F.lit(categories).cast("array<string>")).alias("category"))
    return (nearest_sites(places, sites)
            .join(areas.select(F.col("zip_code_prefix").alias("place"), "customer_count"), "place")
            .select(F.col("place").alias("customer_zip"), "category", F.col("site").alias("seller_id"), "distance_km",
                    "customer_count"))
