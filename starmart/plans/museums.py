"""Museums as visitors know them: one identity across scrapes and spellings,
their neighbours on the map, and how their ratings compare with their peers'.
"""

from __future__ import annotations

import math
import unicodedata
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.text import strip_ws
from starmart.operators.components import connected_components
from starmart.operators.latest import latest_by_key
from starmart.plans import staging
from starmart.schemas import RATING_LEVELS
from starmart.session import checkpoint_root
from starmart.sources.raw import read_listing_lines

EARTH_KM = 6371.0

#: Levels of the map's grid, finest first: 2^level rows and columns.  A place first looks
#: at the cells around it on the finest of these levels where its own cell holds three
#: places; if that doesn't settle its neighbours, a dozen.
BLOCK_LEVELS = tuple(range(18, 1, -2))
COMPANY = (3, 12)
#: More places than this around a cell are not gathered in one row.
BLOCK_PLACES = 2000
#: Places that this leaves open try these levels one after the other.
LEVELS = (12, 8, 4, 0)
#: A cell is looked at through its parts, this many levels finer.
DETAIL = 4
SLACK_KM = 1e-6


# ---------------------------------------------------------------- identity


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Unicode NFC, which Spark SQL has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def normalized(text: Column) -> Column:
    """Without surrounding white space, composed, in lower case; null if nothing is left."""
    plain = F.lower(_composed(strip_ws(text)))
    return F.when(plain != "", plain)


def museum_lines(lines: DataFrame) -> DataFrame:
    """(src_file, mid, first_file, first_mid, line_count): the museum of each listing line.

    Lines belong together when they share the name and also the address, the phone
    number or the place on the map, directly or through other lines.  All lines that
    share a value are linked to the first of them, so a value held by n lines costs
    n links.  Exact repeats of a line count once.
    """
    checkpoint_root(lines.sparkSession)
    number = lambda c: F.when(~F.isnan(c), F.col(c) + 0.0)
    address = normalized(F.col("Address"))
    place = F.concat_ws("/", number("Latitude").cast("string"), number("Langtitude").cast("string"))
    both = number("Latitude").isNotNull() & number("Langtitude").isNotNull()
    shared = F.array(
        F.struct(F.lit("address").alias("kind"), F.when(address != "unknown", address).alias("value")),
        F.struct(F.lit("phone").alias("kind"), normalized(F.col("PhoneNum")).alias("value")),
        F.struct(F.lit("place").alias("kind"), F.when(both, place).alias("value")),
    )
    # Structs of strings compare by code point, file first.
    line = F.struct("src_file", "mid").alias("line")
    known = lines.select(line, normalized(F.col("MuseumName")).alias("name"), shared.alias("shared")).distinct().checkpoint()
    values = known.where("name is not null").select("line", "name", F.inline("shared")).where("value is not null")
    firsts = values.groupBy("name", "kind", "value").agg(F.min("line").alias("first"))
    links = values.join(firsts, ["name", "kind", "value"]).select("line", "first")
    groups = connected_components(links, "line", "first").withColumnRenamed("node", "line")
    museum = F.coalesce("component", "line").alias("museum")
    placed = known.select("line").distinct().join(groups, "line", "left").select("line", museum).checkpoint()
    sizes = placed.groupBy("museum").agg(F.count(F.lit(1)).alias("line_count"))
    return placed.join(sizes, "museum").select(
        "line.*", F.col("museum.src_file").alias("first_file"), F.col("museum.mid").alias("first_mid"), "line_count"
    )


def resolve_museum_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The museum that each listing line describes, across scrapes and spellings."""
    return museum_lines(read_listing_lines(spark, source_dir))


# ---------------------------------------------------------------- neighbours


def museum_places(lines: DataFrame) -> DataFrame:
    """(first_file, first_mid, name, lat, lon): each museum where its latest placed and named line has it."""
    placed = lines.where(
        F.col("Latitude").between(-90, 90) & F.col("Langtitude").between(-180, 180) & F.col("MuseumName").isNotNull()
    ).select(
        "src_file", "mid", F.col("MuseumName").alias("name"), F.col("Latitude").alias("lat"), F.col("Langtitude").alias("lon"),
        "loaded_at", F.col("mid").try_cast("bigint").alias("mid_order"),
    )
    known = placed.join(museum_lines(lines).drop("line_count"), ["src_file", "mid"])
    order = [F.col("loaded_at"), F.col("src_file"), F.col("mid_order")]
    return latest_by_key(known, ["first_file", "first_mid"], order, ["name", "lat", "lon"])


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(lat: Column, lon: Column, level: int) -> tuple[Column, Column]:
    """Row and column of the cell that holds a place."""
    n = 1 << level
    row = F.least(F.floor((lat + 90) / 180 * n), F.lit(n - 1))
    return row.cast("long"), F.pmod(F.floor((lon + 180) / 360 * n), F.lit(n)).cast("long")


def _safe_km(lat: Column, lon: Column, n: int | Column) -> Column:
    """No place outside a place's cell and the eight around it is nearer than this, on a grid of n rows."""
    row, x = F.floor((lat + 90) / 180 * n), (lon + 180) / 360 * n
    south, north = (row - 1) * 180 / n - 90, (row + 2) * 180 / n - 90
    up = F.when(north < 90, F.radians(north - lat)).otherwise(F.lit(9.0))
    down = F.when(south > -90, F.radians(lat - south)).otherwise(F.lit(9.0))
    turn = F.radians(F.least(x - F.floor(x) + 1, F.floor(x) + 2 - x) * 360 / n)
    across = F.asin(F.cos(F.radians(lat)) * F.sin(F.least(turn, F.lit(math.pi / 2))))
    return EARTH_KM * F.least(up, down, across) - SLACK_KM


def _with_cells(points: DataFrame, lat: str, lon: str) -> DataFrame:
    """Each point once per block level, with its ``cell``: level, row and column in one number."""
    at = [(level, *_cell(F.col(lat), F.col(lon), level)) for level in BLOCK_LEVELS]
    return points.select("*", F.explode(F.array(*[(level << 40) + row * (1 << 20) + column for level, row, column in at])).alias("cell"))


def _nearest_in_blocks(places: DataFrame, museums: DataFrame, counts: DataFrame, k: int, company: int) -> DataFrame:
    """(lat, lon, settled, near): the ``k`` nearest museums in the cells around each place.

    Cells shrink where places are dense, so a place meets about as many museums on a
    full map as on an empty one.  The museums around a cell are gathered once for all its
    places.  ``counts`` has the number of places in each cell.  Places whose cells all hold
    less than ``company``, or that lie beside very many others, have no row.
    """
    shared = counts.where(F.col("held") >= company).select("cell")
    own = _with_cells(places, "lat", "lon").join(shared, "cell").groupBy("lat", "lon").agg(F.max("cell").alias("cell")).checkpoint()

    low = (1 << 20) - 1
    rows = F.expr("shiftleft(1L, int(shiftright(cell, 40)))")
    column = F.col("cell").bitwiseAND(F.lit(low))
    around = [F.col("cell") - column + i * (1 << 20) + F.pmod(column + j, rows) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    blocks = own.select("cell").distinct().select("cell", F.explode(F.array(*around)).alias("at"))
    sizes = blocks.join(counts.withColumnRenamed("cell", "at"), "at").groupBy("cell").agg(F.sum("held").alias("held"))
    blocks = blocks.join(sizes.where(F.col("held") <= BLOCK_PLACES).select("cell"), "cell")
    placed = _with_cells(museums, "m_lat", "m_lon").withColumnRenamed("cell", "at")
    gathered = blocks.join(placed, "at").groupBy("cell").agg(
        F.collect_list(F.struct("m_lat", "m_lon", "near_file", "near_mid", "near_name")).alias("around")
    )
    lat, lon = F.col("lat"), F.col("lon")
    away = F.transform("around", lambda m: F.struct(
        distance_km(lat, lon, m["m_lat"], m["m_lon"]).alias("km"),
        *[m[name].alias(name) for name in ("near_file", "near_mid", "near_name")],
    ))
    found = own.join(gathered, "cell").select("lat", "lon", rows.alias("rows"), F.slice(F.sort_array(away), 1, k).alias("near"))
    enough = (F.size("near") == k) & (F.element_at("near", -1)["km"] < _safe_km(lat, lon, F.col("rows")))
    return found.select("lat", "lon", enough.alias("settled"), "near")


def _nearest_on_level(places: DataFrame, museums: DataFrame, k: int, level: int) -> DataFrame:
    """(lat, lon, settled, near): the ``k`` nearest museums of each place, as far as this level shows them.

    Parts of cells stand for their museums at first.  By their centre, reach and number
    they show how far the k-th museum can be at most, and only parts that come that near
    are opened, so a place beside a crowded city reads little of it.
    """
    part = _cell(F.col("m_lat"), F.col("m_lon"), level + DETAIL)
    placed = museums.select("*", part[0].alias("row"), part[1].alias("column"))
    n = 1 << (level + DETAIL)
    centre = (F.col("row") + 0.5) * 180 / n - 90, (F.col("column") + 0.5) * 360 / n - 180
    reach = F.max(distance_km(F.col("m_lat"), F.col("m_lon"), *centre)) + SLACK_KM
    parts = placed.groupBy("row", "column").agg(reach.alias("reach"), F.count(F.lit(1)).alias("held"))
    parts = parts.select("*", centre[0].alias("c_lat"), centre[1].alias("c_lon"))
    parts = parts.select("*", F.shiftright("row", DETAIL).alias("at_row"), F.shiftright("column", DETAIL).alias("at_column"))

    row, column = _cell(F.col("lat"), F.col("lon"), level)
    around = F.array_distinct(
        F.array(*[
            F.struct((row + i).alias("at_row"), F.pmod(column + j, F.lit(1 << level)).alias("at_column"))
            for i in (-1, 0, 1) for j in (-1, 0, 1)
        ])
    )
    off = distance_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
    seen = places.select("lat", "lon", F.inline(around)).join(parts, ["at_row", "at_column"])
    seen = seen.select("lat", "lon", "row", "column", "held", (off + F.col("reach")).alias("far"), (off - F.col("reach")).alias("near"))
    outward = Window.partitionBy("lat", "lon").orderBy("far")
    counted = seen.withColumn("within", F.sum("held").over(outward))
    limit = F.min(F.when(F.col("within") >= k, F.col("far"))).over(Window.partitionBy("lat", "lon"))
    opened = counted.withColumn("limit", limit).where(F.col("limit").isNull() | (F.col("near") <= F.col("limit") + SLACK_KM))
    pairs = opened.select("lat", "lon", "row", "column").join(placed, ["row", "column"])
    away = distance_km(F.col("lat"), F.col("lon"), F.col("m_lat"), F.col("m_lon")).alias("km")
    pairs = pairs.select("lat", "lon", F.struct(away, "near_file", "near_mid", "near_name").alias("near"))
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("near.km", "near.near_file", "near.near_mid"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    found = best.groupBy("lat", "lon").agg(F.sort_array(F.collect_list("near")).alias("near"))
    enough = (F.size("near") == k) & (F.element_at("near", -1)["km"] < _safe_km(F.col("lat"), F.col("lon"), 1 << level))
    return found.select("lat", "lon", F.lit(True) if level == 0 else enough, "near").toDF("lat", "lon", "settled", "near")


def nearest_neighbours(museums: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other museums of each museum, exact on the sphere.

    ``museums`` has first_file, first_mid, name, lat and lon.  Museums at one place
    share a search, and as candidates only the first k + 1 of them can matter, so a
    place that many museums give costs little.  Equal distances rank by first_file,
    then first_mid.
    """
    checkpoint_root(museums.sparkSession)
    # Adding zero makes -0.0 and 0.0 one place.
    museums = museums.withColumn("lat", F.col("lat") + 0.0).withColumn("lon", F.col("lon") + 0.0).checkpoint()
    order = Window.partitionBy("lat", "lon").orderBy("first_file", "first_mid")
    firsts = museums.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).select(
        F.col("lat").alias("m_lat"), F.col("lon").alias("m_lon"),
        F.col("first_file").alias("near_file"), F.col("first_mid").alias("near_mid"), F.col("name").alias("near_name"),
    ).checkpoint()
    pending, settled = museums.select("lat", "lon").distinct().checkpoint(), []
    counts = _with_cells(pending, "lat", "lon").groupBy("cell").agg(F.count(F.lit(1)).alias("held")).checkpoint()
    searches = [partial(_nearest_in_blocks, museums=firsts, counts=counts, k=k + 1, company=n) for n in COMPANY]
    searches += [partial(_nearest_on_level, museums=firsts, k=k + 1, level=level) for level in LEVELS]
    for search in searches:
        found = search(pending).checkpoint()
        settled.append(found.where("settled").select("lat", "lon", "near"))
        pending = pending.join(settled[-1], ["lat", "lon"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
    near = reduce(DataFrame.union, settled)
    others = F.filter("near", lambda m: (m["near_file"] != F.col("first_file")) | (m["near_mid"] != F.col("first_mid")))
    ranked = museums.join(near, ["lat", "lon"]).select("first_file", "first_mid", "name", F.posexplode(F.slice(others, 1, k)))
    return ranked.select(
        "first_file", "first_mid", (F.col("pos") + 1).alias("rank"), F.col("name").alias("museum_name"),
        "col.near_file", "col.near_mid", "col.near_name", F.col("col.km").alias("distance_km"),
    )


def nearest_museums(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For each museum with a known place, the ``k`` nearest others and how far they are."""
    return nearest_neighbours(museum_places(read_listing_lines(spark, source_dir)), k)


# ---------------------------------------------------------------- visitors' ratings


def feedback_report(ratings: DataFrame, categories: DataFrame) -> DataFrame:
    """How satisfied each museum's visitors are, beside the other museums of its category.

    ``ratings`` has five counts per museum and ``categories`` one category.  Standings
    come from how many museums of the category have each share of satisfied visitors,
    so a category of any size is a table of distinct shares.
    """
    total = sum((F.col(level) for level in RATING_LEVELS[1:]), F.col(RATING_LEVELS[0])).alias("votes")
    counts = [F.col(level).cast("long").alias(level) for level in RATING_LEVELS]
    valid = ratings.select("museum", *counts).where(" and ".join(f"{level} >= 0" for level in RATING_LEVELS))
    voted = valid.select("*", total).where("votes > 0").join(categories.where("category is not null"), "museum")
    shares = voted.select(
        "museum", "category", "votes",
        ((F.col("excellent") + F.col("very_good")) / F.col("votes")).alias("satisfied"),
        ((F.col("poor") + F.col("terrible")) / F.col("votes")).alias("dissatisfied"),
    )
    held = shares.groupBy("category", "satisfied").agg(F.count(F.lit(1)).alias("n"))
    lower = Window.partitionBy("category").orderBy("satisfied").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("category")
    standing = held.select(
        "category", "satisfied", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"),
        (F.sum("n").over(whole) - 1).alias("peers"), F.sum(F.col("n") * F.col("satisfied")).over(whole).alias("sum"),
    )
    some = F.col("peers") > 0
    return shares.join(standing, ["category", "satisfied"]).select(
        "museum", "category", "votes", "satisfied", "dissatisfied", "peers",
        F.when(some, (F.col("sum") - F.col("satisfied")) / F.col("peers")).alias("peer_satisfied"),
        F.when(some, F.col("below") / F.col("peers")).alias("standing"),
    )


def museum_feedback_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feedback report over the newest rating and category documents."""
    return feedback_report(staging.staged_ratings(spark, source_dir), staging.staged_categories(spark, source_dir))
