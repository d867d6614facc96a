"""Administrative areas and census counts for stops and postcodes.

A stop gets its output area (OA), LSOA code and LSOA name through its nearest
postcode and the postcode directory, and residents, employed people and bus
commuters through the OA census table. The directory may list one postcode
twice with different areas; one row per key is chosen deterministically (the
smallest area triple, blanks as NULL and NULL last) before any join, so left
enrichments never multiply stop rows.

Joins with tables of one row per postcode ask for a merge join: their compressed
files look small enough to be sent to every executor, their rows are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.functions.postcodes import canonical_key, compact_key, estimate_key
from transitlab.functions.timetable import blank_to_null
from transitlab.operators.spatial import nearest_postcode

AREA_COLUMNS = ("oa21cd", "lsoa21cd", "lsoa21nm")


def postcode_keys(postcode_points: DataFrame) -> DataFrame:
    """The compact, canonical and estimate keys of every geocoded postcode."""
    return postcode_points.select(
        "postcode", compact_key("postcode").alias("compact_key"),
        canonical_key("postcode").alias("canonical_key"),
        estimate_key("postcode").alias("estimate_key"))


def directory_areas(oa_lookup: DataFrame, key: str = "compact") -> DataFrame:
    """One area triple per directory key: ``compact`` (space-free upper case
    of pcds) or ``canonical`` (pcds exactly as stored)."""
    k = compact_key("pcds") if key == "compact" else F.col("pcds")
    cleaned = oa_lookup.select(k.alias("dir_key"),
                               *[blank_to_null(c).alias(c) for c in AREA_COLUMNS])
    order = []
    for c in AREA_COLUMNS:
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    best = (cleaned.where(F.col("dir_key").isNotNull())
            .groupBy("dir_key").agg(F.min(F.struct(*order)).alias("b")))
    return best.select("dir_key", *[F.col(f"b.{c}").alias(c) for c in AREA_COLUMNS])


def attach_areas(stops: DataFrame, postcode_points: DataFrame,
                 oa_lookup: DataFrame) -> DataFrame:
    """Nearest postcode of every stop with its OA, LSOA code and LSOA name."""
    near = nearest_postcode(stops, postcode_points)
    return areas_for_postcodes(near.select("stop_id", "postcode"), oa_lookup)


def areas_for_postcodes(rows: DataFrame, oa_lookup: DataFrame, key: str = "compact") -> DataFrame:
    """Left-join area columns to rows carrying a ``postcode`` column by the
    ``compact`` or ``canonical`` key; a missing postcode or directory row gives
    NULL areas."""
    areas = directory_areas(oa_lookup, key)
    form = compact_key if key == "compact" else canonical_key
    keyed = rows.withColumn("dir_key", form("postcode"))
    return keyed.join(areas.hint("merge"), "dir_key", "left").drop("dir_key")


def lookup_areas_canonical(postcode_points: DataFrame, oa_lookup: DataFrame) -> DataFrame:
    """Areas of every geocoded postcode matched by its canonical spaced form."""
    areas = directory_areas(oa_lookup, "canonical")
    keyed = postcode_points.select("postcode", canonical_key("postcode").alias("dir_key"))
    return keyed.join(areas.hint("merge"), "dir_key", "left").select("postcode", *AREA_COLUMNS)


def unmatched_stops(stops: DataFrame, postcode_points: DataFrame,
                    oa_lookup: DataFrame) -> DataFrame:
    """Stops without a postcode in range, or whose postcode is not listed."""
    near = nearest_postcode(stops, postcode_points)
    listed = (oa_lookup.select(compact_key("pcds").alias("dir_key"))
              .where(F.col("dir_key").isNotNull()).distinct()
              .withColumn("listed", F.lit(True)))
    checked = (near.withColumn("dir_key", compact_key("postcode"))
               .join(listed.hint("merge"), "dir_key", "left"))
    reason = (F.when(F.col("postcode").isNull(), F.lit("no_postcode"))
              .when(F.col("listed").isNull(), F.lit("postcode_not_in_directory")))
    return (checked.select("stop_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def census_by_area(census_oa: DataFrame, oa_lookup: DataFrame) -> DataFrame:
    """Residents, employed and bus commuters per OA listed in the directory."""
    per_area = (census_oa.where(F.col("geography").isNotNull())
                .groupBy("geography")
                .agg(F.min(F.struct(
                    F.col("total").alias("oa21pop"),
                    F.col("travel_total_16_plus_employed").alias("employed_total"),
                    F.col("travel_bus").alias("bus_commute_total"))).alias("c")))
    listed = oa_lookup.select(F.col("oa21cd").alias("geography")).where(
        F.col("geography").isNotNull())
    return (per_area.join(listed.hint("merge"), "geography", "left_semi")
            .select(F.col("geography").alias("oa21cd"),
                    F.col("c.oa21pop").cast("int").alias("oa21pop"),
                    F.col("c.employed_total").cast("int").alias("employed_total"),
                    F.col("c.bus_commute_total").cast("int").alias("bus_commute_total")))


def bus_commute_share(oa_lookup: DataFrame, census_oa: DataFrame) -> DataFrame:
    """Per directory row, bus commuters as a share of the employed of its OA,
    as text with two decimals and a percent sign (half away from zero)."""
    per_area = (census_oa.where(F.col("geography").isNotNull())
                .groupBy("geography")
                .agg(F.min(F.struct(F.col("travel_bus").alias("bus"),
                                    F.col("travel_total_16_plus_employed").alias("emp")))
                     .alias("c")))
    joined = oa_lookup.select("pcds", "oa21cd").join(
        per_area, oa_lookup["oa21cd"] == per_area["geography"], "left")
    bus, emp = F.col("c.bus").cast("bigint"), F.col("c.emp").cast("bigint")
    # Hundredths of a percent, rounded half up in integers.
    e2 = F.expr("(20000 * cast(c.bus as bigint) + cast(c.emp as bigint))"
                " div (2 * nullif(cast(c.emp as bigint), 0))")
    text = F.concat(F.floor(e2 / 100).cast("string"), F.lit("."),
                    F.lpad(F.pmod(e2, F.lit(100)).cast("string"), 2, "0"), F.lit("%"))
    ok = bus.isNotNull() & emp.isNotNull() & (emp != 0)
    return joined.select("pcds", oa_lookup["oa21cd"], F.when(ok, text).alias("bus_commute_share"))


def postcode_population(rows: DataFrame, postcode_estimates: DataFrame) -> DataFrame:
    """Left-join ``postcode_pop`` by the estimate key, compared without case."""
    est = (postcode_estimates.where(F.col("postcode").isNotNull())
           .groupBy(F.upper("postcode").alias("est_key"))
           .agg(F.min("total").cast("int").alias("postcode_pop")))
    keyed = rows.withColumn("est_key", estimate_key("postcode"))
    return keyed.join(est.hint("merge"), "est_key", "left").drop("est_key")
