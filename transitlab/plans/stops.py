"""The enriched stop table: location, areas, shops, density, census,
frequency and two scores, one row per stop id.

Plan shape. Every per-stop input (nearest postcode, shop count, density,
frequency) is an aggregate keyed by ``stop_id``, so the joins that assemble
them line up on one partitioning. The assembled features are written once, to a
staging folder: the global score bounds and the scored rows then read that table
instead of re-running the spatial joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.operators.areas import areas_for_postcodes, census_by_area, postcode_population
from transitlab.operators.scores import score_bounds_batch, with_scores
from transitlab.operators.spatial import (count_shops_near, nearest_point, sample_cells,
                                          stop_points, NEAREST_POSTCODE_RADIUS_M)
from transitlab.operators.timetable import stop_frequency
from transitlab.sources.tables import NetworkTables
from transitlab.sources.writers import replace_table, staged, write_csv_copy

ENRICHED_STOP_COLUMNS = (
    "stop_id", "stop_name", "stop_lat", "stop_lon", "postcode", "oa21cd", "lsoa21cd",
    "lsoa21nm", "shops_nearby_count", "population_density", "oa21pop", "postcode_pop",
    "employed_total", "bus_commute_total", "avg_weekly_frequency_per_hour",
    "customer_convenience_score", "commute_opportunity_score")


def stop_features(t: NetworkTables) -> DataFrame:
    """Every enriched stop column except the two scores."""
    pts = stop_points(t.stops)
    key = ["stop_id"]
    near = nearest_point(pts, key, "stop_lat", "stop_lon", t.postcode_points,
                         NEAREST_POSTCODE_RADIUS_M).select("stop_id", "postcode")
    shops = count_shops_near(pts, key, "stop_lat", "stop_lon", t.pois)
    density = sample_cells(pts, key, "stop_lat", "stop_lon", t.density_cells)
    freq = stop_frequency(t.stop_times, t.trips, t.calendar, t.stops)
    base = (pts.join(near, "stop_id", "left")
            .join(shops, "stop_id", "left")
            .join(density.hint("merge"), "stop_id", "left")
            .join(freq, "stop_id", "left")
            .withColumn("shops_nearby_count",
                        F.coalesce("shops_nearby_count", F.lit(0)).cast("int")))
    with_areas = areas_for_postcodes(base, t.oa_lookup)
    census = census_by_area(t.census_oa, t.oa_lookup)
    with_census = with_areas.join(census, "oa21cd", "left")
    with_pop = postcode_population(with_census, t.postcode_estimates)
    return with_pop.select(*[c for c in ENRICHED_STOP_COLUMNS
                             if c not in ("customer_convenience_score",
                                          "commute_opportunity_score")])


def score_stops(features: DataFrame) -> DataFrame:
    """Add both batch scores using bounds over the same rows."""
    return with_scores(features, score_bounds_batch(features), batch=True) \
        .select(*ENRICHED_STOP_COLUMNS)


def stop_table(t: NetworkTables) -> DataFrame:
    """The enriched stop table as one lazy plan (no writes)."""
    return score_stops(stop_features(t))


def enrich_stops_job(t: NetworkTables, output_dir: str) -> DataFrame:
    """Build and write the enriched stop table, replacing the previous one.

    Writes ``<output_dir>/stops_enriched`` (Parquet) and a CSV copy with a
    header row at ``<output_dir>/stops_enriched_csv``. The features are staged
    for the job alone, as the scores read them twice. Rows are ordered by stop id:
    models fitted to the table depend on their order, which joins may change.
    """
    with staged(stop_features(t), "stop-features") as features:
        table = replace_table(score_stops(features).orderBy("stop_id"), f"{output_dir}/stops_enriched")
    write_csv_copy(table, f"{output_dir}/stops_enriched_csv")
    return table
