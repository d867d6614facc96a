"""Every query of the library as a function of (session, table folder).

Each function reads the network tables it needs from ``folder`` (one
``<table>.parquet`` per table) and returns a lazy DataFrame. Jobs that write
tables write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.operators import (access, areas, geometry, planning, proposals, routes, scores,
                                  spatial, timetable, travel, trips)
from transitlab.operators import features as feature_ops
from transitlab.plans import models as model_plans
from transitlab.plans import network as network_plans
from transitlab.plans import proposals as proposal_plans
from transitlab.plans import routes as route_plans
from transitlab.plans import stops as stop_plans
from transitlab.plans import trips as trip_plans
from transitlab.session import new_work_path, work_path
from transitlab.sources import loaders
from transitlab.streaming import route_files, route_uploads
from transitlab.sources.tables import NetworkTables
from transitlab.sources.writers import replace_table

_DONE: dict[tuple[str, str, str], str] = {}


def output_dir(spark: SparkSession, folder: str) -> str:
    """Where jobs over ``folder`` write their tables: a stable place below
    the session's shared checkpoint folder, so a rerun replaces them."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", folder).strip("_")
    return work_path(spark, "outputs", slug)


def _once(spark: SparkSession, folder: str, job: str, build) -> DataFrame:
    """Run a writing job once per session and folder; later callers read the
    written table."""
    key = (spark.sparkContext.applicationId, folder, job)
    if key not in _DONE:
        _DONE[key] = build()
    return spark.read.parquet(_DONE[key])


def timetable_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.timetable_seconds(NetworkTables(spark, folder).stop_times)


def trip_service_days(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return timetable.trip_service_days(t.trips, t.calendar)


def visits_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return timetable.visits_by_day(t.stop_times, t.trips, t.calendar)


def daily_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return timetable.daily_service_summary(t.stop_times, t.trips, t.calendar)


def daily_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return timetable.daily_frequency(t.stop_times, t.trips, t.calendar)


def stop_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return timetable.stop_frequency(t.stop_times, t.trips, t.calendar, t.stops)


def scheduled_idle(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.scheduled_idle(NetworkTables(spark, folder).stop_times)


def vehicles_needed(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return planning.vehicles_needed(t.stop_times, t.trips, t.calendar)


def timetable_change(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return planning.timetable_change(t.stop_times, t.trips, t.calendar, t.stops)


def postcode_keys(spark: SparkSession, folder: str) -> DataFrame:
    return areas.postcode_keys(NetworkTables(spark, folder).postcode_points)


def nearest_postcode(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return spatial.nearest_postcode(t.stops, t.postcode_points)


def shops_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return spatial.shops_within_radius(t.stops, t.pois)


def attach_areas(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return areas.attach_areas(t.stops, t.postcode_points, t.oa_lookup)


def lookup_areas_canonical(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return areas.lookup_areas_canonical(t.postcode_points, t.oa_lookup)


def unmatched_stops(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return areas.unmatched_stops(t.stops, t.postcode_points, t.oa_lookup)


def census_by_area(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return areas.census_by_area(t.census_oa, t.oa_lookup)


def bus_commute_share(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return areas.bus_commute_share(t.oa_lookup, t.census_oa)


def frequent_stop_access(spark: SparkSession, folder: str) -> DataFrame:
    """Per LSOA, postcodes and residents within 400 m of a stop averaging at
    least four buses per hour."""
    t = NetworkTables(spark, folder)
    frequency = timetable.stop_frequency(t.stop_times, t.trips, t.calendar, t.stops)
    return access.frequent_stop_access(frequency, t.stops, t.postcode_points, t.oa_lookup,
                                       t.postcode_estimates)


def travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest arrival at every stop from the busiest one, leaving at eight on
    a Monday, by bus with changes and short walks."""
    t = NetworkTables(spark, folder)
    return travel.travel_times(t.stop_times, t.trips, t.calendar, t.stops)


def density_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.density_grid_cells(NetworkTables(spark, folder).density_cells)


def project_points(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.project_points(NetworkTables(spark, folder).stops)


def sample_density(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return spatial.sample_density(t.stops, t.density_cells)


def enrich_stops(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched stop table, built and written once per session."""
    def build():
        out = output_dir(spark, folder)
        stop_plans.enrich_stops_job(NetworkTables(spark, folder), out)
        return f"{out}/stops_enriched"
    return _once(spark, folder, "enrich_stops", build)


def score_bounds_batch(spark: SparkSession, folder: str) -> DataFrame:
    return scores.score_bounds_batch(enrich_stops(spark, folder))


def stop_scores(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_stops(spark, folder).select(
        "stop_id", "customer_convenience_score", "commute_opportunity_score")


def area_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    from transitlab.operators.profiling import area_service_summary as summary
    return summary(enrich_stops(spark, folder))


def shape_segments(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.shape_segments(NetworkTables(spark, folder).shapes)


def shape_length(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.shape_length(NetworkTables(spark, folder).shapes)


def estimated_dwell(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return trips.estimated_dwell(t.trips, t.stop_times, spatial.shops_within_radius(t.stops, t.pois))


def trip_convenience(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return trips.trip_convenience(t.stop_times, enrich_stops(spark, folder))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched trip table, built and written once per session."""
    def build():
        out = output_dir(spark, folder)
        trip_plans.enrich_trips_job(NetworkTables(spark, folder), enrich_stops(spark, folder), out)
        return f"{out}/trips_enriched"
    return _once(spark, folder, "enrich_trips", build)


def route_fuel_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return trips.route_fuel_by_weekday(enrich_trips(spark, folder), t.trips, t.calendar)


def distinct_route_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.distinct_route_shapes(NetworkTables(spark, folder).trips)


def representative_trip(spark: SparkSession, folder: str) -> DataFrame:
    return routes.representative_trip(NetworkTables(spark, folder).trips)


def shape_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return routes.shape_metadata(NetworkTables(spark, folder).trips)


def shape_stop_array(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return routes.shape_stop_array(t.trips, t.stop_times, t.stops)


def shape_polyline(spark: SparkSession, folder: str) -> DataFrame:
    return routes.shape_polyline(NetworkTables(spark, folder).shapes)


def route_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_catalogue(routes.shape_metadata(NetworkTables(spark, folder).trips))


def map_annotations(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return routes.map_annotations(t.trips, t.stop_times, t.stops)


def route_layers(spark: SparkSession, folder: str) -> DataFrame:
    """All map layers; their documents are written below the output folder."""
    def build():
        out = output_dir(spark, folder)
        route_plans.route_layers_job(NetworkTables(spark, folder), out)
        return f"{out}/route_layers"
    return _once(spark, folder, "route_layers", build)


def scan_route_files(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.scan_route_files(NetworkTables(spark, folder).proposal_points)


def pair_route_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.pair_route_inputs(NetworkTables(spark, folder).proposal_points)


def shapes_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.shapes_per_file(NetworkTables(spark, folder).proposal_points)


def validate_routes(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.validate_routes(NetworkTables(spark, folder).proposal_points)


def cumulative_distance(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.cumulative_distance(NetworkTables(spark, folder).proposal_points)


def locate_stops(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.locate_stops(NetworkTables(spark, folder).proposal_points)


def sequence_stops(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.sequence_stops(NetworkTables(spark, folder).proposal_points)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_stops(spark, folder)


def _clustered(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        out = output_dir(spark, folder)
        model_plans.cluster_stops_job(_enriched(spark, folder), out)
        return f"{out}/stops_clustered"
    return _once(spark, folder, "cluster_stops", build)


def _trained(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        out = output_dir(spark, folder)
        model_plans.train_frequency_job(_clustered(spark, folder), out)
        return f"{out}/frequency_predictions"
    return _once(spark, folder, "train_frequency_model", build)


def _compared(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        _trained(spark, folder)
        out = output_dir(spark, folder)
        model_plans.compare_models_job(_clustered(spark, folder), out)
        return f"{out}/model_comparison"
    return _once(spark, folder, "compare_models", build)


def _model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _compared(spark, folder)
    return spark.read.parquet(f"{output_dir(spark, folder)}/{name}")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    imputed, _ = feature_ops.impute_median(_enriched(spark, folder))
    return imputed.select("stop_id", "shops_nearby_count", "oa21pop", "employed_total")


def cluster_stops(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder).select(
        "stop_id", "oa21pop", "shops_nearby_count", "employed_total", "cluster",
        "cluster_category")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return model_plans.cluster_profile(_clustered(spark, folder))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _clustered(spark, folder)
    return model_plans.assign_saved_clusters(_enriched(spark, folder), output_dir(spark, folder))


def score_bounds_saved(spark: SparkSession, folder: str) -> DataFrame:
    _trained(spark, folder)
    return spark.read.parquet(f"{output_dir(spark, folder)}/models/score_bounds")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-filled model inputs; the means are saved beside the models."""
    clustered = _clustered(spark, folder)
    means = model_plans.fill_means(clustered)
    replace_table(spark.createDataFrame(list(means.items()), "column string, mean double")
                  .coalesce(1), f"{output_dir(spark, folder)}/models/fill_means")
    return feature_ops.impute_mean(clustered, means)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized features; means and deviations are saved."""
    imputed = model_plans.mean_imputed(_clustered(spark, folder))
    params = feature_ops.moments(imputed, feature_ops.MODEL_FEATURES)
    replace_table(spark.createDataFrame([(c, *params[c]) for c in params],
                                        "column string, mean double, sd double").coalesce(1),
                  f"{output_dir(spark, folder)}/models/standardization")
    return feature_ops.standardize(imputed, params)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max-scaled features and target; the bounds are saved."""
    scaled, mm = model_plans.scaled_rows(model_plans.mean_imputed(_clustered(spark, folder)))
    replace_table(spark.createDataFrame([(c, *mm[c]) for c in mm],
                                        "column string, min double, max double").coalesce(1),
                  f"{output_dir(spark, folder)}/models/minmax")
    return scaled


def split_dataset(spark: SparkSession, folder: str, seed: int = 0,
                  scheme: str = "80_20") -> DataFrame:
    return feature_ops.split_dataset(_clustered(spark, folder), seed, scheme)


def train_frequency_model(spark: SparkSession, folder: str) -> DataFrame:
    return _trained(spark, folder)


def predict_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-model predictions for every stop. Stops are scored as the
    model saw them: the clustered table holds one row per enriched stop with
    its clustering inputs median-filled, so each stop's value equals its
    training-time prediction."""
    _trained(spark, folder)
    return model_plans.predict_frequency(_clustered(spark, folder), output_dir(spark, folder))


def predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return model_plans.predicted_vs_actual(_clustered(spark, folder), _trained(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model_plans.regression_metrics(predicted_vs_actual(spark, folder))


def linear_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "models/linear")


def polynomial_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "models/polynomial")


def sgd_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "sgd_linear_history")


def mlp_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "mlp_history")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return _compared(spark, folder)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.ranked(_compared(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.null_profile(_enriched(spark, folder))


def _distribution_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder).select(
        "stop_id", *[F.col(c).cast("double").alias(c)
                     for c in (*feature_ops.MODEL_FEATURES, feature_ops.TARGET)])


def feature_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.feature_distribution(
        _distribution_rows(spark, folder), (*feature_ops.MODEL_FEATURES, feature_ops.TARGET))


def feature_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.feature_distribution_approx(
        _distribution_rows(spark, folder), (*feature_ops.MODEL_FEATURES, feature_ops.TARGET))


def _load(spark: SparkSession, folder: str, names) -> DataFrame:
    return loaders.load_tables(NetworkTables(spark, folder), names,
                               f"{output_dir(spark, folder)}/tables")


def load_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, loaders.TIMETABLE_TABLES)


def load_census(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, ["census_oa"])


def load_area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, ["oa_lookup"])


def load_postcode_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, ["postcode_estimates"])


def stop_records_json(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{output_dir(spark, folder)}/stop_records_json"
    loaders.write_stop_records(NetworkTables(spark, folder).stops, path)
    return loaders.read_stop_records(spark, path)


def _trained_models(spark: SparkSession, folder: str) -> str:
    _trained(spark, folder)
    return output_dir(spark, folder)


def score_new_points(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    out = _trained_models(spark, folder)
    stops = proposal_plans.drawn_stops(t.proposal_points)
    scored = proposal_plans.score_new_points(proposal_plans.point_features(stops, t), out)
    return proposal_plans.join_null_safe(stops, scored, proposal_plans.POINT_KEY).select(
        "route_id", "stop_id", "customer_convenience_score", "commute_opportunity_score")


def enrich_points(spark: SparkSession, folder: str) -> DataFrame:
    t = NetworkTables(spark, folder)
    return proposal_plans.enrich_points(t.proposal_points, t, _trained_models(spark, folder))


def evaluate_routes(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        t = NetworkTables(spark, folder)
        out = _trained_models(spark, folder)
        proposal_plans.evaluate_routes_job(t.proposal_points, t, out)
        return f"{out}/proposals/trips_enriched"
    return _once(spark, folder, "evaluate_routes", build)


def evaluate_routes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upload stream over the folder's upload table until caught up.
    The source is a glob naming the table, so a single file and a folder
    of files both stream."""
    t = NetworkTables(spark, folder)
    state = f"{output_dir(spark, folder)}/route_stream"
    route_uploads.evaluate_routes_stream(spark, f"{folder.rstrip('/')}/proposal_point[s].parquet",
                                         t, state)
    return route_uploads.stream_results(spark, state)


def ingest_route_uploads(spark: SparkSession, folder: str,
                         files_per_batch: int = 1000) -> DataFrame:
    """Current points of all route files, after a run over every upload so far."""
    path = f"{folder.rstrip('/')}/route_upload[s].parquet"
    uploads = (spark.readStream.schema(spark.read.parquet(path).schema)
               .option("maxFilesPerTrigger", files_per_batch).parquet(path))
    state = new_work_path(spark, "route-files")
    route_files.ingest_route_uploads(uploads, state)
    return route_files.current_points(spark, state)


def run_network_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return network_plans.run_network_analysis(NetworkTables(spark, folder),
                                              output_dir(spark, folder))
