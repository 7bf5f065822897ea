"""One function per named query: ``(spark, data_dir) -> DataFrame``.

Each reads the delivered tables it needs from ``data_dir`` (one Parquet
table per name) and runs the library operator or job of the same name.
Jobs that write outputs put them in a new folder under the session's
checkpoint folder (see :func:`tidyseries.session.work_dir`) and return the
stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyseries.operators import ages
from tidyseries.operators import backtest as B
from tidyseries.operators import crosstab as C
from tidyseries.operators import deliveries
from tidyseries.operators import evaluate as E
from tidyseries.operators import levels
from tidyseries.operators import nowcast
from tidyseries.operators import reconcile
from tidyseries.operators import reports as R
from tidyseries.operators import rollups as M
from tidyseries.operators import series as S
from tidyseries.plans import backtest as PB
from tidyseries.plans import incremental
from tidyseries.plans import releases
from tidyseries.plans import repair
from tidyseries.plans import roundtrip as PR
from tidyseries.plans import rollups as PM
from tidyseries.plans import tidy as PT
from tidyseries.sources.sinks import export_single_csv, read_exported_csv, write_parquet
from tidyseries.sources.tables import TABLE_NAMES, dealt_out, read_table
from tidyseries.session import materialize, work_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crosstab_lines")


def _dealt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines for jobs that take every cell apart, which one task for a small table would slow down."""
    return dealt_out(_lines(spark, data_dir), "file_id", "line_no")


def _series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_lines")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "death_facts")


# -- profiling ---------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_shape({name: read_table(spark, data_dir, name) for name in TABLE_NAMES})


def crosstab_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.crosstab_inspection(_lines(spark, data_dir))


def head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.head_preview(_lines(spark, data_dir))


def charset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.charset_audit(read_table(spark, data_dir, "export_files"), _lines(spark, data_dir))


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_check(
        *[read_table(spark, data_dir, t) for t in ("file_manifests", "export_files", "crosstab_lines", "series_lines")])


def encoding_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.encoding_damage_report(_facts(spark, data_dir))


# -- crosstab reshape ----------------------------------------------------------

def crosstab_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.crosstab_records(_lines(spark, data_dir))


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.row_ordinal(_lines(spark, data_dir))


def split_header_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_header_body(_lines(spark, data_dir))


def header_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.header_dimension(_lines(spark, data_dir))


def drop_incomplete_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete_headers(_lines(spark, data_dir))


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unpivot_cells(_lines(spark, data_dir))


def attach_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.attach_headers(_lines(spark, data_dir))


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_blank_keys(_lines(spark, data_dir))


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_counts(_lines(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.keep_positive(_lines(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_labels(_lines(spark, data_dir))


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.repair_encoding(_lines(spark, data_dir))


def parse_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_year_labels(_lines(spark, data_dir))


def year_label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.year_label_validation(_lines(spark, data_dir))


def crosstab_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.crosstab_subtotal_check(_lines(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every export, scaled until they agree with the subtotals published beside them."""
    return reconcile.subtotal_reconciliation(_dealt_lines(spark, data_dir))


def crosstab_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.crosstab_quality_report(_dealt_lines(spark, data_dir))


def crosstab_to_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.crosstab_to_tidy(_dealt_lines(spark, data_dir), work_dir(spark, "crosstab_to_tidy"))


def crosstab_to_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reshape without subtotal labels and without columns of an unusable year."""
    return PT.crosstab_to_tidy(_dealt_lines(spark, data_dir), work_dir(spark, "crosstab_to_detail"),
                               on_bad_year="drop", exclude_labels=(C.SUBTOTAL_LABEL,))


def latest_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.latest_release_counts(_lines(spark, data_dir), read_table(spark, data_dir, "export_files"),
                                    work_dir(spark, "latest_release_counts"))


def counts_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files = _lines(spark, data_dir), read_table(spark, data_dir, "export_files")
    return releases.counts_known_on(lines, files, releases.new_years_since(lines, files))


def incremental_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.incremental_rollups(_lines(spark, data_dir), read_table(spark, data_dir, "export_files"),
                                           work_dir(spark, "incremental_rollups"))


def late_registration_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return nowcast.late_registration_nowcast(latest_release_counts(spark, data_dir))


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.repeated_exports(_dealt_lines(spark, data_dir), read_table(spark, data_dir, "export_files"))


def crosstab_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.crosstab_quarantine(_lines(spark, data_dir), work_dir(spark, "crosstab_quarantine"))


def crosstab_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.crosstab_roundtrip(_facts(spark, data_dir))


# -- rollups and reports ---------------------------------------------------------

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)


def monthly_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_by_area(_facts(spark, data_dir))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per area written as a Parquet table and read back from storage."""
    path = write_parquet(M.monthly_by_area(_facts(spark, data_dir)),
                         f"{work_dir(spark, 'parquet_sink')}/monthly_by_area")
    return spark.read.parquet(path)


def trim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trim_labels(_facts(spark, data_dir))


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_number_report(_facts(spark, data_dir))


def monthly_by_area_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_by_area_segment(_facts(spark, data_dir))


def monthly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.monthly_rollups(_facts(spark, data_dir), work_dir(spark, "monthly_rollups"))


def monthly_rollups_without_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_rollups_without_subtotals(_facts(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_trend(_facts(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seasonality(_facts(spark, data_dir))


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_totals(_facts(spark, data_dir))


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.year_range(_facts(spark, data_dir))


def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.chronological_sort(M.monthly_by_area(_facts(spark, data_dir)))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_areas(_facts(spark, data_dir))


def top_areas_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_areas_by_sex(_facts(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_period(M.monthly_by_area(_facts(spark, data_dir)))


def drop_null_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.drop_null_required(M.monthly_by_area(_facts(spark, data_dir)))


def descriptive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.descriptive_reports(_facts(spark, data_dir))


def unknown_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_month_share(_facts(spark, data_dir))


def latest_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_year_coverage(_facts(spark, data_dir))


def yearly_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_trend_by_area(_facts(spark, data_dir))


def seasonality_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seasonality_by_area(_facts(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = M.monthly_by_area(_facts(spark, data_dir))
    out = work_dir(spark, "csv_export")
    path = export_single_csv(monthly, out, "monthly_by_area.csv", PM.monthly_order())
    return read_exported_csv(spark, path, {
        "area": "string", "year": "int", "month": "string", "month_num": "int", "total": "bigint"})


def death_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.death_totals_cube(_facts(spark, data_dir))


def excess_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.excess_deaths(_facts(spark, data_dir))


def damaged_area_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.damaged_area_repair(_facts(spark, data_dir), work_dir(spark, "damaged_area_repair"))


def median_age_at_death(spark: SparkSession, data_dir: str) -> DataFrame:
    return ages.median_age_at_death(_facts(spark, data_dir))


# -- monthly-series files -----------------------------------------------------------

def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.raw_fields(_series_lines(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.csv_scan_inferred(_series_lines(spark, data_dir))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.complete_series(_series_lines(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.typed_series(_series_lines(spark, data_dir))


def select_matching_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_matching_columns(_series_lines(spark, data_dir))


def series_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_reports(_series_lines(spark, data_dir))


def current_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.current_series(_series_lines(spark, data_dir), read_table(spark, data_dir, "export_files"))


# -- backtest -------------------------------------------------------------------------

def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    # The series is bounded by the label sets; storing it once spares every
    # later action (latest year, side checks, means) a pass over the facts.
    series = materialize(B.monthly_series(_facts(spark, data_dir)), "monthly-series")
    return B.temporal_holdout(series)


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tagged(spark, data_dir)


def random_split_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.random_split_fallback(B.monthly_series(_facts(spark, data_dir)))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split-tagged monthly series cut back to the output columns."""
    return B.project_columns(_tagged(spark, data_dir))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.index_categories(_tagged(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.one_hot_encode(_tagged(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.assemble_features(_tagged(spark, data_dir))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = B.checked_sides(_tagged(spark, data_dir))
    model = B.forest_fit(train)
    return spark.createDataFrame(B.forest_trees(model), "tree int, nodes int, depth int")


def _forest_scored(tagged: DataFrame) -> DataFrame:
    train, test = B.checked_sides(tagged)
    return B.forest_predict(B.forest_fit(train), test)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forest_scored(_tagged(spark, data_dir))


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.forest_backtest(_facts(spark, data_dir), work_dir(spark, "forest_backtest")).predictions


def crosstab_to_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.crosstab_to_backtest(_dealt_lines(spark, data_dir), work_dir(spark, "crosstab_to_backtest")).predictions


def series_to_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.series_to_backtest(_series_lines(spark, data_dir), read_table(spark, data_dir, "export_files"),
                                 work_dir(spark, "series_to_backtest")).predictions


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.monthly_forecast(_facts(spark, data_dir), work_dir(spark, "monthly_forecast"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.forecast_intervals(_facts(spark, data_dir), work_dir(spark, "forecast_intervals")).rows


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_shifts(materialize(B.monthly_series(_facts(spark, data_dir)), "monthly-series"))


def _baseline_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline_of(_tagged(spark, data_dir))


def _baseline_of(tagged: DataFrame) -> DataFrame:
    # No side check here: with no test rows the metrics are NULL and n is 0.
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return E.seasonal_mean_baseline(train, test)


def absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.absolute_error(_baseline_scored(spark, data_dir))


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metric_rmse(_baseline_scored(spark, data_dir))


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metric_mae(_baseline_scored(spark, data_dir))


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metric_r2(_baseline_scored(spark, data_dir))


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.backtest_metrics(_baseline_scored(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.actual_vs_predicted(_baseline_scored(spark, data_dir))


def top_error_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_error_areas(_baseline_scored(spark, data_dir))


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sample_predictions(_baseline_scored(spark, data_dir))


def forest_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of the forest's own predictions of the held-out year."""
    return E.backtest_metrics(forest_predict(spark, data_dir))


def baseline_vs_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the seasonal-mean baseline and the forest scored on the held-out year."""
    tagged = _tagged(spark, data_dir)
    return E.compare_models(_baseline_of(tagged), _forest_scored(tagged))


def csv_export_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _baseline_scored(spark, data_dir)
    out = work_dir(spark, "csv_export_replace")
    path = export_single_csv(scored, out, "predictions.csv", PB.prediction_order(), replace=True)
    back = read_exported_csv(spark, path, {
        "area": "string", "year": "int", "month": "string", "month_num": "int",
        "total": "double", "prediction": "double"})
    return back.withColumn("line_no", F.col("line_no").cast("int"))


# -- streaming ------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def streaming_crosstab_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidyseries.streaming.crosstab import streaming_crosstab_ingest as run
    checkpoint, out = _stream_dirs(spark, "streaming_crosstab_ingest")
    return run(spark, f"{data_dir.rstrip('/')}/crosstab_lines.parquet",
               read_table(spark, data_dir, "file_manifests"), checkpoint, out, closing=True)


def streaming_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidyseries.streaming.rollups import streaming_monthly_rollup as run
    checkpoint, out = _stream_dirs(spark, "streaming_monthly_rollup")
    return run(spark, f"{data_dir.rstrip('/')}/death_facts.parquet", checkpoint, out)


def streaming_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidyseries.streaming.series import streaming_series_load as run
    checkpoint, out = _stream_dirs(spark, "streaming_series_load")
    return run(spark, f"{data_dir.rstrip('/')}/series_lines.parquet", checkpoint, out)


def streaming_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidyseries.streaming.rollups import streaming_top_areas as run
    checkpoint, out = _stream_dirs(spark, "streaming_top_areas")
    return run(spark, f"{data_dir.rstrip('/')}/death_facts.parquet", checkpoint, out)


def approx_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidyseries.operators.heavy_hitters import approx_top_areas as run
    return run(_facts(spark, data_dir))
