"""Jobs that clean the credit tables and build the applicant feature table.

Each public function takes a session and a data folder and returns a
DataFrame; jobs that persist results take an output path too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.catalogue import tag_groups
from riskspark.operators import rollups
from riskspark.operators.cleaning import CleaningFit, apply_cleaning, clean_table, fit_cleaning
from riskspark.operators.feature_table import build_features, check_spine
from riskspark.operators.layout import pack_maps
from riskspark.session import work_path
from riskspark.sources.schemas import DATASET_TABLES, HISTORY_TABLES
from riskspark.sources.tables import dataset_sizes, folder_version, load_dataset, load_table, path_exists

FITTED_TABLES = ("application_train", "previous_application")

# Feature tables already written in this session, by (application id, files of the data folder, spine).
_WRITTEN: dict[tuple, str] = {}


# Fill values already fitted in this session, by (application id, files of the data folder, table, approximate).
_FITS: dict[tuple, CleaningFit] = {}


def table_fit(spark: SparkSession, folder: str, table: str, approximate: bool = False) -> CleaningFit:
    """The fill values of `table` in `folder`, fitted once per session over all of its rows."""
    key = (spark.sparkContext.applicationId, folder_version(spark, folder), table, approximate)
    if key not in _FITS:
        _FITS[key] = fit_cleaning(table, load_table(spark, folder, table), approximate)
    return _FITS[key]


def cleaned(spark: SparkSession, folder: str, table: str, fit: CleaningFit | None = None) -> DataFrame:
    """`table` of `folder` cleaned by its preset; tables with median fills use the session's fitted values."""
    if fit is None and table in FITTED_TABLES:
        fit = table_fit(spark, folder, table)
    return clean_table(table, load_table(spark, folder, table), fit)


def fit_fill_values(spark: SparkSession, folder: str, approximate: bool = False) -> dict[str, CleaningFit]:
    """Median fill values of applications and earlier applications, fitted over all rows."""
    return {t: table_fit(spark, folder, t, approximate) for t in FITTED_TABLES}


def imputation_medians(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    """One row per median-filled column: table_name, column_name, median, fill_value."""
    fits = fit_fill_values(spark, folder, approximate)
    frames = [fit.to_frame(spark) for fit in fits.values()]
    return frames[0].unionByName(frames[1])


def approx_imputation_medians(spark: SparkSession, folder: str) -> DataFrame:
    """As `imputation_medians`, from one sketch pass (rank error at most n / 10,000)."""
    return imputation_medians(spark, folder, approximate=True)


def cleaned_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned application_train packed as counts, amounts and texts maps."""
    return pack_maps(cleaned(spark, folder, "application_train"))


def cleaned_bureau(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "bureau")


def cleaned_bureau_balance(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "bureau_balance")


def cleaned_previous_applications(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "previous_application")


def cleaned_installments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "installments_payments")


def cleaned_card_months(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "credit_card_balance")


def load_dataset_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each of the six tables as delivered."""
    return dataset_sizes(spark, folder)


def clean_dataset_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the six tables, write each as Parquet under `output` and report rows in and out."""
    output = output or work_path(spark, "cleaned")
    data = load_dataset(spark, folder)
    counts = []
    for name, df in data.items():
        cleaned_df = clean_table(name, df)
        cleaned_df.write.mode("overwrite").parquet(f"{output}/{name}")
        rows_in = df.count()
        rows_out = spark.read.parquet(f"{output}/{name}").count()
        counts.append((name, rows_in, rows_out))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


def bureau_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.bureau_features(cleaned(spark, folder, "bureau"))


def previous_application_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.previous_application_features(cleaned(spark, folder, "previous_application"))


def installments_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.installments_features(cleaned(spark, folder, "installments_payments"))


def credit_card_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.credit_card_features(cleaned(spark, folder, "credit_card_balance"))


def installment_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = rollups.installment_measures(cleaned(spark, folder, "installments_payments"))
    return m.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "payment_ratio", "days_late", "is_late")


def card_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = rollups.card_measures(cleaned(spark, folder, "credit_card_balance"))
    return m.select(
        "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "balance_utilization", "payment_ratio", "total_drawings",
        "spending_ratio",
    )


def cleaned_histories(spark: SparkSession, folder: str, fits: dict[str, CleaningFit] | None = None,
                      tables: tuple[str, ...] = HISTORY_TABLES + ("bureau_balance",)) -> dict[str, DataFrame]:
    """Cleaned history tables present in `folder` (absent ones are left out)."""
    fits = fits or {}
    out = {}
    for t in tables:
        df = load_table(spark, folder, t, required=False)
        if df is not None:
            out[t] = clean_table(t, df, fits.get(t))
    return out


def feature_table(spark: SparkSession, folder: str, spine: str = "application_train",
                  fits: dict[str, CleaningFit] | None = None, require_all: bool = True) -> DataFrame:
    """The wide feature table, not yet written (a lazy plan).

    `fits` supplies fitted fill values; when the spine is application_test its
    applications are cleaned with application_train's fill values.
    """
    if require_all:
        load_dataset(spark, folder, DATASET_TABLES)
    fits = dict(fits or fit_fill_values(spark, folder))
    apps_raw = load_table(spark, folder, spine)
    check_spine(apps_raw)
    app_fit = fits.get("application_train") or table_fit(spark, folder, "application_train")
    apps = apply_cleaning(spine, apps_raw, app_fit)
    histories = cleaned_histories(spark, folder, fits)
    return build_features({spine: apps, **histories}, spine=spine)


def write_feature_table(spark: SparkSession, folder: str, output: str, spine: str = "application_train",
                        fits: dict[str, CleaningFit] | None = None) -> DataFrame:
    """Build and write the feature table to `output` (replacing any partial earlier output); return it read back."""
    feature_table(spark, folder, spine, fits).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def feature_table_written(spark: SparkSession, folder: str, spine: str = "application_train") -> DataFrame:
    """The feature table of `folder`, written once per session under the shared work folder and read back."""
    key = (spark.sparkContext.applicationId, folder_version(spark, folder), spine)
    path = _WRITTEN.get(key)
    if path is None or not path_exists(spark, f"{path}/_SUCCESS"):
        path = work_path(spark, f"features_{spine}")
        write_feature_table(spark, folder, path, spine)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table of application_train packed as counts, amounts and texts maps."""
    return pack_maps(feature_table_written(spark, folder))


def build_scoring_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table of application_test, cleaned with application_train's fill values."""
    return pack_maps(feature_table_written(spark, folder, spine="application_test"))


def feature_catalogue_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature-table column but key and label with its catalogue group, or unknown."""
    ft = feature_table_written(spark, folder)
    names = [(c,) for c in ft.columns if c not in ("SK_ID_CURR", "TARGET")]
    tagged = tag_groups(spark.createDataFrame(names, "feature string"))
    return tagged.select("feature", "feature_group", (F.col("feature_group") != "unknown").alias("in_catalogue"))


def feature_table_missing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table from applications and bureau credits only; absent histories give catalogued constants."""
    apps = cleaned(spark, folder, "application_train")
    check_spine(apps)
    bureau = cleaned(spark, folder, "bureau")
    return pack_maps(build_features({"application_train": apps, "bureau": bureau}))


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per history table: applicants, how many have history there, and the history rows they own."""
    apps = load_table(spark, folder, "application_train").select("SK_ID_CURR").distinct()
    parts = []
    for table in HISTORY_TABLES:
        per_applicant = load_table(spark, folder, table).groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("n"))
        joined = apps.join(per_applicant, "SK_ID_CURR", "left")
        parts.append(joined.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("applicants"),
            F.count("n").alias("with_history"),
            F.count_if(F.col("n").isNull()).alias("without_history"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("history_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_history(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose parent key is absent: unknown applicants, bureau credits and earlier loans."""
    t = {name: load_table(spark, folder, name) for name in (
        "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
        "installments_payments", "credit_card_balance")}
    applicants = t["application_train"].select("SK_ID_CURR").unionByName(t["application_test"].select("SK_ID_CURR"))
    links = [
        ("bureau", "SK_ID_CURR", applicants),
        ("previous_application", "SK_ID_CURR", applicants),
        ("installments_payments", "SK_ID_PREV", t["previous_application"].select("SK_ID_PREV")),
        ("credit_card_balance", "SK_ID_PREV", t["previous_application"].select("SK_ID_PREV")),
        ("bureau_balance", "SK_ID_BUREAU", t["bureau"].select("SK_ID_BUREAU")),
    ]
    parts = []
    for table, key, parent in links:
        # Count rows per key first, so a hot key is one row before the join to its parent.
        per_key = t[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        marked = parent.distinct().withColumn("_has_parent", F.lit(True))
        joined = per_key.join(marked, key, "left")
        orphan = F.col("_has_parent").isNull()
        parts.append(joined.agg(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("parent_key"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
