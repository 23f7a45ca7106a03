"""A stored feature table that follows additions, corrections and withdrawals of history.

History is kept per table as a log of deliveries. A delivery names the keys that it changes and brings all of
their present rows, or none for a withdrawn key; a row is current while no later delivery names its key. Rows
lie in buckets of applicants, beside an index of the applicants that own each key. So a refresh finds whose history
has changed, reads the history of their buckets alone, rolls those applicants up again and
replaces their features. Other applicants keep what is stored, except where fill values fitted on
a whole table have changed: its features are then rolled up again for everyone.

Every delivery has a number and writes under it, so one that was cut off can be applied again with the same outcome.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.cleaning import CleaningFit, apply_cleaning, fit_cleaning
from riskspark.operators.feature_table import KEY, ROLLUPS, build_features

HISTORY_KEYS = {"bureau": "SK_ID_BUREAU", "previous_application": "SK_ID_PREV", "installments_payments": "SK_ID_PREV", "credit_card_balance": "SK_ID_PREV"}
FITTED = ("previous_application",)
BUCKETS = 64
_FILES_PER_BUCKET = 4  # at most, so that an applicant with much history is written by several tasks


class HistoryStore:
    """The history log, fill values and feature tables under one folder of shared storage."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    # ---- writing ------------------------------------------------------------

    def create(self, applications: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
        """Stores the first state and its feature table, as delivery 0. `applications` are cleaned already."""
        fits = {t: fit_cleaning(t, histories[t]) for t in FITTED}
        for table, rows in histories.items():
            self._append(table, 0, rows, rows.select(HISTORY_KEYS[table]).distinct())
        cleaned = {t: apply_cleaning(t, rows, fits.get(t)) for t, rows in histories.items()}
        return self._write_features(0, build_features({"application_train": applications, **cleaned}), fits)

    def refresh(self, delivery: int, changes: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
        """Applies delivery number `delivery` to the state before it and returns the new feature table.

        `changes` has, per table, the changed keys and all their present rows.
        """
        features, fits = self.features(delivery - 1), self._fits(delivery - 1)
        for table, (keys, rows) in changes.items():
            key = HISTORY_KEYS[table]
            touched = (self._owners(table, delivery - 1).join(keys.select(key).distinct(), key, "left_semi").select(KEY)
                       .union(rows.select(KEY)).distinct())
            self._append(table, delivery, rows, keys.select(key).distinct())
            if table in FITTED:
                everything = self._current(table, delivery)
                new = fit_cleaning(table, everything)
                if new.to_json() != fits[table].to_json():
                    fits[table], touched = new, touched.union(self._owners(table, delivery).select(KEY)).distinct()
            touched_path = f"{self.path}/{table}/touched/delivery={delivery}"
            touched.write.mode("overwrite").parquet(touched_path)
            features = self._replaced(features, table, self.spark.read.parquet(touched_path), delivery, fits.get(table))
        return self._write_features(delivery, features, fits)

    def _append(self, table: str, delivery: int, rows: DataFrame, keys: DataFrame) -> None:
        key = HISTORY_KEYS[table]
        placed = rows.withColumn("bucket", self._bucket())
        placed = placed.repartition("bucket", F.pmod(F.xxhash64(key), F.lit(_FILES_PER_BUCKET)))
        placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{table}/rows/delivery={delivery}")
        rows.select(key, KEY).distinct().write.mode("overwrite").parquet(f"{self.path}/{table}/owners/delivery={delivery}")
        keys.write.mode("overwrite").parquet(f"{self.path}/{table}/keys/delivery={delivery}")

    def _write_features(self, delivery: int, features: DataFrame, fits: dict[str, CleaningFit]) -> DataFrame:
        state = json.dumps({t: json.loads(fit.to_json()) for t, fit in fits.items()})
        self.spark.createDataFrame([(state,)], "fits string").coalesce(1).write.mode("overwrite").text(f"{self.path}/fits/delivery={delivery}")
        features.write.mode("overwrite").parquet(f"{self.path}/features/delivery={delivery}")
        return self.features(delivery)

    # ---- reading ------------------------------------------------------------

    def features(self, delivery: int) -> DataFrame:
        """The feature table as of a delivery."""
        return self.spark.read.parquet(f"{self.path}/features/delivery={delivery}")

    def _fits(self, delivery: int) -> dict[str, CleaningFit]:
        stored = json.loads(self.spark.read.text(f"{self.path}/fits/delivery={delivery}").first()["value"])
        return {t: CleaningFit(f["table"], f["medians"], f["fills"]) for t, f in stored.items()}

    def _bucket(self):
        return F.pmod(F.xxhash64(KEY), F.lit(self.buckets)).cast("int")

    def _logged(self, table: str, kind: str, delivery: int) -> DataFrame:
        """What deliveries up to `delivery` wrote, with their number."""
        folder = f"{self.path}/{table}/{kind}/delivery="
        schema = self.spark.read.parquet(f"{folder}0").schema  # a delivery without rows leaves no file that tells its columns
        parts = [self.spark.read.schema(schema).parquet(f"{folder}{d}").withColumn("delivery", F.lit(d)) for d in range(delivery + 1)]
        return reduce(DataFrame.unionByName, parts)

    def _up_to_date(self, rows: DataFrame, table: str, delivery: int) -> DataFrame:
        """Those logged rows whose key no later delivery names."""
        key = HISTORY_KEYS[table]
        newest = (self._logged(table, "keys", delivery).where("delivery > 0").groupBy(key).agg(F.max("delivery").alias("newest")))
        return rows.join(newest, key, "left").where("newest IS NULL OR delivery = newest").drop("newest", "delivery")

    def _owners(self, table: str, delivery: int) -> DataFrame:
        return self._up_to_date(self._logged(table, "owners", delivery), table, delivery)

    def _current(self, table: str, delivery: int, buckets: list[int] | None = None) -> DataFrame:
        rows = self._logged(table, "rows", delivery)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return self._up_to_date(rows, table, delivery).drop("bucket")

    def _replaced(self, features: DataFrame, table: str, touched: DataFrame, delivery: int, fit: CleaningFit | None) -> DataFrame:
        """`features` with the columns of `table` rolled up again for the `touched` applicants; without history they are 0."""
        buckets = [r["bucket"] for r in touched.select(self._bucket().alias("bucket")).distinct().collect()]
        rows = self._current(table, delivery, buckets).join(touched, KEY, "left_semi")
        rolled = ROLLUPS[table](apply_cleaning(table, rows, fit))
        names = [c for c in rolled.columns if c != KEY]
        fresh = touched.join(rolled, KEY, "left").select(KEY, F.struct(*(F.coalesce(c, F.lit(0).cast(dict(rolled.dtypes)[c])).alias(c) for c in names)).alias("_fresh"))
        joined = features.join(fresh, KEY, "left")
        return joined.select(*(F.when(F.col("_fresh").isNotNull(), F.col(f"_fresh.{c}")).otherwise(F.col(c)).alias(c) if c in names else F.col(c)
                               for c in features.columns))
