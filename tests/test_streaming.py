import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskspark.plans import features


def _split_table(src_folder, table, dest, parts):
    """Writes `table` as `parts` files in file order, like appended deliveries."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return files


def _assert_equal_rollups(a, b):
    cols = [c for c in b.columns if c != "SK_ID_CURR"]
    assert a.count() == b.count()
    j = a.alias("a").join(b.alias("b"), "SK_ID_CURR")
    assert j.count() == b.count()
    bad = j.filter(" OR ".join(f"abs(a.{c} - b.{c}) > 1e-9 * (1 + abs(b.{c}))" for c in cols)).count()
    assert bad == 0


def test_refreshed_feature_table_equals_batch_table(spark, odd, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for table in ("application_train", "bureau_balance", "application_test", "applicant_scenarios"):
        os.symlink(os.path.join(odd, f"{table}.parquet"), folder / f"{table}.parquet")
    for table in ("bureau", "previous_application", "installments_payments", "credit_card_balance"):
        _split_table(odd, table, str(folder / table), 2)
    from riskspark.operators.layout import pack_maps

    fits = features.fit_fill_values(spark, odd)
    from riskspark.streaming.feature_refresh import refresh_feature_table

    streamed = refresh_feature_table(spark, str(folder), str(tmp_path / "out"), fits, files_per_batch=1)
    batch = features.feature_table(spark, odd, fits=fits)
    assert streamed.count() == batch.count()
    numeric = [c for c, t in batch.dtypes if t in ("bigint", "double") and c != "SK_ID_CURR"]
    a = streamed.groupBy("SK_ID_CURR").agg(*[F.sum(c).alias(c) for c in numeric])
    b = batch.groupBy("SK_ID_CURR").agg(*[F.sum(c).alias(c) for c in numeric])
    j = a.alias("a").join(b.alias("b"), "SK_ID_CURR")
    bad = j.filter(" OR ".join(f"abs(a.{c} - b.{c}) > 1e-9 * (1 + abs(b.{c}))" for c in numeric)).count()
    assert bad == 0 and j.count() == b.count()
    assert pack_maps(streamed).count() == batch.count()
