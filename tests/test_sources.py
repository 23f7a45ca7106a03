import os

import pytest

from riskspark.sources.tables import dataset_sizes, load_dataset, load_table


def test_missing_tables_are_named_together(spark, tmp_path, odd):
    for table in ("application_train", "bureau", "bureau_balance", "previous_application"):
        os.symlink(os.path.join(odd, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    with pytest.raises(FileNotFoundError) as err:
        load_dataset(spark, str(tmp_path))
    assert "installments_payments" in str(err.value) and "credit_card_balance" in str(err.value)
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, str(tmp_path / "absent"))


def test_csv_is_read_by_header_with_na_tokens_and_casts(spark, tmp_path):
    # Column order differs from the declared schema on purpose; values are made up for the test.
    (tmp_path / "bureau.csv").write_text(
        "SK_ID_BUREAU,SK_ID_CURR,AMT_CREDIT_SUM,CREDIT_ACTIVE,EXTRA\n"
        "10,1,100.5,Active,x\n"
        "11,1,NA,,y\n"
        "12,2,abc,Closed,\n")
    df = load_table(spark, str(tmp_path), "bureau")
    rows = {r["SK_ID_BUREAU"]: r for r in df.collect()}
    assert dict(df.dtypes)["AMT_CREDIT_SUM"] == "double" and dict(df.dtypes)["SK_ID_CURR"] == "bigint"
    assert rows[10]["AMT_CREDIT_SUM"] == 100.5 and rows[11]["AMT_CREDIT_SUM"] is None
    assert rows[11]["CREDIT_ACTIVE"] is None and rows[12]["AMT_CREDIT_SUM"] is None
    assert rows[10]["EXTRA"] == "x"


def test_zero_byte_file_is_an_empty_table(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("")
    df = load_table(spark, str(tmp_path), "bureau_balance")
    assert df.count() == 0 and df.columns == ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"]


def test_sizes_count_rows_as_delivered(spark, odd):
    import pyarrow.parquet as pq

    sizes = {r["table_name"]: (r["row_count"], r["column_count"]) for r in dataset_sizes(spark, odd).collect()}
    meta = pq.ParquetFile(os.path.join(odd, "bureau.parquet")).metadata
    assert sizes["bureau"] == (meta.num_rows, meta.num_columns)
    assert len(sizes) == 6


@pytest.mark.parametrize("end", [b"\n", b"\r\n"])
def test_quoted_fields_keep_line_breaks_and_white_space(spark, tmp_path, end):
    # Made-up rows: breaks, quotes and commas inside quotes, padded text, a short line and tokens in other spellings.
    (tmp_path / "bureau.csv").write_bytes(
        b'SK_ID_BUREAU,SK_ID_CURR,CREDIT_ACTIVE,CREDIT_TYPE\n'
        b'9007199254740993,1,"two\r\nlines, ""quoted""", NA \n'
        b'11,2.9,<NA>,n/a\n'
        b'12,3\n'.replace(b"\n", end).replace(b"\r\r", b"\r"))
    rows = {r["SK_ID_BUREAU"]: tuple(r)[1:] for r in load_table(spark, str(tmp_path), "bureau").collect()}
    assert rows == {9007199254740993: (1, ('two\r\n' if end == b"\n" else "two\n") + 'lines, "quoted"', " NA "), 11: (2, None, None), 12: (3, None, None)}


@pytest.mark.parametrize("line, message", [("1,2,3\n", "more fields than the header"), ('1,"2\n3,4\n', "never closes"), ('1,"a\nb",\n', "more fields")])
def test_broken_files_are_named(spark, tmp_path, line, message):
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n1,C\n" + line)
    with pytest.raises(Exception, match=message) as failure:
        load_table(spark, str(tmp_path), "bureau_balance").count()
    assert "bureau_balance.csv" in str(failure.value)


def test_import_writes_typed_tables_and_reports_columns(spark, tmp_path):
    from riskspark.plans.imports import import_csv_dataset

    with pytest.raises(FileNotFoundError, match="bureau, bureau_balance"):
        (tmp_path / "application_train.csv").write_text("SK_ID_CURR,TARGET\n1,0\n")
        import_csv_dataset(spark, str(tmp_path))
    for table in ("bureau", "previous_application", "installments_payments", "credit_card_balance"):
        (tmp_path / f"{table}.csv").write_text("")
    (tmp_path / "bureau_balance.csv").write_text("STATUS,SK_ID_BUREAU,MONTHS_BALANCE\nC,5,-1\nC,5,\n ,7,-3.5\n")
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_csv_dataset(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found["bureau_balance", "SK_ID_BUREAU"] == (3, 0, 2, 17.0) and found["bureau_balance", "MONTHS_BALANCE"] == (3, 1, 2, -4.0)
    assert found["bureau_balance", "STATUS"] == (3, 0, 2, None) and found["bureau", "SK_ID_CURR"] == (0, 0, 0, None)
    assert dict(spark.read.parquet(str(tmp_path / "out" / "bureau_balance.parquet")).dtypes)["MONTHS_BALANCE"] == "bigint"


def test_imported_numbers_are_counted_as_numbers(spark, capsys):
    from riskspark.plans.imports import column_totals

    rows = [(2**60, 0.0, "a"), (2**60 + 1, -0.0, "a"), (2**60 + 1, float("nan"), None), (None, 1.5, "")]
    report = column_totals(spark.createDataFrame(rows, "k long, v double, t string"), "made_up")
    report.explain()
    assert "as string)" not in capsys.readouterr().out
    found = {r["column_name"]: tuple(r)[2:] for r in report.collect()}
    assert found == {"k": (4, 1, 2, 3.0 * 2**60), "v": (4, 1, 2, 1.5), "t": (4, 1, 2, None)}
