"""Loading, publishing and streaming on small tables that the tests write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions import checks
from bazaar.plans import jobs
from bazaar.sources import ingest, publish
from bazaar.tables import read_table


def test_exported_rows_read_back_unchanged(spark, tmp_path):
    time = dt.datetime(2022, 3, 4, 5, 6, 7, 891011)
    rows = [(1, "  padded, text ", time), (2, None, None)]
    frame = spark.createDataFrame(rows, "id int, name string, at timestamp_ntz")
    assert publish.export_csv(frame, str(tmp_path), "result") == 2
    back = publish.load_result(spark, str(tmp_path), "result", frame.schema)
    assert sorted(map(tuple, back.collect())) == rows


@pytest.mark.parametrize("schema,value", [("id string", "a"), ("n double", 1.5)])
def test_exported_nulls_of_a_single_column_read_back(spark, tmp_path, schema, value):
    rows = [(value,), (None,), (None,)]
    assert publish.export_csv(spark.createDataFrame(rows, schema), str(tmp_path), "result") == 3
    assert sorted(map(tuple, publish.load_result(spark, str(tmp_path), "result", schema).collect()), key=str) == sorted(rows, key=str)


def test_csv_columns_in_another_order_fail(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_zip_code_prefix,seller_state,seller_city\na,1,SP,santos\n")
    with pytest.raises(Exception, match="(?i)header"):
        ingest.read_raw(spark, str(tmp_path), "sellers", "csv").collect()


def test_missing_parquet_column_fails(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "seller_id string, seller_zip_code_prefix int").write.parquet(str(tmp_path / "sellers.parquet"))
    with pytest.raises(ValueError, match="seller_city"):
        read_table(spark, str(tmp_path), "sellers")


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    schema = schemas.ORDER_PAYMENTS
    rows = [("o", k, "card" if k % 3 else "voucher", 1, None) for k in range(12)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "order_payments.parquet"))
    streamed = jobs.stream_payments_distribution(spark, str(tmp_path), str(tmp_path / "sink"))
    assert sorted(tuple(r)[:2] for r in streamed.collect()) == [("card", 8), ("voucher", 4)]
    with pytest.raises(FileNotFoundError):
        jobs.stream_orders_per_month(spark, str(tmp_path), str(tmp_path / "other"))


def test_pattern_covers_the_whole_value(spark):
    frame = spark.createDataFrame([("SP",), ("SP\n",), ("xSP",), (None,)], "state string")
    report = checks.evaluate(frame, [checks.pattern("state", "[A-Z]{2}")])
    assert report.select(F.col("observed").cast("int")).first()[0] == 3
