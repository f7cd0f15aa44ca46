"""Table lookup, approximate roll-ups and written outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnwise.plans import telco
from churnwise.sources.tables import SUBSCRIBER_LABELS, find_table, read_table


def test_event_reader_maps_old_counter_name(spark, tmp_path):
    from churnwise.sources.tables import read_events

    path = str(tmp_path / "logs.parquet")
    spark.createDataFrame([("a", 20170101, 3, 1.5)], "msno string, date bigint, num_uniq int, total_secs double").write.parquet(path)
    df = read_events(spark, path, ["msno", "num_unq"])
    assert df.columns == ["msno", "num_unq"] and df.first()["num_unq"] == 3
    with pytest.raises(ValueError, match="num_985"):
        read_events(spark, path, ["msno", "num_985"])


def test_label_file_found_in_subfolder(spark, tmp_path):
    nested = tmp_path / "kaggle" / "data"
    os.makedirs(nested)
    spark.createDataFrame([("a", 1)], SUBSCRIBER_LABELS).write.parquet(str(nested / "subscriber_labels_v2.parquet"))
    assert find_table(spark, str(tmp_path), "subscriber_labels") is None
    assert find_table(spark, str(tmp_path), "subscriber_labels", search_subfolders=True).endswith("subscriber_labels_v2.parquet")


def test_readers_take_what_the_table_holds(spark, tmp_path, sf0001):
    customers = read_table(spark, sf0001, "telco_customers")
    folder = str(tmp_path)
    changed = customers.drop("Contract").withColumnRenamed("tenure", " tenure ").withColumn("Region", F.lit("north"))
    changed.repartition(3).write.parquet(f"{folder}/telco_customers.parquet")
    loaded = telco.customer_load(spark, folder)
    assert "Region" in loaded.columns and "Contract" not in loaded.columns
    assert loaded.agg(F.sum("tenure")).first() == customers.agg(F.sum("tenure")).first()
    assert {"Region", "tenure"} <= {r.column_name for r in telco.feature_roles(spark, folder).collect()}
    with pytest.raises(ValueError, match="Contract"):
        telco.batch_scoring(spark, folder)
