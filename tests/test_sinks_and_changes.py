"""Sinks (Parquet versions, CSV exports, chunked CSV)."""

from __future__ import annotations

from pyspark.sql import functions as F

from bomwise.sources.sinks import (BYTE_ORDER_MARK, append_rows, current_version, export_chunks, export_csv,
                                   read_csv_export, read_current, replace_table, write_table)


def test_append_and_replace_tables(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    append_rows(spark.range(3, 5), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]
    table = str(tmp_path / "replaced")
    first = replace_table(spark.range(10, 12), table)
    assert sorted(r.id for r in read_current(spark, table).collect()) == [10, 11]
    second = replace_table(spark.range(20, 21), table)
    assert current_version(spark, table) == second != first
    assert [r.id for r in read_current(spark, table).collect()] == [20]


def test_csv_export_has_a_byte_order_mark_and_labels(spark, tmp_path):
    df = spark.createDataFrame([("P1", 3), ("P2", 0)], "pn string, total_order_qty bigint")
    path = export_csv(df, str(tmp_path / "r1.csv"), {"total_order_qty": "총 주문 수량"}, byte_order_mark=True)
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "r1.csv").glob("part-*.csv")))
    assert raw.startswith(BYTE_ORDER_MARK.encode("utf-8") + "pn,총 주문 수량".encode("utf-8"))
    back = read_csv_export(spark, path)
    assert back.columns == ["pn", "총 주문 수량"]
    assert sorted((r[0], r[1]) for r in back.collect()) == [("P1", "3"), ("P2", "0")]


def test_chunked_export_keeps_every_row_in_files_of_at_most_500(spark, tmp_path):
    df = spark.range(0, 1234).select(F.col("id").alias(" key "), (F.col("id") * 2).alias("val")).repartition(3)
    counts = export_chunks(df, str(tmp_path / "chunks"), rows=500).collect()
    assert all(1 <= r.rows <= 500 for r in counts)
    assert sum(r.rows for r in counts) == 1234
    back = spark.read.option("header", True).csv(str(tmp_path / "chunks"))
    assert back.columns == ["key", "val"]
    assert sorted(int(r.key) for r in back.collect()) == list(range(1234))
