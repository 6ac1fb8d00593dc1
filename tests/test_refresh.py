"""The nightly refresh: its tables equal those over the cleaned inputs, and a second run changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from starmart.plans import refresh
from starmart.plans.publish import collapse_copies
from starmart.sources import landed_csv, read_table
from starmart.sources.schemas import FACT_BUSINESS_COLUMNS


def test_only_changed_arrivals_are_looked_up(spark, sf0001, scratch, monkeypatch):
    folder, root = f"{scratch}/landed", f"{scratch}/root"
    lines = read_table(spark, sf0001, "fact_sales")
    read_table(spark, sf0001, "landed_sales_csv").write.parquet(f"{folder}/landed_sales_csv.parquet")
    late = F.pmod(F.xxhash64("order_number"), F.lit(7)) == 0
    last = lines.agg(F.max(F.to_date("loaded_at"))).first()[0]
    lines.where(~late & (F.to_date("loaded_at") < last)).write.parquet(f"{folder}/fact_sales.parquet")
    refresh.load_order_lines(spark, folder, root)

    looked_up, merge = [], refresh.merge_new_lines
    monkeypatch.setattr(refresh, "merge_new_lines", lambda batch, target: (looked_up.append(batch.count()), merge(batch, target)))
    refresh.load_order_lines(spark, folder, root)
    assert looked_up == []

    lines.where(F.to_date("loaded_at") == last).write.mode("append").parquet(f"{folder}/fact_sales.parquet")
    refresh.load_order_lines(spark, folder, root)
    assert looked_up == [lines.where(F.to_date("loaded_at") == last).count()]

    # lines of earlier load days that land after the table has them
    lines.where(late & (F.to_date("loaded_at") < last)).write.mode("append").parquet(f"{folder}/fact_sales.parquet")
    got = refresh.load_order_lines(spark, folder, root)
    exported = landed_csv.ingest_landed_sales_csv(read_table(spark, folder, "landed_sales_csv")).drop("file_name", "line_number")
    want = collapse_copies(lines.unionByName(exported, allowMissingColumns=True))
    assert got.select(*FACT_BUSINESS_COLUMNS).exceptAll(want.select(*FACT_BUSINESS_COLUMNS)).isEmpty() and got.count() == want.count()
