import pyarrow.parquet as pq
from pyspark.sql import functions as F

from regnet.sinks import writers


def test_row_groups_of_wide_rows_are_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "DENSE_VALUES", 1000)
    wide = spark.range(0, 100, 1, 1).select("id", F.array_repeat(F.lit(0.0), 50).alias("cnts"))
    back = writers.materialize(wide, f"{scratch}/rows", values_per_row=50)
    assert back.count() == 100
    (file,) = [f.removeprefix("file://") for f in back.inputFiles()]
    about = pq.ParquetFile(file).metadata
    assert max(about.row_group(i).num_rows for i in range(about.num_row_groups)) <= 1000 // 50
