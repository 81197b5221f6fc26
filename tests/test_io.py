import glob
import os

import pytest
from pyspark.sql import functions as F
from regnet.sinks import writers


def lines_of(folder):
    """All lines of a text output, part files in name order."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as text:
            lines += text.read().splitlines()
    return lines


def test_interrupted_steps_are_not_taken_for_complete(spark, scratch):
    folder, calls = f"{scratch}/step", []

    def write(value, fail=False):
        def run():
            calls.append(value)
            for name in ("first", "second"):
                spark.range(value).write.mode("overwrite").parquet(f"{folder}/{name}")
                if fail:
                    raise RuntimeError("lost")
        return run

    assert writers.run_step(spark, folder, {"n": 1}, write(1))
    assert not writers.run_step(spark, folder, {"n": 1}, write(2))
    with pytest.raises(ValueError, match=r"other options \(n\)"):
        writers.run_step(spark, folder, {"n": 2}, write(2))
    with pytest.raises(RuntimeError):
        writers.run_step(spark, folder, {"n": 2}, write(3, fail=True), overwrite=True)
    # both outputs have their marker now, but from two different runs
    assert writers.all_outputs_exist(spark, [f"{folder}/first", f"{folder}/second"])
    assert writers.run_step(spark, folder, {"n": 2}, write(4))
    assert calls == [1, 3, 4] and spark.read.parquet(f"{folder}/second").count() == 4


def test_files_digest_follows_the_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/table")
    before = writers.files_digest(spark, [f"{scratch}/table"])
    assert writers.files_digest(spark, [f"{scratch}/table"]) == before
    spark.range(3).write.mode("overwrite").parquet(f"{scratch}/table")
    assert writers.files_digest(spark, [f"{scratch}/table"]) != before
