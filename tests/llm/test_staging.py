import os

import pytest

from regnet.llm import line_dedup, near_duplicates
from regnet.sinks.writers import default_run_dir


@pytest.mark.parametrize("step", [line_dedup.without_repeated_lines, near_duplicates.without_near_duplicates])
def test_one_table_is_left_of_a_step(spark, step):
    runs = os.path.dirname(default_run_dir(spark, "any")).removeprefix("file:")
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    # made up for this test
    rows = [(i, f"the same long line for two documents {'abcdefgh'[i // 2] * 9}\nno {'xyzuvwst'[i] * 20}") for i in range(8)]
    result = step(spark.createDataFrame(rows, "doc_id long, text string"))
    assert result.count() == 8
    assert len(set(os.listdir(runs)) - before) == 1
