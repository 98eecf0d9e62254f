"""Tests for row numbering within groups that span multiple tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tagtide.operators.ranking import number_rows
from tagtide.session import default_settings
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.mark.parametrize("group", [["name"], []])
def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(
    spark, any_plan, group
):
    rng = Random(1)
    names = rng.choices(["dominant", "small", "", None], [70, 10, 5, 15], k=3000)
    rows = [
        (name, rng.choice([1, 1, 1, 2, None]), number)
        for number, name in enumerate(names)
    ]
    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        key = row[0] if group else "everything"
        group_counts[key] += 1
        expected.append((*row, group_counts[key]))

    df = make_df(spark, rows, "name string, score int, number long")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, group, [F.desc_nulls_last("score"), "number"])
    assert len(numbered_df.inputFiles()) > 4
    assert_rows(numbered_df, expected)
