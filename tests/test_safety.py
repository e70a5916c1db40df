"""Strict reads, reruns and walks in the cases that are easily missed."""

import pytest
from conftest import lines_df
from pyspark.errors import PySparkException
from followrank.sources.edge_text import edges_from_table, read_edge_list


@pytest.mark.parametrize("use", [lambda d: d.count(), lambda d: d.select("dst").collect(), lambda d: d.collect()])
def test_strict_reads_fail_whatever_is_asked_of_them(spark, use):
    with pytest.raises(PySparkException, match=r"part-0\.txt:2"):
        use(read_edge_list(lines_df(spark, ["1 2", "oops", "3 4"])))
    with pytest.raises(PySparkException, match="null id"):
        use(edges_from_table(spark.createDataFrame([(1, 2), (None, 3)], "src long, dst long")))
