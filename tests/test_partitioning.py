"""Results do not depend on how the inputs are partitioned or on the shuffle width."""

from __future__ import annotations

import pytest
from tabvec.plans import vectors
from tabvec.sources.tables import read_table
from tests.conftest import bag


@pytest.fixture
def shuffle_width(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _run_both(build, shuffle_width):
    results = []
    for parts, width in ((1, 1), (13, 8)):
        shuffle_width(width)
        results.append(bag(build(parts).collect()))
    return results


def test_exact_neighbours_ignore_partitioning(spark, data_dir, shuffle_width):
    v = vectors.load_valid_vectors(spark, data_dir)
    one, many = _run_both(lambda p: vectors.exact_neighbours(v.repartition(p), 5, "dot"), shuffle_width)
    assert one == many
