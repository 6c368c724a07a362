"""Each query against its reference SQL, on the generated tables and on the odd-rows copy."""

import os

import pytest

from podium.jobs import enrichment as ej
from podium.plans import (
    enrichment, history, results, versions,
)
from tests.oracle import assert_same_rows

STAMPED = {
    "results_group_avg": (ej.results_group_avg, enrichment.RESULTS_GROUP_AVG_SQL, "timestamp"),
    "topic_enrichment_avg": (ej.topic_enrichment_avg, enrichment.TOPIC_ENRICHMENT_AVG_SQL, "timestamp"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STAMPED))
def test_stamped_query_matches_reference_sql(spark, data_dir, name, scale):
    fn, sql, stamp = STAMPED[name]
    folder = os.path.join(data_dir, scale)
    df = fn(spark, folder)
    assert df.select(stamp).distinct().count() == 1
    assert_same_rows(df, folder, sql, drop=(stamp,))
