"""Plans on recorded time give the same rows however their feeds are cut, and in whatever order."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tarnview.sources import feeds
from tests.test_plans import assert_matches_sql, run_plans

PLAN_NAMES = [
    "changelog_input",
    "compact_word_count",
    "country_sales",
    "country_sales_retracting",
    "customer_cdc_sync_lookup",
    "distinct_countries_changelog",
    "word_count_updates",
]
SPLIT_BY_ARRIVAL = feeds._between_cuts
SPLIT_STRATEGIES = {
    "in reverse": lambda column, boundaries: SPLIT_BY_ARRIVAL(column, boundaries)[::-1],
    "by content": lambda _, boundaries: [
        pmod(F.hash("*"), lit(len(boundaries) + 1)) == batch
        for batch in range(len(boundaries) + 1)
    ],
}


@pytest.fixture(scope="module", params=SPLIT_STRATEGIES)
def run(request, spark, recorded_feeds):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(feeds, "_between_cuts", SPLIT_STRATEGIES[request.param])
        return run_plans(spark, recorded_feeds, PLAN_NAMES)


@pytest.mark.parametrize("name", PLAN_NAMES)
def test_matches_reference_sql(run, name):
    assert_matches_sql(run, name)
