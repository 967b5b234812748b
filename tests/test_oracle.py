"""Every job with a SQL statement of its result returns exactly those rows."""

import pytest

from staylytics import jobs
from staylytics.oracle_sql import ORACLE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = {"room_type_performance_worksheet", "room_type_performance_script", "top_guests_worksheet",
           "top_guests_script", "booking_source_distribution", "payment_mode_analysis",
           "revenue_by_guest_name"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), ORACLE_SQL[name], ordered=name in ORDERED)
