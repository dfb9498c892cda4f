"""Calendar days are UTC days whatever the session time zone."""

from __future__ import annotations

import pytest

from reelhouse.plans import catalog_reports as cr
from reelhouse.plans import fetch_history as fh
from reelhouse.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_dir, duck


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,statement", [
    (fh.late_landing_report, fh.LATE_LANDING_REPORT_SQL),
    (cr.review_monthly_activity, cr.REVIEW_MONTHLY_ACTIVITY_SQL),
    (jobs.stream_review_arrivals, jobs.STREAM_REVIEW_ARRIVALS_SQL),
], ids=["late_landing_report", "review_monthly_activity", "stream_review_arrivals"])
def test_days_do_not_follow_the_session_zone(pacific, query, statement):
    tables = data_dir("odd")
    assert_same(query(pacific, tables), duck(tables).execute(statement).fetchall())
