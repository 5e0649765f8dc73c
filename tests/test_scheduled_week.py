"""Daily runs started one after the other, as a scheduler would, with few trees to keep the fits fast."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest
from promorank.plans.report_jobs import run_health_job
from promorank.settings import DEFAULT
from promorank.sources.tables import AnnouncedTables, Tables

FAST = dataclasses.replace(DEFAULT, gbt_trees=2, gbt_depth=2, gbt_min_rows_per_leaf=5)


def test_announced_offers_replace_known_ones(spark, sf0001):
    known, announced = Tables(spark, sf0001).offers, Tables(spark, sf0001).next_offers
    merged = {r.offer_id: r for r in AnnouncedTables(spark, sf0001).offers.collect()}
    expected = {r.offer_id: r for r in known.collect()} | {r.offer_id: r for r in announced.collect()}
    assert merged == expected and len(merged) > known.count()


@pytest.fixture(scope="module")
def store():
    return f"schedule-for-tests-{uuid.uuid4().hex}"
