"""Every job that has reference SQL returns exactly what the SQL returns,
on the smallest tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from rotaflow.plans import jobs
from rotaflow.plans.reference_sql import reference_sql

CASES = sorted(reference_sql().items())

# Jobs whose inputs reach the odd rows most directly (nulls in the metadata,
# repeated alias keys, a slot configured without a role, reset markers).
ODD_CASES = ("roster_clean", "roster_assignments", "alias_dim", "volunteer_stats", "recent_role_mix",
             "multi_role_people", "role_participation", "availability", "metadata_upsert", "run_status", "alias_add", "person_merge",
             "alias_cleanup", "snapshot_changes", "landing_audit", "schema_drift")


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, duck(folder)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    return folder, duck(folder)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small, name, sql):
    folder, con = small
    assert_same(getattr(jobs, name)(spark, folder), con, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    assert_same(getattr(jobs, name)(spark, folder), con, reference_sql()[name])
