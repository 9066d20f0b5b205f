"""Physical plans stay on the JVM and never gather a whole table in one task."""

import re

import pytest

from moderato.plans import decisions, queues, states, versions

JOBS = [
    states.classify_by_policy,
    states.filter_unapproved,
    queues.queue_page,
    queues.queue_page_info,
    queues.queue_all_types,
    decisions.moderate_batch,
    decisions.command_outcomes,
    versions.live_snapshot,
    versions.versioned_unapproved,
    versions.apply_revision_edits,
    versions.reconcile_stages,
    versions.moderate_versions_batch,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition_window(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"EvalPython|InPandas|PythonUDF", plan)
    # Every window is partitioned: a window over the whole table would run in one task.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" not in line or re.search(r"windowspecdefinition\([a-z_]+#", line), line
    # The merged queue numbers all rows in one order: only its table of
    # per-partition counts (one row per partition) meets in one task.
    if job is not queues.queue_all_types:
        assert "SinglePartition" not in plan


def test_views_filter_before_the_first_shuffle(spark, sf001):
    plan = states.filter_spam(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


@pytest.mark.parametrize(
    "job",
    [
        versions.version_flags,
        versions.versioned_approved_if_latest,
        versions.versioned_unapproved,
        versions.versioned_spam,
        versions.versioned_view_counts,
        versions.latest_version_matching,
    ],
    ids=lambda j: j.__name__,
)
def test_versioned_reads_leave_bodies_in_the_files(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: (.*)", plan)
    assert scans and not any("body:" in s for s in scans)
