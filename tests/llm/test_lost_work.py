"""Results must not change under simulated executor loss (killed tasks and lost shuffle output)."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from creditloom.llm import queries
from creditloom.llm.chat import format_conversations
from creditloom.llm.chat_audit import audit_conversations
from creditloom.llm.corpus import read_table
from creditloom.llm.merkle import TreeShape, build_manifest
from creditloom.llm.periodic_runs import collapse_periodic_runs
from tests.support import rows_of, sample_folder

POLL_SECONDS = 0.01


def audited_conversations(spark, folder):
    return audit_conversations(
        format_conversations(read_table(spark, folder, "conversations"))
    )


def manifest_proofs(spark, folder):
    return build_manifest(
        read_table(spark, folder, "documents"), shape=TreeShape(2, 1)
    ).proofs()


def collapsed_documents(spark, folder):
    return collapse_periodic_runs(read_table(spark, folder, "documents"))


@contextmanager
def losing_work(spark):
    """Once per job, kill the latest task and unregister all shuffle output. Yield the affected job ids."""
    context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    affected_jobs, stop_event = set(), Event()

    def inject_failures():
        while not stop_event.wait(POLL_SECONDS):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                affected_jobs.update(active_jobs)
                context.env().mapOutputTracker().removeOutputsOnExecutor(
                    context.env().executorId()
                )
                latest_task_id = context.taskScheduler().nextTaskId() - 1
                context.killTaskAttempt(latest_task_id, False, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        audited_conversations,
        queries.repeated_substrings,
        queries.packed_pieces,
        queries.embedding_neighbours,
        queries.documents_without_repeated_lines,
        queries.document_grades,
        queries.near_duplicates,
        queries.rule_verdicts,
        queries.archived_pages,
        queries.source_mix,
        manifest_proofs,
        queries.secret_spans,
        collapsed_documents,
    ],
)
def test_recomputation_after_executor_loss_is_deterministic(spark, query):
    folder = sample_folder("sf0.001")
    expected = rows_of(query(spark, folder))
    with losing_work(spark) as affected_jobs:
        actual = rows_of(query(spark, folder))
    assert affected_jobs and expected and actual == expected
