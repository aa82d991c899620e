"""Sequential stage execution with a run log, so that an interrupted run can be resumed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.schemas import INT, LONG, TEXT, table
from patronage.session import create_small_dataframe
from patronage.sources.workspace import Workspace

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = table(
    run=INT, attempt=INT, position=INT, stage=TEXT, row_count=LONG, inputs=TEXT
)


@dataclass(frozen=True)
class Stage:
    """A named pipeline step. ``run`` returns the number of rows written; ``count`` recounts the stored output."""

    name: str
    run: Callable[[], int]
    count: Callable[[], int]


class RunLogEntry(NamedTuple):
    """A run log row recording a completed stage or, at position 0, the start of an attempt and its inputs."""

    run: int
    attempt: int
    position: int = 0
    stage: str | None = None
    row_count: int | None = None
    inputs: str | None = None


def run_stages(
    workspace: Workspace,
    stages: Sequence[Stage],
    resume: bool = False,
    inputs: str = "",
) -> DataFrame:
    """Run the stages and return each stage's output row count and the attempt that produced it.

    A stage is logged only after its output is stored and counted. With ``resume``, the target's last
    run continues from the first stage that is not logged or whose row count no longer matches the log.
    If ``inputs`` (a description of the source and rules) has changed, a new run starts instead.
    """
    previous_entries = _read_last_run(workspace)
    if resume and previous_entries and previous_entries[0].inputs == inputs:
        start_entry = RunLogEntry(
            previous_entries[-1].run, previous_entries[-1].attempt + 1
        )
        completed_entries = _get_reusable_entries(previous_entries, stages)
    else:
        start_entry = RunLogEntry(
            previous_entries[-1].run + 1 if previous_entries else 1, attempt=1
        )
        completed_entries = []
    _record(workspace, start_entry._replace(inputs=inputs))
    for position, stage in enumerate(
        stages[len(completed_entries) :], len(completed_entries) + 1
    ):
        entry = start_entry._replace(
            position=position, stage=stage.name, row_count=stage.run()
        )
        _record(workspace, entry)
        completed_entries.append(entry)
        log.info("Run %d, attempt %d: stage %d (%s) stored %d rows", *entry[:-1])
    return create_small_dataframe(
        workspace.spark, completed_entries, RUN_LOG_SCHEMA
    ).select("stage", "position", "attempt", "row_count")


def _read_last_run(workspace: Workspace) -> list[RunLogEntry]:
    """Return the log entries of the most recent run, oldest first."""
    run_log = workspace.batch_table("run_log", RUN_LOG_SCHEMA)
    latest_entry = run_log.read_latest().first()
    if latest_entry is None:
        return []
    return sorted(
        RunLogEntry(*row)
        for row in run_log.read().filter(F.col("run") == latest_entry["run"]).collect()
    )


def _record(workspace: Workspace, entry: RunLogEntry) -> None:
    run_log = workspace.batch_table("run_log", RUN_LOG_SCHEMA)
    run_log.write(
        create_small_dataframe(workspace.spark, [entry], RUN_LOG_SCHEMA),
        run_log.next_batch(),
    )


def _get_reusable_entries(
    entries: Sequence[RunLogEntry], stages: Sequence[Stage]
) -> list[RunLogEntry]:
    """Return the log entries of the leading stages whose outputs are still valid."""
    completed_entries: list[RunLogEntry] = []
    for entry in entries:
        if entry.stage:
            # Rerunning a stage invalidates the downstream outputs of earlier attempts.
            completed_entries = [*completed_entries[: entry.position - 1], entry]
    for index, (entry, stage) in enumerate(
        zip(completed_entries, stages, strict=False)
    ):
        if entry.stage != stage.name or not _is_stage_output_valid(
            stage, entry.row_count
        ):
            return completed_entries[:index]
    return completed_entries[: len(stages)]


def _is_stage_output_valid(stage: Stage, expected_count: int) -> bool:
    try:
        return stage.count() == expected_count
    except (AnalysisException, FileNotFoundError):
        return False
