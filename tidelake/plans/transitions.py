"""Apply a log of status changes to the manifest, with the same result as sequential replay.

An `id` change sets one entry's status. `batch` and `batch_stage` changes set the status and stage
of a whole batch, the latter only for entries whose current stage equals `stage_condition`. Entries
with the same batch and initial stage therefore receive the same batch-level changes, so that
sequence is resolved once per group rather than per entry.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import epoch_micros
from tidelake.model import MANIFEST, STATE_SCHEMAS
from tidelake.operators.chains import resolve_parent_chains
from tidelake.operators.frames import materialize_if_small
from tidelake.operators.joins import join_lookup
from tidelake.operators.windows import last_before, scan_in_order
from tidelake.plans.state import State
from tidelake.workspace import materialize

# Field order matters: structs of these fields sort in the order the changes are applied.
_CHANGE_COLUMNS = ["requested_at", "change_id", "new_status", "new_stage"]


def apply_changes(manifest: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all `changes` to the manifest and add the `last_change_id` that matched each entry."""
    changes = changes.withColumn("change", F.struct(*_CHANGE_COLUMNS))
    entry_changes = (
        changes.filter("change_kind = 'id'")
        .groupBy(F.col("file_id").alias("id"))
        .agg(F.max("change").alias("own"))
    )
    batch_changes = _last_batch_changes(
        manifest.select("batch_id", "stage").distinct(), changes
    )
    last_change = F.greatest("own", "shared")
    return (
        join_lookup(manifest, batch_changes, ["batch_id", "stage"], "left")
        .join(entry_changes, "id", "left")
        .withColumns(
            {
                "stage": F.coalesce("shared.new_stage", "stage"),
                "status": F.coalesce(last_change["new_status"], "status"),
                "updated_by": F.coalesce(last_change["new_stage"], "updated_by"),
                "last_change_id": last_change["change_id"],
            }
        )
        .select(*manifest.columns, "last_change_id")
    )


def update_manifest(state: State, changes: DataFrame) -> DataFrame:
    """Commit the updated manifest as a new version and return it with `last_change_id`."""
    with state.lease("manifest update"):
        staged_manifest = state.stage(MANIFEST, apply_changes(state[MANIFEST], changes))
        state.commit(
            {MANIFEST: replace(staged_manifest, schema=STATE_SCHEMAS[MANIFEST])}
        )
    return state.scan(staged_manifest)


def _last_batch_changes(batch_stages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the last matching batch-level change per `batch_id` and initial `stage`, as `shared`.

    A batch's last unconditional change supersedes all earlier changes. After it, each conditional
    change links to the first later one whose condition matches the stage it sets. These links form
    chains, and a group's result is the end of the chain that starts at its first matching change.
    """
    unconditional = changes.filter("change_kind = 'batch'").groupBy("batch_id")
    resets = materialize_if_small(unconditional.agg(F.max("change").alias("reset")))
    transitions = (
        changes.filter("change_kind = 'batch_stage'")
        .dropna(subset=["batch_id", "stage_condition"])
        .transform(join_lookup, resets, ["batch_id"], "left")
        .filter("reset IS NULL OR change > reset")
    )
    chain_ends = resolve_parent_chains(
        _with_successors(transitions), "change_id", "successor"
    )
    first_transitions = transitions.groupBy(
        "batch_id", F.col("stage_condition").alias("entry_stage")
    ).agg(F.min("change")["change_id"].alias("change_id"))
    last_transitions = first_transitions.join(chain_ends, "change_id").join(
        transitions.selectExpr("change_id AS root_id", "change AS last_move"), "root_id"
    )
    return (
        batch_stages.join(resets, "batch_id", "left")
        .withColumn("entry_stage", F.coalesce("reset.new_stage", "stage"))
        .join(last_transitions, ["batch_id", "entry_stage"], "left")
        .selectExpr("batch_id", "stage", "coalesce(last_move, reset) AS shared")
    )


def _with_successors(transitions: DataFrame) -> DataFrame:
    """Map each `change_id` to its `successor`, the batch's next transition out of its new stage.

    Each transition emits an exit event for one stage and an entry event for another. A stage's
    events are scanned in reverse order, so the successor is the most recently scanned exit event.
    """
    events = transitions.select(
        "batch_id",
        "change_id",
        (-epoch_micros(F.col("requested_at"))).alias("time_reversed"),
        F.bitwise_not("change_id").alias("id_reversed"),
        F.expr("stack(2, new_stage, false, stage_condition, true) AS (stage, leaves)"),
    )
    linked_events = scan_in_order(
        events,
        ["batch_id", "stage"],
        ["time_reversed", "id_reversed", "leaves"],
        successor=last_before(F.when(F.col("leaves"), F.col("change_id"))),
    )
    return materialize(
        linked_events.filter("NOT leaves").select("change_id", "successor")
    )
