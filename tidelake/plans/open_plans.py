"""Track saved export plans until their sources' markers have advanced.

A marker must not advance until all pages in its plan are written. Until then, the `open_plans`
state table has one row per source, which stores the plan's bounds and blocks other exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.model import LONG, MARKERS, STATISTICS, TEXT, Stage, Status, build_schema
from tidelake.operators.frames import materialize_if_small, conform_to_schema
from tidelake.operators.joins import join_lookup, update_matching
from tidelake.plans.markers import upsert_markers
from tidelake.plans.state import State
from tidelake.plans.statistics import plan_rows

OPEN_PLANS = "open_plans"

_PLAN = ["process_id", "batch_id"]
_SCHEMA = build_schema(
    process_id=LONG,
    batch_id=TEXT,
    db_name=TEXT,
    source_table=TEXT,
    source_column=TEXT,
    batch_size=LONG,
    page_count=LONG,
    column_start=TEXT,
    column_end=TEXT,
)
_UNBOUNDED_LIMIT = 2**63 - 1


def open_plans(state: State) -> DataFrame:
    return state.read(OPEN_PLANS, if_missing=_SCHEMA)


def build_open_plans(increments: DataFrame, run_id: int) -> DataFrame:
    return conform_to_schema(increments, _SCHEMA, process_id=run_id)


def with_planned_bounds(pages: DataFrame, state: State) -> DataFrame:
    """Add each page's `planned_end` (null without an open plan), and adjust its `most_rows`.

    Rows above `planned_end` are deferred to the next run. The last page has no row limit, so
    late-arriving rows can't push other rows out of the plan.
    """
    last_offset = "(page_count - 1) * batch_size AS last_offset"
    bounds = open_plans(state).selectExpr(
        *_PLAN, "column_end AS planned_end", last_offset
    )
    row_limit = F.expr(f"if(batch_offset = last_offset, {_UNBOUNDED_LIMIT}, most_rows)")
    return join_lookup(pages, bounds, _PLAN, "left").withColumn("most_rows", row_limit)


def finish_plans(state: State) -> DataFrame:
    """Upsert the marker of each source whose planned pages are all completed.

    Returns the completed plans. The rest stay open until their pages are exported or rerun.
    """
    with state.lease("marker update"):
        completed_plans = materialize_if_small(
            _with_progress(state).filter("completed = page_count")
        )
        markers = upsert_markers(
            state[MARKERS], completed_plans, F.col("process_id")
        ).drop("change")
        state.commit(
            {
                MARKERS: markers,
                OPEN_PLANS: _exclude_plans(open_plans(state), completed_plans),
            }
        )
    return completed_plans


def acquire_sources(state: State, sources: DataFrame) -> DataFrame:
    """Prepare and return the resolved `sources` for a new run. The caller must hold the lease.

    Plans with no attempted pages are discarded. A source with a plan in progress gets
    `plan_unfinished` as its `skip_reason`, since re-exporting from its marker would duplicate rows.
    """
    if OPEN_PLANS not in state.tables:
        return sources
    requested_batch_ids = sources.filter("skip_reason IS NULL").select("batch_id")
    plans = materialize_if_small(
        _with_progress(state).join(requested_batch_ids, "batch_id", "semi")
    )
    unstarted_plans = plans.filter("tried = 0")
    if not unstarted_plans.isEmpty():
        state.commit(
            {
                name: _exclude_plans(state[name], unstarted_plans)
                for name in (STATISTICS, OPEN_PLANS)
            }
        )
    in_progress_batch_ids = plans.filter("tried > 0").select("batch_id")
    return materialize_if_small(
        update_matching(
            sources, in_progress_batch_ids, ["batch_id"], skip_reason="plan_unfinished"
        )
    )


def _with_progress(state: State) -> DataFrame:
    plans = materialize_if_small(open_plans(state))
    pages = plan_rows(state[STATISTICS]).select(*_PLAN, "stage", "status")
    return (
        join_lookup(pages, plans, _PLAN)
        .groupBy(*plans.columns)
        .agg(
            F.count_if(F.col("stage") == Stage.EXPORT).alias("tried"),
            F.count_if(F.col("status") == Status.COMPLETED).alias("completed"),
        )
    )


def _exclude_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    return join_lookup(rows, plans.select(*_PLAN), _PLAN, "anti").select(*rows.columns)
