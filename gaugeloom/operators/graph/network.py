"""Message passing for the iterative graph operators: join node state to its arcs, aggregate, repeat.

Every node also sends its state to itself. Each step is therefore one join and one aggregation and reads
the previous state only once, so several steps can be chained into a single query between checkpoints.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.joins import Salting, attach
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.session import get_shuffle_partitions

STEPS_PER_CHECKPOINT = 5
# When less than this fraction of the nodes is still changing, the next steps start from active nodes only.
_LOW_ACTIVITY_FRACTION = 0.01


class PartitionedGraph:
    """Context manager holding distinct arcs (``src``, ``dst``, ...) as adjacency lists, partitioned once for many joins.

    Only node state is shuffled, and a list is exploded only if its node has a message to send. The arcs
    of a high-degree source are salted into several lists. The lists are cached and a lost partition is
    recomputed from ``arcs``, which should therefore have a short lineage over materialized data.
    """

    def __init__(self, arcs: DataFrame):
        arc_schema = arcs.drop("src").schema
        arcs = arcs.withColumnRenamed("src", "node")
        self._salting = Salting.of(arcs, ["node"], every_hot_key=True)
        join_keys = self._salting.join_keys
        # A null entry in a node's first adjacency list represents its self-message.
        is_first_list = F.col("_salt") == 0 if "_salt" in join_keys else F.lit(True)
        self._to_itself = F.array_repeat(
            F.lit(None).cast(arc_schema.toNullable()), is_first_list.cast("int")
        )
        self._lists = (
            self._salting.scatter(arcs)
            .repartition(get_shuffle_partitions(arcs.sparkSession), *join_keys)
            .groupBy(*join_keys)
            .agg(
                F.concat(
                    self._to_itself, F.collect_list(F.struct(*arc_schema.names))
                ).alias("_arcs")
            )
            .sortWithinPartitions(*join_keys)
        )

    def __enter__(self) -> PartitionedGraph:
        self._lists.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._lists.unpersist()

    def messages(
        self, state: DataFrame, send_condition: Column | None = None
    ) -> DataFrame:
        """Send each ``state`` row to its own ``node`` and, subject to ``send_condition``, along that node's arcs.

        In the result, ``node`` is the receiver and ``src`` the sender. Arc columns are null when ``is_own`` is true.
        """
        arcs = (
            F.col("_arcs")
            if send_condition is None
            else F.when(send_condition, F.col("_arcs"))
        )
        messages_df = (
            self._salting.replicate(state)
            .join(self._lists.hint("merge"), self._salting.join_keys, "left")
            .select("*", F.inline(F.coalesce(arcs, self._to_itself)))
        )
        excluded_cols = ", ".join([*self._salting.join_keys, "_arcs"])
        routing_exprs = (
            "node AS src",
            "coalesce(dst, node) AS node",
            "dst IS NULL AS is_own",
        )
        return messages_df.selectExpr(f"* EXCEPT ({excluded_cols})", *routing_exprs)

    def arcs_from(self, source_nodes: DataFrame) -> DataFrame:
        """Join each row of ``source_nodes`` to the outgoing arcs of its ``node``."""
        joined = self._salting.replicate(source_nodes).join(
            self._lists.hint("merge"), self._salting.join_keys
        )
        return joined.select(*source_nodes.columns, F.inline("_arcs")).filter(
            F.col("dst").isNotNull()
        )

    def step(
        self,
        state: DataFrame,
        send_condition: Column | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Run one step, aggregating the ``messages`` received by each ``node``."""
        return (
            self.messages(state, send_condition)
            .groupBy("node")
            .agg(*_alias_columns(aggregates))
        )


def is_self_message() -> Column:
    """Return whether a message carries the receiver's own state."""
    return F.col("is_own")


def previous_value(col_name: str) -> Column:
    """Build an aggregate that selects the receiver's own previous value of a column."""
    return F.max(F.when(is_self_message(), F.col(col_name)))


def repeat(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    times: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Lazily apply ``step`` to ``state`` the given number of times."""
    for _ in range(times):
        state = step(state)
    return state


def replace_state(
    old_state: Checkpoint | None, rows: DataFrame, **facts: Column
) -> Checkpoint:
    """Checkpoint the next iteration's state and discard the previous checkpoint."""
    new_state = save(rows, **facts)
    if old_state is not None:
        old_state.discard()
    return new_state


def propagate_minimum(
    graph: PartitionedGraph,
    initial_state: DataFrame,
    message_exprs: Mapping[str, Column],
    *,
    max_steps: int | None = None,
    values_are_nodes: bool = False,
) -> Checkpoint:
    """Update each node to the minimum value it receives, until convergence or ``max_steps``.

    ``message_exprs`` maps each state column to the value an arc sends to its destination. Only active
    nodes, those that just changed, send along their arcs. Once few are active, as on chains at the
    periphery of a graph, steps start from that frontier alone and the result is merged into the full
    state at the next checkpoint. If the values are node ids, each checkpoint is followed by pointer
    jumping (replacing a value with that node's value), which traverses a chain in logarithmic time.
    """
    step_aggs = _min_value_aggs(
        {
            name: F.when(is_self_message(), F.col(name)).otherwise(expr)
            for name, expr in message_exprs.items()
        }
    )
    merge_aggs = _min_value_aggs({name: F.col(name) for name in message_exprs})
    merge_aggs["changed"] &= F.max(F.col("changed") & ~is_self_message())

    def run_step(rows: DataFrame) -> DataFrame:
        return graph.step(rows, F.col("changed"), **step_aggs)

    state, rows, n_steps = None, initial_state.withColumn("changed", F.lit(True)), 0
    while True:
        times = (
            STEPS_PER_CHECKPOINT
            if max_steps is None
            else min(STEPS_PER_CHECKPOINT, max_steps - n_steps)
        )
        if (
            state is not None
            and state.facts["n_changed"] < _LOW_ACTIVITY_FRACTION * state.count
        ):
            updates = repeat(run_step, rows.filter("changed"), times).withColumn(
                "is_own", F.lit(False)
            )
            rows = (
                updates.unionByName(rows.withColumn("is_own", F.lit(True)))
                .groupBy("node")
                .agg(*_alias_columns(merge_aggs))
            )
        else:
            rows = repeat(run_step, rows, times)
        state = replace_state(state, rows, n_changed=F.count_if("changed"))
        n_steps += times
        if not state.facts["n_changed"] or n_steps == max_steps:
            return state
        rows = state.rows
        for name in message_exprs if values_are_nodes else ():
            rows = _apply_pointer_jumping(rows, state, name)


def _min_value_aggs(values: Mapping[str, Column]) -> dict[str, Column]:
    """Build a minimum aggregate for each of ``values``, plus a flag for whether any differs from its previous value."""
    min_aggs = {name: F.min(value) for name, value in values.items()}
    return {
        **min_aggs,
        "changed": reduce(
            operator.or_,
            (
                ~value.eqNullSafe(previous_value(name))
                for name, value in min_aggs.items()
            ),
        ),
    }


def _apply_pointer_jumping(
    rows: DataFrame, state: Checkpoint, col_name: str
) -> DataFrame:
    parent_value = F.col("further")
    joined = attach(
        rows, state.select(**{col_name: "node", "further": col_name}), [col_name]
    )
    return joined.withColumns(
        {
            "changed": F.col("changed") | (parent_value < F.col(col_name)),
            col_name: parent_value,
        }
    ).drop("further")


def _alias_columns(columns: Mapping[str, Column]) -> Iterable[Column]:
    return (column.alias(name) for name, column in columns.items())
