"""Linear recurrences such as PageRank on per-tenant graphs, computed with distributed joins.

Nodes get integer ids, and edges are partitioned and cached once. Each step then shuffles only the
node values, and several steps are batched into one job.
"""

import itertools
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from eventlake.session import session_settings
from eventlake.sources.scratch import OwnFolder, materialize, create_scratch_folder

EDGES_PER_TASK = 250_000

_MIN_TASKS = 4
_STEPS_PER_BATCH = 10
_NODE_KEY = ["tenant_id", "node"]

_STEP_SQL = Template(""", step$new AS (
    SELECT id, sum(value) AS value, sum(bundles) AS bundles FROM (
        SELECT id, constant AS value, bundles FROM {nodes}
        UNION ALL
        SELECT /*+ SHUFFLE_HASH(sent) */ id, weight * value, 0 FROM {links} JOIN (
            SELECT id AS source, explode(sequence(0, bundles - 1)) AS bundle, value FROM step$old
        ) sent USING (source, bundle)
    ) GROUP BY id)""")

_BATCH_SQL = Template("""WITH step0 AS (SELECT id, value, bundles FROM {nodes}) $steps
    SELECT /*+ MERGE(nodes, old) */
        id, tenant_id, constant, nodes.bundles, new.value, old.value AS previous
    FROM step$new new JOIN step$old old USING (id) JOIN {nodes} nodes USING (id)""")


def propagate(
    terms: DataFrame, num_steps: int, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each node's ``value`` after ``num_steps`` steps of a linear recurrence from zero.

    A row (tenant_id, node, other, weight) adds ``weight`` times the previous value of ``other`` to
    the next value of ``node``. Each node needs one row with a null ``other``, whose weight is its
    constant term. Each task processes about ``task_links`` rows, even if they share a source node.
    """
    with _prepare_graph(terms, task_links) as graph:
        values = graph.start
        for completed_steps in range(1, num_steps, _STEPS_PER_BATCH):
            values = graph.advance(
                values,
                min(_STEPS_PER_BATCH, num_steps - completed_steps),
                f"values-{completed_steps}",
            )
        return graph.named(values)


def solve_fixed_point(
    terms: DataFrame,
    contraction: float,
    tolerance: float,
    task_links: int = EDGES_PER_TASK,
) -> DataFrame:
    """Find the fixed point of ``propagate`` to within a relative L1 error of ``tolerance`` per graph.

    Weights must be positive, and each node's outgoing weights must sum to at most ``contraction``.
    Each tenant stops iterating as soon as its own graph has converged.

    The relative values converge quickly but their total converges slowly. Between batches they are
    therefore rescaled to the total at which the mass lost per step equals the sum of the constants.
    """
    delta = col("value") - col("previous")
    is_converged = F.sum(F.abs(delta)) <= tolerance * (1 - contraction) * F.sum(
        "previous"
    )
    scale = F.sum("constant") / (F.sum("constant") - F.sum(delta))
    rescaled = col("constant") + col("scale") * (col("value") - col("constant"))
    with _prepare_graph(terms, task_links) as graph:
        values, results = graph.start, []
        for batch_index in itertools.count():
            values = graph.advance(values, _STEPS_PER_BATCH, f"values-{batch_index}")
            tenant_stats = values.groupBy("tenant_id").agg(
                is_converged.alias("settled"), scale.alias("scale")
            )
            with graph.fixed_partitioning():
                scales = tenant_stats.filter("NOT settled").toArrow()
            is_unconverged = col("tenant_id").isin(scales["tenant_id"].to_pylist())
            results.append(values.filter(~is_unconverged))
            if not scales:
                return graph.named(reduce(DataFrame.union, results))
            tenant_scales = terms.sparkSession.createDataFrame(scales)
            values = values.filter(is_unconverged).join(tenant_scales, "tenant_id")
            values = graph.scratch.store(
                values.withColumn("value", rescaled), f"scaled-{batch_index}"
            )


class _Graph:
    """Materialized nodes and cached edges. Edges of high-degree nodes are salted into ``bundles``."""

    def __init__(self, scratch: OwnFolder, terms: DataFrame, task_links: int):
        self.scratch = scratch
        terms = scratch.store(terms, "terms")
        edges = terms.filter(col("other").isNotNull())
        self._tasks = max(terms.count() // task_links, _MIN_TASKS)

        by_source = terms.groupBy("tenant_id", coalesce("other", "node").alias("node"))
        nodes = by_source.agg(
            F.sum(when(col("other").isNull(), col("weight"))).alias("constant"),
            ceil(count("*") / math.ceil(task_links / 4)).alias("bundles"),
        ).withColumn("id", monotonically_increasing_id())
        self._nodes = scratch.store(nodes, "nodes")
        self.start = self._nodes.withColumn("value", col("constant"))

        sources = self._nodes.selectExpr(
            "tenant_id", "node AS other", "id AS source", "bundles"
        )
        indexed_edges = edges.join(self._nodes.select(*_NODE_KEY, "id"), _NODE_KEY)
        indexed_edges = indexed_edges.join(sources, ["tenant_id", "other"])
        salt = pmod(xxhash64("id"), "bundles").alias("bundle")
        salted_edges = scratch.store(
            indexed_edges.select("source", salt, "id", "weight"), "links"
        )
        with self.fixed_partitioning():
            self.links = salted_edges.repartition(
                self._tasks, "source", "bundle"
            ).persist()

    def advance(self, values: DataFrame, num_steps: int, name: str) -> DataFrame:
        """Run ``num_steps`` steps and materialize each node's ``value`` and ``previous`` value."""
        # Use a single statement so that the plan is analysed once per batch, not once per step.
        step_ctes = "".join(
            _STEP_SQL.substitute(old=n, new=n + 1) for n in range(num_steps)
        )
        batch_sql = _BATCH_SQL.substitute(
            steps=step_ctes, old=num_steps - 1, new=num_steps
        )
        with self.fixed_partitioning():
            updated = values.sparkSession.sql(batch_sql, nodes=values, links=self.links)
            return self.scratch.store(updated, name)

    def named(self, values: DataFrame) -> DataFrame:
        """Return values by tenant and node name, materialized so that they outlive the graph."""
        joined = self._nodes.join(values.select("id", "value"), "id")
        return materialize(joined.select(*_NODE_KEY, "value"))

    def fixed_partitioning(self) -> AbstractContextManager[None]:
        """Disable AQE, which would run a job per shuffle and lose the edges' partitioning."""
        settings = {
            "spark.sql.adaptive.enabled": "false",
            # Lets all steps share their generated code.
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.shuffle.partitions": str(self._tasks),
        }
        return session_settings(self._nodes.sparkSession, settings)


@contextmanager
def _prepare_graph(terms: DataFrame, task_links: int) -> Iterator[_Graph]:
    with create_scratch_folder(terms.sparkSession, "recurrence") as scratch:
        graph = _Graph(scratch, terms, task_links)
        try:
            yield graph
        finally:
            graph.links.unpersist()
