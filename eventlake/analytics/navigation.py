"""Per-tenant navigation analytics: page transitions, PageRank and conversion probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from eventlake.functions.metrics import is_event_type
from eventlake.operators.graphs import EDGES_PER_TASK, solve_fixed_point, propagate
from eventlake.operators.joins import with_group_totals
from eventlake.operators.sequences import (
    SESSION_GAP,
    assign_time_slices,
    visits,
    with_next_event,
)
from eventlake.sources.scratch import materialize

_PAGE_KEY = ["tenant_id", "page"]
_TERM_COLUMNS = ["tenant_id", "node", "other", "weight"]


def get_page_visits(events: DataFrame) -> DataFrame:
    """Return page visits, with ``to_page`` set to the session's next page if it differs."""
    page_visits = visits(assign_time_slices(events), "page").filter(
        col("page").isNotNull()
    )
    to_page = nullif(col("next.page"), col("page"))
    return with_next_event(page_visits, ["page"], SESSION_GAP).withColumn(
        "to_page", to_page
    )


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute page-to-page transition counts and probabilities, normalized by source page."""
    transitions = materialize(
        get_page_visits(events)
        .filter(col("to_page").isNotNull())
        .groupBy("tenant_id", col("page").alias("from_page"), "to_page")
        .agg(
            count("*").alias("move_count"),
            count_distinct("visitor").alias("visitor_count"),
        )
    )
    with_totals = with_group_totals(
        transitions, ["tenant_id", "from_page"], departures="move_count"
    )
    probability = col("move_count") / col("departures")
    return with_totals.select(*transitions.columns, probability.alias("probability"))


def page_rank(
    events: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    task_links: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute PageRank per tenant, using page transitions as weighted edges.

    Teleportation and dangling nodes both distribute rank uniformly over all pages, so the ranks
    are the solution of ``x = 1 + damping * inflow(x)``, normalized to sum to 1.
    """
    counts = materialize(get_page_visits(events).groupBy(*_PAGE_KEY, "to_page").count())
    transitions = with_group_totals(
        counts.filter(col("to_page").isNotNull()), _PAGE_KEY, departures="count"
    )
    weight = damping * col("count") / col("departures")
    edges = transitions.select("tenant_id", "to_page", "page", weight).toDF(
        *_TERM_COLUMNS
    )
    teleport_terms = counts.select(*_PAGE_KEY, lit(None), lit(1.0)).distinct()

    raw_ranks = materialize(
        solve_fixed_point(edges.union(teleport_terms), damping, tolerance, task_links)
    )
    score = col("value") / col("total")
    with_totals = with_group_totals(raw_ranks, ["tenant_id"], total="value")
    return with_totals.select(
        "tenant_id", col("node").alias("page"), score.alias("score")
    )


def compute_conversion_probabilities(
    events: DataFrame, steps: int = 10, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each page's probability of leading to a purchase directly and within ``steps``.

    Visits are modelled as a Markov chain over pages, with purchase and session end as absorbing
    states.
    """
    visits_and_purchases = (
        visits(assign_time_slices(events), "page")
        .withColumn("bought", is_event_type("purchase"))
        .filter(col("bought") | col("page").isNotNull())
    )
    outcomes = materialize(
        with_next_event(visits_and_purchases, ["bought", "page"], SESSION_GAP)
        .filter(~col("bought"))
        .groupBy(
            *_PAGE_KEY, when(~col("next.bought"), col("next.page")).alias("to_page")
        )
        .agg(count("*").alias("visits"), count_if("next.bought").alias("purchases"))
    )
    page_stats = outcomes.groupBy(*_PAGE_KEY).agg(
        F.sum("visits").alias("row_count"),
        (F.sum("purchases") / F.sum("visits")).alias("direct_chance"),
    )
    transitions = with_group_totals(outcomes, _PAGE_KEY, all_visits="visits").filter(
        col("to_page").isNotNull()
    )
    edges = transitions.select(
        *_PAGE_KEY, "to_page", col("visits") / col("all_visits")
    ).toDF(*_TERM_COLUMNS)
    direct_terms = page_stats.select(*_PAGE_KEY, lit(None), "direct_chance")
    probabilities = propagate(edges.union(direct_terms), steps, task_links)
    return page_stats.join(
        probabilities.toDF(*_PAGE_KEY, "conversion_chance"), _PAGE_KEY
    )
