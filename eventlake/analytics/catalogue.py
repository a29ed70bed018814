"""Page and product analytics derived from event payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
)

from eventlake.functions.metrics import is_event_type, count_event_type
from eventlake.functions.payload import (
    parse_amount,
    parse_quantity,
    extract_payload_values,
)
from eventlake.operators.ranking import top_n_with_totals
from eventlake.schemas import EVENT_KEY, PARTITION_KEY
from eventlake.sources.tables import PartitionedTable

_TEXT_KEYS = ["visitor", "account", "page", "channel", "sku"]


def flatten(events: DataFrame) -> DataFrame:
    """Extract common payload keys into typed columns.

    Unparseable numbers become null and set ``bad_number`` instead of failing the job.
    """
    event_cols = [*EVENT_KEY, "event_type", "event_ts_ts"]
    payload_keys = [*_TEXT_KEYS, "qty", "amount"]
    extracted = events.select(
        *event_cols, extract_payload_values(*payload_keys, variant="exp.variant")
    )
    qty = parse_quantity(col("qty"))
    amount = parse_amount(col("amount"))
    invalid_qty = col("qty").isNotNull() & qty.isNull()
    invalid_amount = col("amount").isNotNull() & amount.isNull()
    parsed_cols = (
        qty.alias("qty"),
        amount.alias("amount"),
        (invalid_qty | invalid_amount).alias("bad_number"),
    )
    return extracted.select(*event_cols, *_TEXT_KEYS, "variant", *parsed_cols)


def write_flattened_events(events: DataFrame, path: str) -> DataFrame:
    """Write flattened events, overwriting the affected date partitions, and return the table."""
    flattened = flatten(events)
    table = PartitionedTable(events.sparkSession, path, flattened.schema, ["dt"])
    table.replace_partitions(flattened)
    return table.read()


def get_most_clicked_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most clicked pages per day and tenant, with their share of all page clicks."""
    clicks_and_views = events.filter(col("event_type").isin("click", "view"))
    visitor_count = count_distinct("visitor").alias("visitor_count")
    page_counts = (
        clicks_and_views.select(
            *PARTITION_KEY, "event_type", extract_payload_values("page", "visitor")
        )
        .filter(col("page").isNotNull())
        .groupBy(*PARTITION_KEY, "page")
        .agg(count_event_type("click"), count_event_type("view"), visitor_count)
    )
    sort_order = [desc("click_count"), desc("view_count"), asc("page")]
    top_pages = top_n_with_totals(
        page_counts,
        PARTITION_KEY,
        sort_order,
        limit,
        "page_rank",
        all_clicks="click_count",
    )
    click_share = try_divide("click_count", "all_clicks").alias("click_share")
    return top_pages.select(
        *PARTITION_KEY,
        "page_rank",
        *page_counts.drop(*PARTITION_KEY).columns,
        click_share
    )


def compute_product_revenue(events: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and exact revenue by day, tenant and product.

    ``amount`` is the total paid and is negative for refunds. Missing or invalid amounts are
    counted in ``unpriced_count`` rather than imputed.
    """
    purchases = (
        events.filter(is_event_type("purchase"))
        .select(*PARTITION_KEY, extract_payload_values("sku", "visitor", "amount"))
        .withColumn("amount", parse_amount(col("amount")))
    )
    return purchases.groupBy(*PARTITION_KEY, "sku").agg(
        count("*").alias("purchase_count"),
        count_distinct("visitor").alias("buyer_count"),
        coalesce(F.sum("amount"), lit(0)).alias("revenue"),
        count_if(col("amount") < 0).alias("refund_count"),
        count_if(col("amount").isNull()).alias("unpriced_count"),
    )
