"""Data quality reports on producer deliveries, records dropped at ingest and table consistency."""
