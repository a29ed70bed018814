"""Ingest, maintain and analyse a multi-tenant event lake with Spark."""
