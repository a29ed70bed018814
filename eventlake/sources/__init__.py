"""Readers and writers for the landing zone, partitioned tables, snapshots and scratch space."""
