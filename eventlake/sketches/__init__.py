"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling records."""
