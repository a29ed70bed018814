"""End-to-end jobs on a lake. Each takes a session and the lake's root, and can be rerun safely.

Jobs may overlap: each leases the partitions that it works on, and waits for whoever holds them.
"""
