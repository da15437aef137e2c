"""Readers and writers for exported tables, indices, daily partitions and the audit log."""
