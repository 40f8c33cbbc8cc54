"""Readers and writers for export files, sales plans, month-partitioned tables and report documents."""
