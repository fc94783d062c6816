"""Readers and writers: registry export, service tables, scored tables, SQL script."""
