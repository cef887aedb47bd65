"""Readers and writers: staged tables, year-partitioned tables, vault tables, launch CSV."""
