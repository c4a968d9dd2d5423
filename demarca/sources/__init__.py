"""Readers and writers: input tables, sheets, archives, stored tables and published logs."""
