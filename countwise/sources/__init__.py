"""Readers: standard CSV, numbered landed lines, ZIP archives and objects named
as bucket/key, all read in place by the executors."""
