"""Readers for landed inputs: tables, feed files, payloads, rule files and event logs."""
