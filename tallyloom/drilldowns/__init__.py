"""Drill-down queries that supplement the reports. Each runs on a directory of input tables."""
