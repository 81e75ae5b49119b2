"""Declarative data quality rules, their persisted results and the quality gate."""
