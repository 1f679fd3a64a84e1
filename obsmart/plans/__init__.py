"""Warehouse models, checks, reports and pipelines composed from the operators."""
