"""Declarative data quality checks, the quality gate, check result history and warehouse audits."""
