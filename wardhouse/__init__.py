"""A PySpark data warehouse for hospital activity: ingestion, staging, modelling, validation and publishing."""

__version__ = "0.1.0"
