"""Datasets for the report page and the interactive explorer."""
