"""Model-based estimates. These are never written to the fact tables."""
