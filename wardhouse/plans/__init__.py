"""Model dependencies and the pipelines that build and publish the models."""
