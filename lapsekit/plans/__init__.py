"""Pipelines that compose the operators into the project's jobs."""
