"""Pipelines that combine the rules into complete jobs, from input paths to stored results."""
