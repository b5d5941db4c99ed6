"""Reusable DataFrame transformations: events, rollups, candidates, features, scoring and selection."""
