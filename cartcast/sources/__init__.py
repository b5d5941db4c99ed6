"""Readers for input tables and text files, and storage for intermediate tables shared between jobs."""
