"""Restartable jobs that read an input folder and persist their outputs as tables."""
