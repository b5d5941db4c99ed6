"""Training models with Spark MLlib and importing externally trained models."""
