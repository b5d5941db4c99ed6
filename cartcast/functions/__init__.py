"""Scalar expressions as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.

Feature tables have hundreds of columns. SQL strings need one JVM call per column, whereas ``Column`` objects
need one per operator.
"""
