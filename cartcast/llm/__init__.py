"""Text corpus preparation for language-model training: reading, filtering, deduplicating, mixing and packing.

Each operator has its own module, and ``queries`` applies the operators to the tables in an input folder. Nothing else
in the library depends on this package.
"""
