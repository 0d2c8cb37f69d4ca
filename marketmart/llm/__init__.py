"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with its own general interface, and a thin job function of
``(spark, source_dir)`` that applies it to the stored tables.  Nothing else in the library
imports this subpackage.
"""
