"""Spark jobs, grouped by subject area.

Each module provides DataFrame transformations and the query entry points `f(spark, data_dir)`
that run them on a data directory. A `.sql` file next to a module defines the same result in
plain SQL; see `waypost.definitions`.
"""
