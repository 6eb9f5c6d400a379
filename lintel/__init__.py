"""Lintel: a property-listing warehouse on PySpark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations, ``sources`` readers and
persisted tables, ``plans`` the batch jobs built from those, and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
