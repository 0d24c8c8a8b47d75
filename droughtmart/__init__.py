"""A drought and heat data warehouse for agricultural zones, built on PySpark.

``functions`` holds column expressions, ``operators`` and ``models`` hold DataFrame
transformations, ``sources`` handles storage I/O, ``streaming`` maintains live tables, and
``plans`` composes them into jobs that run on a directory of tables.
"""
