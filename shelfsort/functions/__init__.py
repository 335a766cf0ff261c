"""Column expressions shared by the jobs: text, hashing, vectors, image names.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they run inside the JVM and whole-stage code
generation; none of them calls back into Python.
"""
