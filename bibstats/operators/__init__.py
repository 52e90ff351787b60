"""DataFrame operators of the co-authorship model.

Every function takes and returns DataFrames and is built from Spark's own
expressions, aggregates and joins.
"""
