"""Co-authorship analytics on large bibliographies, built on Spark DataFrames.

The library turns a bibliography (an XML dump, or any DataFrame shaped like the
``publications`` table) into team-size histograms, position-weighted authorship
scores, per-author team-size statistics, co-author networks and rankings.
Every operator is a ``DataFrame -> DataFrame`` function made of Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
