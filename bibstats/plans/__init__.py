"""Composed jobs: named reports over a folder of tables, and the dump report runs."""
