"""Airline booking and operations analytics on Spark.

Every job is a function from DataFrames to DataFrames.  ``sources`` reads and
writes snapshots, ``functions`` holds column expressions shared by the jobs,
``operators`` holds the reports, audits, searches and batch state changes,
``streaming`` runs the request feed continuously and ``plans`` wires the jobs
to a snapshot folder.
"""
