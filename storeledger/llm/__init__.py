"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator and the job that runs it over a folder of
tables. Shared pieces are in ``tables`` (reading and storing intermediate
tables) and ``linking`` (connected components over distributed links).
"""
