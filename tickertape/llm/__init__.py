"""Preparing text for training language models: filtering, de-duplication, scoring, mixing, packing.

Each module is one operator. It takes DataFrames and returns DataFrames, and ends with a job
``(spark, folder) -> DataFrame`` that applies it to the stored tables of a folder.
"""
