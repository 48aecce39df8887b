"""Cleaning, deduplicating, sharding and mixing text for model training.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`ledgerlens.llm.queries` applies them to the tables of a folder.
"""
