"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns one.  ``campuslens.llm.jobs`` applies
each of them to the tables of a folder.
"""
