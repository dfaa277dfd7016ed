"""Training-data preparation over tables of documents, vectors and web pages.

Every operator takes DataFrames and column names and returns a DataFrame.
:mod:`adlens.llm.queries` applies each of them to whole tables.
"""
