"""Operators that prepare text corpora for language-model training, as Spark jobs.

Every operator is a function from DataFrames to a DataFrame; ``queries`` applies each one to a whole
table, and ``corpus_pipeline`` at the top of the repository chains several of them.
"""
