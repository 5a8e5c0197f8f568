"""Corpus preparation for language-model training: quality, duplicates, language, toxicity, mixing, tokens.

Every operator takes and returns DataFrames. Work that Spark's expressions cannot state runs
inside tasks on Arrow batches; nothing of a corpus passes through the driver but the models and
summaries whose size the parameters bound.
"""
