"""Preparing text corpora for training language models.

Near-duplicate removal, web archives, vector search, sequence packing,
licence notices, repeated lines, language-model scores, language
identification, benchmark leaks and token counts, each over a whole table of
documents.  ``carespark.llm.queries`` has one function per job.
"""
