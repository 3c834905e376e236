"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its
own parameters. ``tarmac.llm.jobs`` applies them to a stored table
``documents`` (doc_id, text, lang, source, n_chars). Tables may carry more
columns; operators read only those they name and return only what they
document, so further columns never clash with theirs.
"""
