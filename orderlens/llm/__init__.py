"""Operators that prepare text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and any other
columns), works on whole texts and scales by Spark's partitioning. ``queries`` applies
each one to a folder of tables with its production parameters.
"""
