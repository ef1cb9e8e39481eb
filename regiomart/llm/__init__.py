"""Preparing text corpora for training language models: scans, filters, deduplication, mixing, packing.

Every operator takes ``documents`` (``doc_id``, ``text`` and further columns)
or a table named in its docstring, and returns a DataFrame. Tables that are
read more than once are written under the cluster's shared
``spark.checkpoint.dir``, so a lost executor costs only its own tasks.
"""
