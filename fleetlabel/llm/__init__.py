"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface.  ``corpus_jobs`` applies them to the
``documents``, ``pages``, ``benchmark`` and ``conversations`` tables of a data folder.  Nothing
outside this subpackage imports it.

Operators that run Python inside tasks import this package there, so a cluster needs it on the
executors' ``PYTHONPATH`` (or shipped with ``--py-files``).
"""
