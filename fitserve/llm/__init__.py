"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general DataFrame interface, and below it the job
that applies it to a folder of tables (``documents``, ``pages``, ``conversations``).
"""
