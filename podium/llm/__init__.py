"""Preparing text corpora for language models, as Spark jobs.

Each module holds one operation on a table of documents or conversations;
:mod:`podium.llm.queries` applies them to a folder of tables. Nothing else in
the library imports this subpackage.
"""
