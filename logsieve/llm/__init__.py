"""Operators that prepare text corpora for language-model training.

Each module holds one operator as Spark jobs over a table of documents
(``doc_id, text, lang, source, n_chars``).  Common rules:

* texts are always read whole; a null text counts as an empty one;
* words are runs of bytes other than blank, tab, line feed, vertical tab, form
  feed and carriage return;
* ``doc_id`` identifies a document.  Rows with equal ids are still processed
  row by row unless a docstring says otherwise;
* intermediate tables go below ``spark.checkpoint.dir``, so a lost executor
  only repeats its own tasks.
"""
