"""Operators that prepare text corpora for training language models: filtering by URL,
quality, licence and benchmark overlap, de-duplication of documents and passages,
tokenisation, token files and packing.  :mod:`graphsets.llm.queries` applies each one to
a folder of tables."""
