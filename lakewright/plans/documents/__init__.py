"""Ingest web pages and files into a text corpus, then chunk and summarise the documents."""
