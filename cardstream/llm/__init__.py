"""Preparing text corpora for language-model training.

Operators over tables of documents or web pages, each usable alone: quality
rules, fuzzy line dedup, near-duplicate documents by fingerprints or by word
sets, benchmark decontamination, sequence packing, piece counts, removal of
repeated passages, main-text extraction, WARC archives, secret scans, ranked
search and spelling variants.  Operators take DataFrames and column names; :mod:`cardstream.llm.queries` applies them
to the tables of a data folder.
"""
