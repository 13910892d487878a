"""Operators for preparing text corpora to train language models.

Deduplication, filtering, decontamination, fingerprints, secret scanning,
URL rules, packing, and archive and token-file formats.  Each module holds
one operator and the job that applies it to the tables of a data folder.
"""
