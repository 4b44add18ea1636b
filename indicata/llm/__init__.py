"""Operators that prepare text for language-model training.

Every module is one step of a corpus job and works on plain DataFrames: language
identification, URL lists, packing, decontamination, personal data, fingerprints,
token matrices, quotation linking, secrets, near-duplicates, collocations, repeated lines
and conversation repair.  ``queries`` applies
them to a folder of tables.
"""
