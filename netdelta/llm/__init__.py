"""Jobs that turn a document corpus into training data for language models.

Each module holds one operator on DataFrames: packing into fixed-length
sequences, nearest-neighbour search, document fingerprints, near-duplicate
groups, exact copies, language identification, secret scanning, repeated-passage removal,
chat formatting, web archive writing, source mixing, collocations and the alignment of two
tokenizers.  ``jobs`` applies them to a folder of Parquet tables.
"""
