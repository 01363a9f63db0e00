"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Nothing else in tillbook depends on this package. Its operators take a DataFrame of documents with a `text`
column and, where rows reference each other, a bigint `doc_id`. Unless documented otherwise, an operator
preserves all input rows and columns, and an output column overwrites any input column of the same name.
"""
