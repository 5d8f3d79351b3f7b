"""Text preprocessing operators for language model training.

Most take *documents*: a DataFrame with an integer `doc_id`, a `text` column and any additional columns. These
may have any name and are passed through, unless an operator overwrites one with an output column of the same name.
Text offsets are zero-based and measured in code points, and spans are end-exclusive.
"""
