"""Text corpus preparation for language model training: cleaning, deduplication, filtering and mixing.

Document and page operators return their input rows with result columns added. An input column with
the same name as a result column is overwritten; all other columns pass through unchanged,
regardless of name.
"""
