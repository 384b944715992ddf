"""Preparing text for language-model training: formatting, cleaning, de-duplication, filtering and mixing.

Each module holds one operator over DataFrames and the job that applies it to a whole table.  Only this
subpackage's own modules import it.
"""
