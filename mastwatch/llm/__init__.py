"""Prepare text corpora for language model training: filter, deduplicate, score, mix and pack.

Every operator takes DataFrames and reads only the columns listed in its docstring, so extra input
columns never collide with internal ones. Nothing else in the library depends on this package.
"""
