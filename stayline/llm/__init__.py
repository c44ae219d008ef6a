"""Prepare a text corpus for training language models: filter, deduplicate, scrub, score, format and pack it.

Operators take DataFrames. Those that evaluate each text independently return their input with one added column,
replacing any existing column of the same name. The others read only the columns they specify. Null text is always
treated as an empty string, and every text is processed without truncation.
"""
