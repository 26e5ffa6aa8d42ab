"""Text-corpus operators: language, quality, copies, leaks, licences, captures, mixing, scoring.

Every operator takes and returns DataFrames and reads only the columns that it names, so a
table may carry any others. Nothing outside this folder imports it.
"""
