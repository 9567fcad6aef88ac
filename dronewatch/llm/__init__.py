"""Preparing training text at scale: quality, duplicates, secrets, mixing, tokens.

Every operator takes and returns DataFrames. `dronewatch.llm.queries` holds
one ready-made job per operator over a folder of Parquet tables.
"""
