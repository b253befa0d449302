"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and runs on tables of any size:
copies, near copies and repeated passages are found through shuffles on hashes,
texts are tokenised, scored and masked inside Arrow batches, and nothing that
grows with the corpus passes through the driver or a single task. ``jobs`` has
one ready-made job per operator over a folder of tables.
"""
