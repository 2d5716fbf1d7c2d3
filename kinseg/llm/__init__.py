"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and tokenisation.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Columns added
by an operator overwrite input columns of the same name, and all other columns pass through unchanged.
``kinseg.llm.jobs`` applies each operator to the tables of a corpus. The rest of kinseg does not use this package.
"""
