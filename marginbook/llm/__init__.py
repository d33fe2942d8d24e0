"""Training corpus preprocessing: filtering, near-duplicate removal, mixing, sharding and tokenization.

Every operator takes a DataFrame and the names of its input columns. Other columns pass through unchanged, except
that an output column replaces an input column of the same name. Null text is treated as an empty string.
"""
