"""Preparation of training corpora from the site's documents, pages and chats.

Every operator takes DataFrames and returns DataFrames; ``jobs`` binds them to
tables of a data folder. Operators read only the columns they name, so extra
columns of any name in the input do no harm.
"""
