"""Training-data preparation: operators over crawled documents, pages and embeddings.

Each module holds one operator as DataFrame -> DataFrame functions; `jobs`
reads the tables of a data folder and applies them. Nothing outside this
subpackage imports it.
"""
