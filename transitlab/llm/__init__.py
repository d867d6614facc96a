"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (an integer id and a
text); ``queries`` applies them to a folder of tables. Nothing outside this
package imports it.
"""
