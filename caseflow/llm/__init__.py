"""Preparation of text for language-model training: one module per operator.

Every operator takes and returns DataFrames. Plans at the end of a module read the tables
under a folder and apply the module's operator with production parameters.
"""
