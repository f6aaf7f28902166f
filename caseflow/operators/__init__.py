"""DataFrame-to-DataFrame operators for region reports, supply movements and offsets.

They work alike on static and streaming DataFrames unless a docstring says otherwise.
"""
