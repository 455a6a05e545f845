"""Graph, path, triangle, PageRank and classification operators.

Every operator takes DataFrames and returns a lazy DataFrame (or a small
result object holding one) built from the DataFrame API.
"""
