"""Jobs that read tables by folder and return result DataFrames."""
