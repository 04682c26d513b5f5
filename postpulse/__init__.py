"""Analytics over a filtered social-post stream, built on Spark DataFrames.

The package decodes and validates post envelopes, attributes each post to the
first filter rule it matched, and computes per scope (a stream micro-batch,
an arrival window, a day or a whole table) the mix of post types, languages
and client apps, engagement totals, the most popular posts, point locations
and the top hashtags, context domains, named entities and words.
"""

__version__ = "0.1.0"
