"""Spark jobs over question-and-answer site data.

The library reads the site's posts, votes and comments (as typed tables or as a
raw JSON-lines export), and answers the questions a forum analytics team asks:
which posts draw the most upvotes, how often each tag is used per month, how
many answers each tag receives, which comments say exactly "thank you", and the
validation, streaming and approximate variants of those jobs.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own operations, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation before each shuffle.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
