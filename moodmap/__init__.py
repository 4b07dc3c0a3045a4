"""moodmap: what people post about and how they feel about it, on Spark.

Operators are ``DataFrame -> DataFrame`` functions over posts, labels and a
word lexicon: text cleaning, vocabularies, naive Bayes and lexicon sentiment,
topic models, reports, count windows over live sessions, and Structured
Streaming jobs for the broker feed.
"""

__version__ = "0.1.0"
