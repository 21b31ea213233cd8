"""rowtide: change data capture on Spark.

Turns a feed of JSON row-change messages (batch or streaming) into a keyed
current-state table, and audits, profiles and reconciles the result.

Layout:
    functions/  column expressions: payload tests, decoding, labels, embedded JSON
    sources/    readers for the feed and the side tables; the versioned replica store
    operators/  DataFrame -> DataFrame steps: classify, apply, history, monitoring
    streaming/  Structured Streaming jobs built on the same operators
    plans/      named jobs taking (spark, data_dir) and returning a DataFrame
"""

__version__ = "0.1.0"
