"""dexforge: a Spark-native catalogue builder for a creature dex.

It turns raw feeds (code lists, species, forms, stats, types, moves,
learnsets, localised names, dex texts, evolution records and fetched sprite
files) into validated, curated tables, and answers catalogue queries over
them with the DataFrame API.

Layout:

* ``dexforge.sources``    feed readers (Parquet with stored order, strict CSV,
                          CSV repair and truncation, id lists, asset fetching)
* ``dexforge.functions``  column expressions (integer parsing, flag decoding,
                          text flattening, base64, words, search keys)
* ``dexforge.operators``  generic DataFrame operators (first-wins inserts,
                          backfills, constraint checks, lookups, pivots, top-k,
                          parent-chain resolution, similarity search, publish)
* ``dexforge.plans``      the table loaders, the catalogue build, the overview
                          and the analytical and data-quality queries
* ``dexforge.streaming``  Structured Streaming loads and running counts
* ``dexforge.jobs``       one entry point per query, taking (spark, feed_dir)
"""

__version__ = "0.1.0"
