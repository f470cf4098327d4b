"""topicmill: topic modelling of review collections on Apache Spark.

The library prepares review text (tokens, stop words, part-of-speech tags,
nouns), builds a training vocabulary and bag-of-words counts, fits LDA topic
models with MLlib's EM or Online optimizer over grids of hyper-parameters,
scores them on held-out reviews and publishes topics, run statistics and
topic-based analyses as ordinary Spark tables.

Subpackages:

* ``sources``   -- readers and writers (review feed, catalogue, grids, lexicon, sinks)
* ``functions`` -- Column-level building blocks (tokenising, tagging, hashing, SQL functions)
* ``operators`` -- DataFrame operators (corpus, vocabulary, models, scores, mixtures, term reports)
* ``plans``     -- whole jobs (sweeps, studies, ingest and upsert)
* ``streaming`` -- Structured Streaming jobs over the review feed
"""

__version__ = "0.1.0"
