"""DataFrame -> DataFrame transformations: calendar, recoding, conformance,
relational helpers, word counts, latest-per-key and upserts, audit summaries."""
