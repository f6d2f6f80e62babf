"""DataFrame -> DataFrame operators: running aggregates, windows, routing,
order records, words and reshaping."""
