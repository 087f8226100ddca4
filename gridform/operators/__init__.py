"""DataFrame-to-DataFrame operators: feeds, form windows, ordering, datasets, metrics, serving."""
