"""Jobs that fit a model to the data and apply it."""
