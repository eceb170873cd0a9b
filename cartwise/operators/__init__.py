"""DataFrame-to-DataFrame operators: features, preparation, model, evaluation, reports."""
