"""DataFrame -> DataFrame operators: listings, ids, features, splits, scaling, models, evaluation."""
