"""DataFrame operators: splits, scaling, evaluation, models and analyses."""
