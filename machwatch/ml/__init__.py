"""Random-forest models of equipment condition (Spark MLlib): label coding,
an exact reproducible holdout, training, evaluation, storage and scoring."""
