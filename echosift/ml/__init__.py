"""Feature stages, tree ensembles, tuning and experiments, built on MLlib."""
