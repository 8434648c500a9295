"""Tree-ensemble rankers: scoring, storage, binning and boosting."""
