"""peerrank: rank candidates within groups on Spark.

The library prepares loan-offer tables, derives features that compare each
offer with the other offers of its application, splits requests into
training and validation sides without breaking them, trains boosted
ranking trees with a LambdaMART objective, measures them by NDCG@k, blends
their scores and writes submission files. Everything runs through the
DataFrame API; only bounded state (dictionaries, bin edges, trees and
metrics) ever reaches the Spark driver.
"""

__version__ = "0.1.0"
