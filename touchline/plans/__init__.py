"""Football business logic, expressed as DataFrame transformations.

These plans never publish data. Those that rank, look back over history or iterate do trigger Spark
jobs when called, and may materialize intermediate results in the cluster's shared directory.
"""
