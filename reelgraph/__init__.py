"""reelgraph: batch movie-catalog analytics and recommendations on Spark.

Every operator is a function from DataFrames to a DataFrame.  Catalog
cleaning, descriptive analytics, user-state ingestion, the recommenders
and their offline evaluation all run as Spark SQL / MLlib plans, so the
same code serves a laptop session and a large cluster.
"""

__version__ = "0.1.0"
