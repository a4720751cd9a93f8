"""reelrank: movie-rating analytics and recommendations on Spark.

The package turns raw catalogue, rating, tag and log drops into typed tables,
popularity statistics, factor-model recommendations, item-to-item similarity
graphs and live per-user recommendation lists.  Every operator is a function
from DataFrames to DataFrames; jobs compose them and write their results.

Sub-packages:

* ``functions``  column expressions shared by the operators (parsing, dates,
  vector maths, text formats, the genre vocabulary);
* ``sources``    readers and writers: text drops, log records, cached history
  lists, stored tables and versioned stores;
* ``operators``  batch operators: catalogue, ratings, popularity, factors,
  similarity, model training, approximate summaries and real-time scoring;
* ``streaming``  Structured Streaming jobs over the rating log;
* ``plans``      the entry-point jobs and one named query per result table.
"""

__version__ = "0.1.0"
