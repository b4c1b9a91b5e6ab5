"""postwave: a Spark-native analytics engine for streams of social-media posts.

Raw search responses and landed JSON files are flattened, resolved into
current-state and history tables keyed by edit chain, enriched with text
classifiers and keyphrase extraction callable from DataFrames or SQL, and
summarised by topic.  Every job is a DataFrame plan; Python runs only as
small Arrow-batched helpers inside Spark tasks.
"""

__version__ = "0.1.0"
