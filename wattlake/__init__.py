"""wattlake: endurance-training analytics on Apache Spark.

Turns decoded activity-file messages into clean activities, per-second
samples, labelled work/rest intervals, a daily fitness calendar, model
features and explained random-forest models, for many athletes at once.
"""

__version__ = "0.1.0"
