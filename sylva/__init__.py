"""sylva: weakly supervised thesis classification on Spark.

The library turns raw harvested thesis metadata (repository scrapes, CSV
library exports and stored web pages) into clean records, seeds EEE
(ecology, evolution, environment) labels with keyword rules, draws
stratified training samples, trains and tunes TF-IDF elastic-net logistic
classifiers with MLlib, manages human review rounds and scores whole
corpora.  Every step is a DataFrame plan so that Catalyst and AQE decide
the physical strategy.
"""

__version__ = "0.1.0"
