"""Predict disease onset from health-record exports with Apache Spark.

``functions``  column expressions: parsing, unit conversion, deterministic sampling, vectors
``sources``    export schemas, readers, writers and restartable storage
``operators``  DataFrame transformations, from validation to ROC curves
``learning``   Spark ML estimators and cross-validated hyperparameter search
``plans``      restartable batch jobs
``streaming``  jobs that update tables incrementally as new data arrives
``queries``    predefined queries, each a function of a session and a data directory
"""

__version__ = "0.1.0"
