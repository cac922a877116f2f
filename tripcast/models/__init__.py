"""Classifiers and clustering, each fitted by distributed Spark jobs."""
