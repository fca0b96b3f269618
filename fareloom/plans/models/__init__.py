"""Modeling jobs on trip data: prediction, clustering, scoring and imputation."""
