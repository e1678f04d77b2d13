"""DataFrame -> DataFrame operators of the feature job."""
