"""Customer segmentation: encoding, scaling, dimensionality reduction, clustering, evaluation and reporting."""
