"""Batched k-means across many groups, and metrics for the resulting clusters.

MLlib's ``KMeans`` fits one model per call and supports neither initial centers nor restarts. The
studies here need up to several hundred fits, so all groups, zone counts and restarts are trained
together and share each pass over the data.

Points have ``lat``, ``lon`` and group key columns. An optional ``trips`` column holds their weight.
"""
