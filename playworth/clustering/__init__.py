"""Distributed k-medians clustering, selection of k, and behavioural segmentation.

MLlib only supports Euclidean or cosine distance with mean centroids, which are sensitive to
outliers such as high rollers. In this implementation the points stay distributed, and only
centroids and costs are collected to the driver.
"""
