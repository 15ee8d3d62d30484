"""Models of distance, steps and personal movement.

All models are trained from sums and moments aggregated in Spark, so training takes one or a few
passes over the data and only coefficients are collected to the driver.
"""
