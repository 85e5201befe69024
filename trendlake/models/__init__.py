"""Models that categorize videos, explain popularity and guide ad spending.

Training is distributed. Only the fitted parameters, whose size does not grow with the row count,
are collected to the driver.
"""
