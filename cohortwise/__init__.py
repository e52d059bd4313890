"""cohortwise: conversion funnels and subscription revenue as Spark DataFrame jobs.

Every operator is a lazy DataFrame -> DataFrame function built from Spark's own
functions, so Catalyst can push filters to the scan, prune columns and choose
join strategies.  See README.md for the module map.
"""

__version__ = "0.1.0"
