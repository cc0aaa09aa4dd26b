"""Spark operators shared by the analyses: yearly series, order statistics, sampling."""
