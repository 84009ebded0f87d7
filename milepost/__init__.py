"""Spark jobs that build a warehouse from a loyalty programme's member and redemption feeds."""
