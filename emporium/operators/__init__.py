"""Distributed operators Spark lacks as one built-in: global tiles and
positions, quantiles, histograms, frequent sets, measure evaluation."""
