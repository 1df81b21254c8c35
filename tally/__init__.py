"""tally: Spark jobs for cleaning and analysing published election results.

Raw result lines (one per loaded line of a results file) are turned into one
typed row per contest, and every summary, statistic and model of the batch
analysis is computed from that table with the DataFrame API.

Subpackages:
  sources    readers with explicit schemas and input checks
  functions  column expressions (text cleaning, number parsing, rounding)
  operators  generic DataFrame operators (latest row per key, box plots,
             histograms, densities, correlations, top-n, upserts, splits)
  plans      the election jobs built from those pieces
  streaming  Structured Streaming jobs that keep the tables current
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
