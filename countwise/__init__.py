"""countwise: word counting and inner joins over large tables and text files, on Spark.

Every operator is a plain function over DataFrames that builds a declarative plan;
Catalyst and adaptive execution pick the physical strategy.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
