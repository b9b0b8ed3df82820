"""touchline: marketing attribution and point-in-time features on Spark.

The package turns landed CRM, ad-platform and web-analytics tables into a
cleaned staging layer, identity-resolved entity tables, one ordered timeline
of touches per person, multi-touch revenue attribution, campaign and funnel
reports, and point-in-time ML features.  Every operator is a plain function
from DataFrames to a DataFrame, so Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
