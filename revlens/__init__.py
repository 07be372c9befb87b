"""revlens: review-versus-rating analytics on Apache Spark.

The library asks whether the text of a product review agrees with the stars
its author gave.  Review text is split into sentences, every sentence gets a
sentiment class from 1 to 5, the classes are folded into a review rating by
one of seven strategies, and per-product mean stars are compared with mean
text ratings as RMSE and MAE.  Around that core sit ingestion of raw JSON
review deliveries (batch and streaming), data-quality reports, yearly volume
series, Bayesian-adjusted product ratings and a few learned models.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
functions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
