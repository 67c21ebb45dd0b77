"""Detect, explain and track preventable claim denials with Apache Spark.

A *claim* is a hospital's bill to an insurer (the *payer*); a *remit* is the payer's response. This
package joins the two, assigns each denial at most one preventable root cause, and reports the resulting
lost revenue (*leakage*). Start with :mod:`remitlens.models` to explore data, or with
:mod:`remitlens.jobs.daily` to run the warehouse pipeline.
"""

__version__ = "0.1.0"
