"""salesflow: batch and real-time car-sales analytics on Spark.

The package turns the shop's relational tables and change streams into
daily sales views, a per-micro-batch speed view and dashboard answers.
Every transformation is a plain ``DataFrame -> DataFrame`` function so the
same code serves batch jobs, streaming micro-batches and tests.
"""

__all__ = ["session", "schemas"]
