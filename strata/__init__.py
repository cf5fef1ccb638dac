"""strata: a Spark-native sales warehouse.

Raw CRM and ERP extracts land in a bronze layer, are cleansed into a silver
layer and joined into a gold star schema (customer and product dimensions and
a sales fact).  On top of the star sit exploration, trend, segmentation and
report queries plus data-quality checks.  Every operator is a plain
``DataFrame -> DataFrame`` function built from native Spark expressions, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
