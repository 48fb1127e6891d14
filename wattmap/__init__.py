"""wattmap: monthly energy reports per local government area and postal area, on Spark.

The package turns a distributor's billing lines and interval meter readings into
monthly consumption and rooftop-solar export reports per area. Every step is a
``DataFrame -> DataFrame`` function, so the whole report is one lazy Spark plan
that Catalyst optimises and AQE re-plans at run time.

Layout:

* ``sources``    readers with declared schemas, ingest jobs, JDBC and shapefile sources
* ``functions``  column expressions (tariff codes, months, kWh conversion, points)
* ``operators``  billing, location, spatial, solar and quality building blocks
* ``plans``      composed jobs: standing data, meter areas, reports, runs
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``sinks``      report writers
"""

__version__ = "0.1.0"
