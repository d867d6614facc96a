"""transitlab: bus-network analytics as Spark DataFrame jobs.

The library turns a transit timetable (calendar, trips, stop visits, stops,
shapes) plus census, postcode, map-feature and population-grid tables into
service, accessibility and cost measures for every stop, trip and route, and
into map-ready route documents and models of service levels.

Layout:

* ``functions``  column expressions (clock times, distances, projections, keys)
* ``sources``    readers and writers for the input and output tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that compose the operators and write results
* ``streaming``  incremental evaluation of uploaded route proposals
"""

__version__ = "0.1.0"
