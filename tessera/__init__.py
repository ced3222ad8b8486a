"""tessera: air-quality ingestion, table lineage and catalog governance as Spark jobs.

Subpackages:

* ``functions`` -- column expressions (keys, names, times, urls, node classes).
* ``sources`` -- readers for API responses, sensor snapshots, archive files,
  script corpora and catalog snapshots.
* ``operators`` -- DataFrame-to-DataFrame steps: sensor filters and means,
  measurement means and pivots, lineage extraction and graph layering,
  grant classification and change plans, partitioned table slices.
* ``plans`` -- end-to-end jobs over a folder of input tables.
* ``streaming`` -- incremental archive ingest and hourly means.
"""

__version__ = "0.1.0"
