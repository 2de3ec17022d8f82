"""layerline: layered warehouse loading and analytics on Apache Spark.

Landed JSON feeds (countries, weather, air quality) and water-meter staging
extracts are flattened into typed staging rows, consolidated into history
tables (versioned upserts, first-wins appends, audited latest-wins upserts),
and reported on. Every operator is a plain ``DataFrame -> DataFrame``
function; jobs that keep state write snapshots under a shared folder.

Subpackages:

- ``sources``: reading tables and landed payloads, calling remote services.
- ``functions``: column expressions shared by operators (rounding, JSON, labels, geo).
- ``operators``: set-based load patterns, reports, meter analytics, graphs.
- ``plans``: end-to-end jobs over whole tables (replays, consolidations, layouts).
- ``streaming``: Structured Streaming versions of the loads.
"""

from layerline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
