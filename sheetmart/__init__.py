"""Spark-native pipeline that turns workbooks published on open-data portals
into a student-to-teacher ratio mart.

Modules:

* ``functions`` - Column-level helpers (text folding, integer parsing, ratio).
* ``sources``   - Readers and writers: raw line tables, workbook bodies, HTML
                  pages, catalog tables, the manifest and JDBC export.
* ``operators`` - DataFrame -> DataFrame steps: parse, filter and stage lines,
                  sum and join measures, discover links, choose and fetch files.
* ``plans``     - Whole jobs composed from the operators (mart refresh, full
                  runs from portal pages) and one function per named query.
* ``streaming`` - Structured Streaming versions of staging and fetch tracking.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
